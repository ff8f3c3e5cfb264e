"""Test the toxicity, quality and language classifiers on synthetic toxic terms and languages."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    labels,
    generate_words,
)
from tillflow.llm import queries
from tillflow.llm.language import (
    generate_codewords,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tillflow.llm.quality import (
    fit_network,
    fit_quality_model,
    learn_word_vectors,
    score_quality,
)
from tillflow.llm.toxicity import (
    drop_toxic,
    fit_toxic_spans,
    fit_toxicity,
    score_toxicity,
)
from tillflow.llm.training import SampleLimit, sample_labelled_texts, sigmoid

SYLLABLES_BY_LANGUAGE = {
    "aa": "ta ri mo ken su",
    "bb": "pol ge wüz chi bda",
    "cc": "при вет ми ро ка",
}


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = generate_words(rng, 40)
        for _ in range(2 * (doc_id % 3 == 0)):
            words.insert(
                rng.randrange(40), rng.choice(["blörf", "snarg", "vile grommit"])
            )
        rows.append((doc_id, " ".join(words)))
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    return fit_toxicity(make_documents(spark, rows), labels(spark, "toxic", label_rows))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    langs = list(SYLLABLES_BY_LANGUAGE) * 30
    rows = [
        (n, " ".join(generate_words(rng, 30, SYLLABLES_BY_LANGUAGE[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    return fit_language_model(
        make_documents(spark, [*rows, (-1, None, "aa"), (-2, "unlabelled", None)])
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [
        (n, f"text {n % 400:03}", "rare" if n % 40 == 0 else "common")
        for n in range(800)
    ]
    docs = make_documents(spark, rows)
    limit = SampleLimit(rows=100, bytes=480)
    sample = sample_labelled_texts(docs, F.col("lang"), limit).collect()
    weights = sorted((row.label, row.weight) for row in sample)
    assert weights == [("common", 13)] * 30 + [("rare", 1)] * 10
    assert {*sample} == {
        *sample_labelled_texts(docs.repartition(5), F.col("lang"), limit).collect()
    }


def test_spans_locate_toxic_words(spark, toxicity_model):
    text = "Tari 🙂 “BLÖRF” moken su, vile  grommit! lata snarg"
    rows = [
        (1, text),
        (2, "tari moken su lata"),
        (3, f"{LONG_TEXT} blörf snarg"),
        (4, LONG_TEXT),
    ]
    docs = make_documents(spark, rows)
    results = collect_by_doc_id(score_toxicity(docs, toxicity_model))
    assert [text[s.start : s.end] for s in results[1].spans] == [
        "BLÖRF",
        "vile  grommit",
        "snarg",
    ]
    assert [results[doc_id].score >= 0.5 for doc_id in (1, 2, 3, 4)] == [
        True,
        False,
        True,
        False,
    ]
    assert (
        drop_toxic(docs, toxicity_model).collect()
        == docs.filter("doc_id % 2 = 0").collect()
    )


def test_span_labels_distinguish_toxic_word_from_cooccurring_word(spark):
    rng, rows, span_rows = random.Random(0), [], []
    for doc_id in range(100, 250):
        prefix = " ".join(["é🙂", *generate_words(rng, 20), ""])
        is_toxic = doc_id % 3 == 0
        rows.append(
            (
                doc_id,
                prefix
                + "blörf neighbour " * is_toxic
                + " ".join(generate_words(rng, 20)),
            )
        )
        span_rows.append((doc_id, [(len(prefix), len(prefix) + 5)] * is_toxic))
    span_rows += [
        (0, [(0, 4)]),
        (1, None),
        (3, [(None, 1), (1, 0), None]),
        (None, [(0, 1)]),
        span_rows[2],
    ]
    spans = spark.createDataFrame(
        span_rows, "doc_id long, spans array<struct<start:long,end:long>>"
    )
    model = fit_toxic_spans(
        make_documents(spark, rows + EDGE_CASE_ROWS), spans.coalesce(1)
    )
    docs = make_documents(
        spark, [(1, "tari Blörf neighbour moken"), (2, "tari neighbour moken")]
    )
    results = collect_by_doc_id(score_toxicity(docs, model))
    assert [[span[:2] for span in results[doc_id].spans] for doc_id in (1, 2)] == [
        [(5, 10)],
        [],
    ]
    assert results[1].score >= 0.5 > results[2].score
    assert (
        drop_toxic(
            docs, fit_toxic_spans(make_documents(spark, []), spans.limit(0))
        ).count()
        == 2
    )


def test_edge_case_rows_are_not_toxic(spark, toxicity_model):
    scores = score_toxicity(
        make_documents(spark, EDGE_CASE_ROWS), toxicity_model
    ).collect()
    assert [(row.doc_id, row.spans) for row in scores] == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 <= row.score < 0.5 for row in scores)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_models_fit_on_edge_case_and_empty_input(spark, rows):
    docs = make_documents(spark, rows)
    label_rows = [(0, 1), (1, 0), (3, 1), (3, 0), (4, None), (None, 1), (8, 0)]
    toxicity_rows = score_toxicity(
        docs, fit_toxicity(docs, labels(spark, "toxic", label_rows))
    ).collect()
    quality_rows = score_quality(
        docs, fit_quality_model(docs, labels(spark, "quality", label_rows))
    ).collect()
    language_rows = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(toxicity_rows) == len(quality_rows) == len(language_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in toxicity_rows + quality_rows)
    assert all(row.score == 0 for row in quality_rows if row.doc_id in (0, 1, 2))
    assert all((row.lang_pred, row.score) == ("und", 0) for row in language_rows)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps here", "the dog sleeps here", "buy cheap pills now"]
    vectors = learn_word_vectors(make_documents(spark, enumerate(texts)))
    cat, dog, cheap = vectors.pool(pa.array(["cat", "dog", "cheap"]))[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ cheap) < 0.6


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 2))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])
    network = fit_network(
        features[:4000], rng.random(4000) < true_probs[:4000], np.ones(4000)
    )
    assert (
        np.abs(network.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.04
    )


def test_temperature_scaling_reduces_confidence_of_overfitted_network():
    rng = np.random.default_rng(0)
    network = fit_network(
        rng.normal(size=(500, 40)), rng.random(500) < 0.5, np.ones(500)
    )
    assert network.temperature > 5


@pytest.mark.parametrize("languages", [3, 6, 40])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = generate_codewords(languages)
    assert (
        min(np.sum(a != b) for a, b in combinations(codewords, 2))
        >= codewords.shape[1] / 4
    )


def test_decoding_corrects_single_bit_error(language_model):
    logits = 3 * language_model.code
    logits[:, 0] *= -0.5
    assert language_model.chances(logits).argmax(axis=1).tolist() == [0, 1, 2]


def test_language_detection_uses_full_text_and_flags_mixed_languages(
    spark, language_model
):
    rng = random.Random(5)
    aa, bb, cc = (
        generate_words(rng, 400, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    mixtures = [aa[:split] + bb[split:] for split in range(80, 320, 4)]
    texts = [" ".join(words) for words in (aa[:30] + bb, cc, *mixtures)]
    docs = make_documents(spark, enumerate(texts))
    results = collect_by_doc_id(identify_languages(docs, language_model))
    assert [results[n].lang_pred for n in (0, 1) if not results[n].ambiguous] == [
        "bb",
        "cc",
    ]
    ambiguous_pairs = [
        {row.lang_pred, row.runner_up} for row in results.values() if row.ambiguous
    ]
    assert ambiguous_pairs and all(pair == {"aa", "bb"} for pair in ambiguous_pairs)
    filtered_df = filter_by_language(docs, language_model, ["cc"])
    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()


def test_texts_without_letters_have_undetermined_language(spark, language_model):
    results = identify_languages(
        make_documents(spark, EDGE_CASE_ROWS), language_model
    ).collect()
    assert [row.doc_id for row in results if row.lang_pred == "und"] == [0, 1, 2, 4]
    assert len(results) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in results
    )


@pytest.mark.parametrize(
    ("query", "table", "right", "least"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.93),
        (queries.predicted_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_held_out_accuracy(spark, medium_shop, query, table, right, least):
    ground_truth = queries.read_corpus_table(spark, medium_shop, table)
    held_out = query(spark, medium_shop).filter("held_out").join(ground_truth, "doc_id")
    assert held_out.agg(F.avg(F.expr(right).cast("int"))).first()[0] >= least
