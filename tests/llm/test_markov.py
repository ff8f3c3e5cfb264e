"""Test the hidden Markov language model against brute-force counting and enumeration."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    generate_words,
)
from tillflow.llm.markov import fit_markov_model, score_likelihood


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end of text"]


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[3:], []], ids=["odd", "empty"])
def test_token_counts_and_unigram_baseline_are_exact(spark, training):
    rows = [*EDGE_CASE_ROWS, (20, "LINE 7 of unseen ÜNÏCÖDÉ Ünïcödé words")]
    model = fit_markov_model(make_documents(spark, training), iterations=1)
    scored = score_likelihood(make_documents(spark, rows), model).collect()
    counts = Counter(token for _, text in training for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [counts[token] for token in tokens(dict(rows)[row.doc_id])]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        baseline = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert (
            row.base_score == pytest.approx(baseline, rel=1e-10)
            and -math.inf < row.score < 0
        )
    assert score_likelihood(make_documents(spark, []), model).isEmpty()


def test_training_increases_likelihood_and_hidden_states_capture_context(spark):
    rng = random.Random(0)
    syllable_sets = ["ta ri", "pol ge"]
    docs = make_documents(
        spark,
        [
            (n, " ".join(generate_words(rng, 80, syllable_sets[n % 2])))
            for n in range(200)
        ],
    )
    models = [
        fit_markov_model(docs, states=4, iterations=iterations) for iterations in (1, 4)
    ]
    agg_exprs = F.sum("score"), F.sum("base_score")
    totals = [score_likelihood(docs, model).agg(*agg_exprs) for model in models]
    (early_score, baseline), (final_score, _) = (total.first() for total in totals)
    assert baseline < early_score < final_score
    permuted_docs = make_documents(
        spark, enumerate(["ta ri ta pol ge pol", "ta pol ri ge ta pol"])
    )
    grouped, mixed = map(
        collect_by_doc_id(score_likelihood(permuted_docs, models[1])).get, (0, 1)
    )
    assert (
        grouped.base_score == pytest.approx(mixed.base_score)
        and grouped.score > mixed.score + 1
    )
