"""Test each stage of the corpus pipeline. The toxic terms and languages are synthetic."""

import random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, labels, generate_words
from tillflow.sources.scratch import materialize


def test_stages_drop_expected_rows_and_preserve_columns(spark, tmp_path):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        lang, syllables = [("aa", "ta ri mo ken su"), ("bb", "pol ge wüz chi bda")][
            doc_id % 2
        ]
        toxic_words = ["blorf", "snarg"] * (doc_id % 5 == 0)
        words = (
            generate_words(rng, 20, syllables)
            + toxic_words
            + generate_words(rng, 30, syllables)
        )
        rows.append((doc_id, " ".join(words), lang))
    rows += [(200, None, None), (201, "1 2 3", "aa")]
    rows += [(202, *rows[1][1:]), (203, rows[2][1] + " ta")]
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_documents(spark, rows)
    expected_ids = {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(
        STAGES, [range(0, 200, 5), [200, 201], [202, 203], []]
    ):
        result = materialize(stage(spark, docs, str(tmp_path)))
        expected_ids -= {*dropped_ids}
        assert {row.doc_id for row in result.collect()} == expected_ids
        assert name == "packing" or result.columns == docs.columns
        docs = result


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_end_to_end_on_edge_case_and_empty_input(spark, tmp_path, rows):
    make_documents(spark, [(*row, "aa") for row in rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels(spark, "toxic", [(3, 0), (4, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    ids_with_letters = {
        doc_id for doc_id, text in rows if any(map(str.isalpha, text or ""))
    }
    assert {
        segment.doc_id for segment in run(spark, str(tmp_path)).collect()
    } == ids_with_letters
