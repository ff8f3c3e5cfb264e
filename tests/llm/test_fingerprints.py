"""Test invertible fingerprints against exact set differences."""

import random

from pyspark.sql import functions as F

from tests.comparing import get_executed_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
)
from tillflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_versions,
    fingerprint_documents,
    decode_fingerprint,
    paragraph_digests,
    peel,
    subtract_sketches,
)


def test_peeling_recovers_all_changes_and_sketch_grows_only_for_large_diffs(spark):
    rng = random.Random(0)

    def make_version(size: int) -> str:
        return "\n".join(f"paragraph {rng.randrange(2 * size)}" for _ in range(size))

    pairs = [(LONG_TEXT, f"new\n{LONG_TEXT}"), (None, ""), ("a\nb\na", " b \r\n\na")]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *[(make_version(n), make_version(n)) for n in range(1, 90)],
    ]
    docs = make_documents(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    docs = docs.withColumns(
        {"old": paragraph_digests("text"), "new": paragraph_digests("lang")}
    )
    results = collect_by_doc_id(
        compare_versions(docs, ["lang"], ["doc_id", "old", "new"])
    )
    for row in results.values():
        old = set(row.old)
        new = set(row.new)
        changes = row.lang.changes
        assert changes[:3] == (sorted(old - new), sorted(new - old), True)
        assert changes.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.fingerprint == row.lang.fingerprint) == (old == new)
    assert [results[n].lang.changes.width for n in (0, len(pairs) - 1)] == [
        DEFAULT_WIDTH,
        4 * DEFAULT_WIDTH,
    ]
    assert results[2].lang.changes.likeness == 1


def test_recovers_small_diff_from_stored_fingerprints_only(spark):
    docs = make_documents(spark, [(1, f"gone\n{LONG_TEXT}"), (2, f"{LONG_TEXT}\nnew")])
    old, new = (
        decode_fingerprint(F.lit(row[1]))
        for row in fingerprint_documents(docs).collect()
    )
    digests = [paragraph_digests(F.lit(text)) for text in ("gone", "new")]
    changes, *expected = (
        spark.range(1).select(peel(subtract_sketches(old, new)), *digests).first()
    )
    assert changes == (*expected, True)


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    fingerprints = fingerprint_documents(make_documents(spark, EDGE_CASE_ROWS))
    assert [
        row.doc_id for row in fingerprints.collect() if row.fingerprint == "[]"
    ] == [0, 1]
    assert fingerprints.count() == len(EDGE_CASE_ROWS)
    assert not any(
        node in get_executed_plan(fingerprints) for node in ("Python", "Exchange")
    )
    assert compare_versions(make_documents(spark, []), ["lang"]).isEmpty()
