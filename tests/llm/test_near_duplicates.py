"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

from tests.comparing import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents
from tillflow.llm import queries
from tillflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(
        [n for n in shingles if n is not None and shingles[n]], 2
    ):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= 75 * (len(shingles[left]) + len(shingles[right]) - overlap):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [(n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n, _ in rows]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_groups_match_brute_force_on_variants_chains_shared_passages_and_edge_cases(
    spark, without_broadcasts
):
    rng, texts = random.Random(0), []
    for _ in range(250):
        variant = make_numbered_words("family", 0, 120).split()
        for _ in range(rng.randint(1, 6)):
            variant[rng.randrange(120)] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(variant))
    texts += [make_numbered_words("chain", 10 * i, 10 * i + 84) for i in range(25)]
    texts += [
        f"{make_numbered_words('passage', 0, 60)} {make_numbered_words(f'own{n}-', 0, 4 + n)}"
        for n in range(60)
    ]
    # Pairs at the Jaccard threshold, just below it, and differing only in case or whitespace.
    texts += [make_numbered_words("at", 0, 79), make_numbered_words("at", 0, 104)]
    texts += [make_numbered_words("below", 0, 78), make_numbered_words("below", 0, 104)]
    texts += [
        "Three short words",
        "three  SHORT\nwords",
        "É b",
        "é b",
        f"{LONG_TEXT} more",
    ]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert_rows_equal(
        near_duplicate_groups(make_documents(spark, rows), block_nodes=32),
        brute_force_duplicate_groups(rows),
    )


def test_groups_match_brute_force_on_corpus(spark, small_shop):
    rows = (
        queries.read_corpus_table(spark, small_shop).select("doc_id", "text").collect()
    )
    assert_rows_equal(
        queries.duplicate_groups(spark, small_shop), brute_force_duplicate_groups(rows)
    )


def test_deduplicates_large_group_to_one_document(spark):
    rows = [
        (n, f"{make_numbered_words('hot', 0, 60)} {n % 2000}") for n in range(4000)
    ] + [(-1, None), (-2, "")]
    docs = make_documents(spark, rows)
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("doc_id <= 0").collect())
