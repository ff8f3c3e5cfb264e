"""Test sampled segmentations against full lattice enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tillflow.llm.segmentation import PieceModel, decode_piece_ids, sample_segmentations


@pytest.fixture(scope="module")
def model():
    return PieceModel()


def enumerate_segmentations(model: PieceModel, text: str) -> dict[tuple, float]:
    vocab = enumerate(model.spellings.to_pylist())
    piece_to_id = {
        piece: piece_id for piece_id, piece in vocab if piece_id > model.byte_ids.max()
    }

    def enumerate_paths(suffix: bytes) -> list[tuple]:
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_to_id
        ]
        return [
            (piece_to_id[prefix], *path)
            for prefix in prefixes
            for path in enumerate_paths(suffix[len(prefix) :])
        ] or [()]

    weights = {
        path: math.exp(model.log_probs[list(path)].sum())
        for path in enumerate_paths(f" {text}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_edge_case_samples_are_distinct_and_round_trip(spark, model):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    texts = {doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS}
    rows = (
        sample_segmentations(docs, model)
        .withColumn("text", decode_piece_ids(model))
        .collect()
    )
    reference_tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    for row in rows:
        assert (
            row.round_trip
            and row.text
            == reference_tokenizer.decode(row.piece_ids)
            == texts[row.doc_id]
        )
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.piece_ids)) for row in rows}
    )
    assert [distinct_counts[doc_id] for doc_id in (0, 1, 3, 7, 8, None)] == [
        1,
        1,
        2,
        3,
        3,
        3,
    ]
    repartitioned_rows = sample_segmentations(docs.repartition(3), model).collect()
    assert sorted(repr(row[:-1]) for row in rows) == sorted(
        repr(row[:]) for row in repartitioned_rows
    )
    assert sample_segmentations(make_documents(spark, []), model).isEmpty()


def test_large_sample_covers_entire_lattice(spark, model):
    expected = enumerate_segmentations(model, "the cat in")
    rows = sample_segmentations(
        make_documents(spark, [(1, "the cat in")]), model, 500
    ).collect()
    assert len(rows) == len(expected) and all(row.log_inclusion == 0 for row in rows)
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(expected)
    assert all(
        row.perturbed >= next_row.perturbed for row, next_row in zip(rows, rows[1:])
    )


def test_samples_are_drawn_without_replacement_and_inclusion_weights_are_unbiased(
    spark, model
):
    text, num_draws = "anin erth", 6000
    probs = enumerate_segmentations(model, text)
    docs = make_documents(spark, [(doc_id, text) for doc_id in range(num_draws)])
    rank1_freq = Counter()
    rank2_freq = Counter()
    weighted_freq = Counter()
    for row in sample_segmentations(docs, model, 3).collect():
        path = tuple(row.piece_ids)
        rank1_freq[path] += (row.rank == 1) / num_draws
        rank2_freq[path] += (row.rank == 2) / num_draws
        weighted_freq[path] += math.exp(row.log_prob - row.log_inclusion) / num_draws
    for path, prob in probs.items():
        rank2_prob = sum(
            p * prob / (1 - p) for other_path, p in probs.items() if other_path != path
        )
        assert (rank1_freq[path], rank2_freq[path]) == pytest.approx(
            (prob, rank2_prob), abs=0.025
        )
        assert weighted_freq[path] == pytest.approx(prob, abs=0.025)


def test_decoding_handles_nulls_and_invalid_utf8(spark, model):
    rows = [(None,), ([1, None, 99_999, 2],), ([int(model.byte_ids[0xC3])],)]
    texts = spark.createDataFrame(rows, "piece_ids array<int>").select(
        decode_piece_ids(model)
    )
    assert [text for (text,) in texts.collect()] == ["", "", "�"]
