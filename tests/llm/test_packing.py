"""Test sequence packing against the reference tokenizer. The chat turns are synthetic."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tillflow.llm import queries
from tillflow.llm.byte_pairs import ByteLevelEncoder
from tillflow.llm.packing import (
    SequenceLimits,
    Piece,
    default_tokenizer_path,
    fill_sequences,
    pack_conversations,
    pack_documents,
)

_TEXT_FRAGMENTS = [
    *"ab1.é東 \n\t \u0085\x1c",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "ж",
    "🙂",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def collect_sequences(segments: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
        assert 0 < segment.length <= limits.tokens - segment.offset
    assert max(map(len, sequences.values())) <= limits.segments
    return list(sequences.values())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_byte_level_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]] == list(
        map(ids_of, texts)
    )


def test_long_prompts_are_paired_with_long_answers():
    def make_segment(num_tokens, loss_tokens):
        return Piece(
            (0, 0),
            num_tokens,
            0,
            np.zeros(num_tokens),
            np.arange(num_tokens) < loss_tokens,
        )

    segments = [make_segment(50, 5)] * 4 + [make_segment(50, 45)] * 4
    packed = fill_sequences(
        segments, SequenceLimits(tokens=100, segments=8, loss_tokens=50), None
    )
    assert [[segment.needs[2] for segment in sequence] for sequence in packed] == [
        [45, 5]
    ] * 4


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, ids_of):
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=128)
    segments = pack_documents(make_documents(spark, EDGE_CASE_ROWS), limits).collect()
    collect_sequences(segments, limits)
    actual = [
        (str(segment.doc_id), position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.token_ids, "<u4"), segment.start
        )
    ]
    expected = [
        (str(n), *indexed_token)
        for n, text in EDGE_CASE_ROWS
        for indexed_token in enumerate([*ids_of(text), 1])
    ]
    assert sorted(actual) == sorted(expected)
    assert pack_documents(make_documents(spark, [])).isEmpty()


def test_conversation_packing_respects_limits_and_preserves_loss_masks(spark, ids_of):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    turns = [
        (
            conv_id,
            turn,
            ["user", "assistant", None][turn % 3],
            "word " * rng.randrange(25),
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 6))
    ]
    edge_cases = [turns[0], (None, 0, "user", "lost"), (99, None, None, None)]
    turns_df = spark.createDataFrame(
        turns + edge_cases, "conv_id long, turn long, role string, text string"
    )
    segments = pack_conversations(turns_df, limits).collect()
    for sequence in collect_sequences(segments, limits):
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    assert {segment.conv_id for segment in segments} == {*range(60), 99, None}
    for conv_id in range(60):
        conv_segments = sorted(
            (s for s in segments if s.conv_id == conv_id), key=lambda s: s.start
        )
        bitmaps = [
            np.frombuffer(segment.loss_mask, np.uint8) for segment in conv_segments
        ]
        masks = [
            np.unpackbits(b, count=s.length, bitorder="little")
            for b, s in zip(bitmaps, conv_segments)
        ]
        encoded_turns = [
            (role, [*ids_of(text), 1]) for n, _, role, text in turns if n == conv_id
        ]
        expected = [role == "assistant" for role, ids in encoded_turns for _ in ids]
        assert np.concatenate(masks).tolist() == expected
        assert (
            len(conv_segments) == 1
            or len(expected) > limits.tokens
            or sum(expected) > limits.loss_tokens
        )


def test_packs_corpus_with_low_padding_overhead(spark, small_shop, ids_of):
    docs = queries.read_corpus_table(spark, small_shop).collect()
    token_ids = {doc.doc_id: np.array([*ids_of(doc.text), 1], "<u4") for doc in docs}
    segments = queries.packed_documents(spark, small_shop).collect()
    for segment in segments:
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert (
        2048 * len(collect_sequences(segments, SequenceLimits())) < 1.02 * total_tokens
    )
