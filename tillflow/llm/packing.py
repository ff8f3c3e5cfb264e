"""Sequence packing for LLM training under token, segment and loss-token limits.

Each example consumes its tokens, one segment and its loss tokens (those included in the loss). A
sequence is filled greedily with the example whose demand vector has the largest weighted dot
product with the remaining capacity (Panigrahy et al., "Heuristics for vector bin packing", 2011),
which pairs long prompts with long responses. Each task packs its own partition through a bounded
buffer, so tokens are never shuffled.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import from_list_array, lengths_to_offsets, reduce_runs
from tillflow.llm.batches import (
    byte_sizes,
    release_memory,
    slice_by_size,
    sanitize_text,
)
from tillflow.llm.byte_pairs import ByteLevelEncoder

_INTEGER_COLUMNS = (
    "example_id part start length example_tokens sequence_id offset loss_tokens".split()
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64())
    | dict.fromkeys(["token_ids", "loss_mask"], pa.binary())
)
_POOL_SIZE = 1024


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


class Piece(NamedTuple):
    """A contiguous slice of an example's tokens, beginning at `start`, with its loss mask."""

    example: tuple[int | None, int | None]
    example_tokens: int
    start: int
    ids: np.ndarray
    mask: np.ndarray

    @property
    def needs(self) -> tuple[int, int, int]:
        """The demand vector: (tokens, segments, loss tokens)."""
        return len(self.ids), 1, np.count_nonzero(self.mask)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        end = int(
            np.searchsorted(np.cumsum(self.mask[:max_tokens]), max_loss_tokens, "right")
        )
        head = self._replace(ids=self.ids[:end], mask=self.mask[:end])
        return head, self._replace(
            start=self.start + end, ids=self.ids[end:], mask=self.mask[end:]
        )


def fill_sequences(
    pieces: list[Piece], limits: SequenceLimits, max_gap: int | None
) -> list[list[Piece]]:
    """Pack all pieces using the dot-product heuristic, breaking ties by input order.

    Each limit is weighted by the total demand for it. If no piece fits and more than `max_gap`
    tokens are unused, the highest-scoring piece is split to fill the gap.
    """
    pieces = list(pieces)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.needs for piece in pieces], float).reshape(-1, 3).T.copy()
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    sequences = []
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            scores = (weights * remaining) @ demands * pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            best = feasible_scores.argmax()
            if feasible_scores[best]:
                piece, pending[best] = pieces[best], False
            elif max_gap is not None and remaining[0] > max_gap and remaining[2]:
                best = scores.argmax()
                piece, pieces[best] = pieces[best].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demands[:, best] = pieces[best].needs
            else:
                break
            sequence.append(piece)
            remaining -= piece.needs
        sequences.append(sequence)
    return sequences


def _iter_packed_sequences(
    examples: Iterable[Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Piece]]:
    """Yield packed sequences, one buffer of pieces at a time.

    A buffer's last sequence is rarely full, so its pieces carry over to the next buffer.
    """
    buffer, num_carried = [], 0
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            buffer.append(head)
            if len(buffer) >= num_carried + _POOL_SIZE:
                *completed, buffer = fill_sequences(buffer, limits, max_gap)
                num_carried = len(buffer)
                yield from completed
    yield from fill_sequences(buffer, limits, max_gap)


def _tokenize_examples(
    batch: pa.RecordBatch, encoder: ByteLevelEncoder, eos_id: int
) -> Iterator[Piece]:
    sizes = byte_sizes(batch["texts"].flatten())
    for row_slice in slice_by_size(
        reduce_runs(np.add, sizes, from_list_array(batch["trained"])[1])
    ):
        release_memory()
        rows = batch[row_slice]
        loss_flags, text_offsets = from_list_array(rows["trained"])
        ids, offsets = encoder.encode(rows["texts"].flatten())
        ids = np.insert(ids, offsets[1:], eos_id)
        lengths = np.diff(offsets) + 1
        mask = np.repeat(loss_flags, lengths)
        bounds = lengths_to_offsets(lengths)[text_offsets].tolist()
        keys = zip(rows["example_id"].to_pylist(), rows["part"].to_pylist())
        for key, begin, end in zip(keys, bounds, bounds[1:]):
            yield Piece(key, end - begin, 0, ids[begin:end], mask[begin:end])


def _iter_piece_rows(sequence_id: int, sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        length, _, loss_tokens = piece.needs
        placement = piece.start, length, piece.example_tokens, sequence_id, offset
        mask = np.packbits(piece.mask, bitorder="little")
        yield *piece.example, *placement, loss_tokens, piece.ids.tobytes(), mask.tobytes()
        offset += length


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    max_gap: int | None = None,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize and pack examples, and return one row per piece of an example.

    Examples are keyed by `example_id` and `part`. Each has a `texts` array and a parallel `trained`
    array that flags the texts included in the loss. `eos_id` is appended to every text. An example
    is split only if it exceeds a limit on its own or, when `max_gap` is set, to fill a gap of more
    than `max_gap` tokens.

    A piece holds `length` of the example's `example_tokens` tokens, beginning at `start`, and is
    placed at `offset` in sequence `sequence_id`. `token_ids` stores the tokens as little-endian
    uint32 values, and `loss_mask` stores one bit per token, least significant bit first. Sequence
    IDs are unique but not consecutive. Rows are sorted within partitions so that task retries
    produce the same packing.
    """
    with open(tokenizer_file or default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer_json = file.read()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer_json)
        tokenized = (
            example
            for batch in batches
            for example in _tokenize_examples(batch, encoder, eos_id)
        )
        first_id = TaskContext.get().partitionId() << 32
        for group in batched(
            enumerate(_iter_packed_sequences(tokenized, limits, max_gap), first_id), 256
        ):
            columns = zip(
                *(
                    row
                    for id_and_sequence in group
                    for row in _iter_piece_rows(*id_and_sequence)
                )
            )
            yield pa.record_batch(list(map(list, columns)), schema=_PIECE_SCHEMA)
        del encoder
        release_memory()

    texts = F.coalesce("texts", F.array().cast("array<string>"))
    input_df = examples.select(
        F.col("example_id").cast("long"),
        F.col("part").cast("long"),
        F.transform(texts, lambda text: sanitize_text(text)).alias("texts"),
        F.transform(texts, lambda _, i: F.get("trained", i).eqNullSafe(True)).alias(
            "trained"
        ),
    )
    return input_df.sortWithinPartitions(*input_df.columns).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int | None = 8,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Pack plain-text documents, including every token in the loss.

    See `pack_examples` for the output columns; here the key is `doc_id` and the token count is
    `doc_tokens`. A long text spans multiple sequences, and a null or empty text becomes a single
    `eos_id` token. All rows are packed, including those with null or duplicate IDs. Other columns
    are ignored, and empty input returns no rows.
    """
    examples = docs.select(
        F.col("doc_id").alias("example_id"),
        F.lit(0).alias("part"),
        F.array(F.col("text").cast("string")).alias("texts"),
        F.array(F.lit(True)).alias("trained"),
    )
    pieces = pack_examples(examples, limits, max_gap, tokenizer_file, eos_id).drop(
        "part"
    )
    return pieces.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )


def pack_conversations(
    turns: DataFrame,
    limits: SequenceLimits = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536),
    loss_role: str = "assistant",
    turns_per_part: int = 64,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Pack (`conv_id`, `turn`, `role`, `text`) rows, with loss on `loss_role` turns only.

    Each range of `turns_per_part` turn numbers forms one example, so very long conversations are
    distributed across tasks. A turn with a null `turn` or `conv_id` becomes its own example. Rows
    are deduplicated, and ties on `turn` are broken by role and text. Turns with a null role are
    excluded from the loss, and null text is treated as empty. Examples that fit in one sequence are
    never split.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    null_key_salt = F.when(
        F.col("conv_id").isNull() | F.col("turn").isNull(), F.xxhash64("role", "text")
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias(
        "said"
    )
    examples = turns.groupBy(
        F.col("conv_id").alias("example_id"), part, null_key_salt
    ).agg(sorted_turns)
    loss_flags = F.transform("said.role", lambda role: role == loss_role)
    examples = examples.withColumns(
        {"texts": F.col("said.text"), "trained": loss_flags}
    )
    pieces = pack_examples(examples, limits, None, tokenizer_file, eos_id)
    return pieces.withColumnRenamed("example_id", "conv_id")
