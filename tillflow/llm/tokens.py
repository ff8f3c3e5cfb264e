"""Vectorized tokenization and token hashing that operate directly on UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
)

_WHITESPACE = b" \t\n\v\f\r"
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# Each lookup table maps a byte to a class. A token is a run of bytes of the same non-zero class.
NON_SPACE_BYTE_CLASSES = bytes(byte not in _WHITESPACE for byte in range(256))
WORD_BYTE_CLASSES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
WORD_AND_PUNCT_BYTE_CLASSES = bytes(
    NON_SPACE_BYTE_CLASSES[byte] + WORD_BYTE_CLASSES[byte] for byte in range(256)
)


def to_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def from_utf8(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and boundary offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII symbols with spaces, preserving code point offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )


def distinct_chunks(
    data: bytes, bounds: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts between the adjacent bytes flagged in `split_mask` and dictionary-encode them.

    Returns the distinct chunks, each chunk's dictionary index, and each text's chunk offset.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    chunks = from_utf8(data, chunk_bounds).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(chunk_bounds, bounds),
    )


@dataclass(frozen=True)
class Tokens:
    """Token spans for a column of texts. Text i has the tokens in `offsets[i]:offsets[i + 1]`.

    `data` ends with eight padding bytes so that a 64-bit read from any token stays in bounds.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes) -> "Tokens":
        """Tokenize texts using one of this module's byte class lookup tables."""
        data, bounds = to_utf8(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[run_bounds[:-1]] > 0)
        starts = run_bounds[token_runs]
        return cls(
            data + bytes(8),
            bounds,
            starts,
            run_bounds[token_runs + 1],
            starts.searchsorted(bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _BYTE_MASKS[np.minimum(ends - starts, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full contents."""
        sizes = self.ends - self.starts
        hashes = mix64(
            self._read(self.starts, self.ends) - sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_tokens = np.flatnonzero(sizes > 8)
        block_counts = (sizes[long_tokens] - 1) // 8
        block_offsets = 8 * concat_ranges(1, block_counts)
        token_indices = np.repeat(long_tokens, block_counts)
        tail_blocks = self._read(
            self.starts[token_indices] + block_offsets, self.ends[token_indices]
        )
        tail_blocks += block_offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_tokens] += reduce_runs(
            np.add, mix64(tail_blocks), lengths_to_offsets(block_counts)
        )
        return hashes

    def stems(self, sizes: tuple[int, ...]) -> Iterator[np.ndarray]:
        """Yield the tokens' prefix hashes for each prefix length in `sizes` (at most 7 bytes)."""
        prefixes = self._read(self.starts, self.ends)
        return (
            (prefixes & _BYTE_MASKS[size] | np.uint64(size << 56)) * GOLDEN_GAMMA
            for size in sizes
        )

    def endings(self, size: int) -> np.ndarray:
        """Return a hash of each token's last `size` bytes (at most 8)."""
        return mix64(self._read(np.maximum(self.starts, self.ends - size), self.ends))

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.bounds[text_indices]
        skipped = np.searchsorted(continuation_offsets, byte_offsets) - np.searchsorted(
            continuation_offsets, text_starts
        )
        return byte_offsets - text_starts - skipped


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` tokens starting at each token, truncated at the end of its text."""
    tokens_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    ngram_hashes = hashes
    for shift in range(1, width):
        ngram_hashes = mix64(ngram_hashes)
        ngram_hashes[:-shift] += hashes[shift:] * (tokens_left[:-shift] > shift)
    return mix64(ngram_hashes)
