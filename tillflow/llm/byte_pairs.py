"""Fast, exact encoding with a byte-level BPE vocabulary from the `tokenizers` library."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillflow.llm.arrays import lengths_to_offsets, concat_ranges, reduce_runs
from tillflow.llm.batches import byte_sizes
from tillflow.llm.tokens import distinct_chunks, to_utf8

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space and a short word, in scripts whose character classes are stable across Unicode versions.
_PLAIN_WORD_PATTERN = r"^ [\n!-~\x{a1}-\x{52f}]{0,200}[!-~\x{a1}-\x{52f}]$"
# The vocabulary maps these bytes to their own code points, and the rest to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256))
_WORDS_PER_CALL = 2000
_WORDS_PER_COPY = 30_000


def _word_end_mask(data: bytes) -> np.ndarray:
    """Return a mask of adjacent byte pairs where a visible character is followed by a space."""
    raw = np.frombuffer(data, np.uint8)
    # Visible characters are printable ASCII and all two-byte characters from U+00C0 up.
    is_visible = (raw > 0x20) & (raw < 0x7F)
    is_visible[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    return is_visible[:-1] & (raw[1:] == 0x20)


class ByteLevelEncoder:
    """BPE encoder that matches the tokenizer's output but encodes each distinct word only once.

    A byte-level tokenizer never merges a space with the preceding visible character, so splitting
    texts there does not change their token IDs. Plain words are encoded by `tiktoken` with the same
    vocabulary, which is several times faster. All other words and special tokens fall back to the
    original tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_byte_level or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(
                "expected a byte-level BPE tokenizer that leaves its input as it is"
            )
        merge_ids = [
            vocab["".join(merge).replace(" ", "")] for merge in spec["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                "expected a vocabulary that is numbered in the order of its merges"
            )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ranks = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if token not in self._special
        }
        self._plain = Encoding(
            "plain",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        byte_vocab = ranks | {
            token.encode(): token_id for token, token_id in self._special.items()
        }
        self._sizes = np.zeros(max(byte_vocab.values()) + 1, np.int64)
        self._sizes[list(byte_vocab.values())] = list(map(len, byte_vocab))

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat token IDs of all words, plus each word's start offset and token count."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for special_token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        plain_words = words.filter(is_plain)
        fallback_words = words.filter(pc.invert(is_plain))
        id_chunks = [self._plain.encode_to_numpy(to_utf8(plain_words)[0].decode())]
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            batch = fallback_words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_chunks, dtype="<u4")
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        offsets = lengths_to_offsets(self._sizes[ids]).searchsorted(
            lengths_to_offsets(byte_sizes(words)[order])
        )
        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[order], lengths[order] = offsets[:-1], np.diff(offsets)
        return ids, starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offset of each text."""
        data, byte_offsets = to_utf8(texts)
        words, word_ids, word_offsets = distinct_chunks(
            data, byte_offsets, _word_end_mask(data)
        )
        ids, starts, lengths = self._encode_words(words.view(pa.string()))
        blocks = np.array_split(word_ids, len(word_ids) // _WORDS_PER_COPY + 1)
        encoded = np.concatenate(
            [ids[concat_ranges(starts[block], lengths[block])] for block in blocks]
        )
        return encoded, lengths_to_offsets(
            reduce_runs(np.add, lengths[word_ids], word_offsets)
        )
