"""Sampling and decoding of distinct SentencePiece segmentations for subword regularisation.

The possible segmentations of a text form a lattice. Adding Gumbel noise to every path's log
probability and taking the top k paths samples k of them without replacement (Kool, van Hoof and
Welling, 2019). An A* search finds these paths, drawing noise only for the branches it expands
(Maddison, Tarlow and Minka, "A* sampling", 2014). Its heuristic, the total probability of a branch,
is exact, so the search reaches each branch's best path without backtracking.
"""

import heapq
import math
import os
import random
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tillflow.llm.batches import byte_sizes, slice_by_size, sanitize_text
from tillflow.llm.chains import TimeMajorLayout
from tillflow.llm.tokens import distinct_chunks, from_utf8, to_utf8

_SAMPLE_SCHEMA = (
    "rank int, piece_ids array<int>, log_prob double, perturbed double, log_inclusion double, "
    "round_trip boolean"
)
_WORD_END = -1
# Batch sizes for lattice construction and random walks, chosen to keep the data in the CPU cache.
_WORDS_PER_BUILD = 2048
_WORDS_PER_WALK = 24_000


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, indexed by a byte trie.

    Unigram scores are log probabilities. BPE scores are only merge ranks, so BPE pieces are
    assigned Zipf probabilities in ID order. Texts are not normalised.
    """

    def __init__(self, model_file: str | None = None):
        path = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
        model = SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_texts = {
            piece_id: model.id_to_piece(piece_id).replace(
                "\N{LOWER ONE EIGHTH BLOCK}", " "
            )
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        if model.unk_id() in self.byte_ids:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        piece_bytes = {
            piece_id: text.encode() for piece_id, text in piece_texts.items()
        }
        self.trie, self.piece_at = _build_trie(piece_bytes)
        self._parted = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._parted[
            [256 * a + b for piece in piece_bytes.values() for a, b in pairwise(piece)]
        ] = False
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self.sizes = byte_sizes(self.spellings)
        self.is_character = np.array(
            [len(piece_texts.get(piece_id, "")) == 1 for piece_id in ids]
        )
        self.adds_space = piece_bytes[model.encode("a")[0]].startswith(b" ")
        self.log_probs = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.all(self.log_probs == np.round(self.log_probs)):
            weights = np.full(len(ids), 1 / len(ids))
            weights[list(piece_texts)] = 1 / np.arange(1, len(piece_texts) + 1)
            self.log_probs = np.log(weights / weights.sum())

    def cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of split points between adjacent bytes that no piece or character spans.

        In this module, a "word" is the chunk between two split points.
        """
        raw = np.frombuffer(data, np.uint8)
        return self._parted[raw[:-1].astype(np.uint16) << 8 | raw[1:]]

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece IDs to bytes, skipping control, null and unknown IDs."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, bounds = to_utf8(self.spellings.take(valid_ids))
        offsets = lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        decoded = from_utf8(data, bounds[offsets])
        return (
            pc.replace_substring_regex(decoded, r"\A ", "")
            if self.adds_space
            else decoded
        )


def _build_trie(piece_bytes: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its transitions and each node's piece ID (-1 if none).

    Transitions are encoded as 256 * node + byte, and transition i leads to node i + 1.
    """
    transitions, node_to_piece = {}, {}
    for piece_id, piece in piece_bytes.items():
        node = 0
        for byte in piece:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        node_to_piece[node] = piece_id
    return pd.Index(list(transitions)), np.array(
        [node_to_piece.get(n, -1) for n in range(len(transitions) + 1)]
    )


def _match_pieces(
    model: PieceModel, raw: np.ndarray, bytes_left: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and piece IDs of all matches, longest first.

    Byte fallback is used for characters that have no single-character piece.
    """
    active_starts = positions
    nodes = np.zeros_like(positions)
    matches = []
    has_char_piece = np.zeros(len(raw), bool)
    while len(active_starts):
        nodes = (
            model.trie.get_indexer(256 * nodes + raw[active_starts + len(matches)]) + 1
        )
        pieces = model.piece_at[nodes]
        hits = np.flatnonzero(pieces >= 0)
        starts, pieces = active_starts[hits], pieces[hits]
        matches.insert(0, (starts, pieces))
        has_char_piece[starts[model.is_character[pieces]]] = True
        extendable = np.flatnonzero(
            (nodes > 0) & (bytes_left[active_starts] > len(matches))
        )
        active_starts = active_starts[extendable]
        nodes = nodes[extendable]
    fallback_starts = positions[~has_char_piece[positions]]
    matches.append((fallback_starts, model.byte_ids[raw[fallback_starts]]))
    return tuple(map(np.concatenate, zip(*matches)))


def _build_lattice_arrays(
    model: PieceModel, words: pa.Array, first_edge_id: int
) -> tuple[np.ndarray, ...]:
    """Build the `Lattice` fields for a batch of words, numbering edges from `first_edge_id`."""
    data, bounds = to_utf8(words)
    raw = np.frombuffer(data, np.uint8)
    sizes = np.diff(bounds)
    bytes_left = np.repeat(bounds[1:], sizes) - np.arange(len(raw))
    # Order positions by distance from the end of the word to match the backward pass.
    layout = TimeMajorLayout(sizes)
    pos_to_node = layout.slots[np.repeat(bounds[:-1], sizes) + bytes_left - 1]
    node_to_pos = np.empty_like(pos_to_node)
    node_to_pos[pos_to_node] = np.arange(len(raw))

    positions, pieces = _match_pieces(model, raw, bytes_left, node_to_pos)
    order = np.argsort(pos_to_node[positions], kind="stable")
    positions = positions[order]
    pieces = pieces[order]
    sources = pos_to_node[positions]
    spans = model.sizes[pieces]
    targets = np.where(
        spans == bytes_left[positions],
        _WORD_END,
        pos_to_node.take(positions + spans, mode="clip"),
    )
    edge_offsets = lengths_to_offsets(np.bincount(sources))

    log_probs = model.log_probs[pieces]
    log_beta = np.zeros(len(raw) + 1)
    for begin, end in layout.steps:
        edges = slice(edge_offsets[begin], edge_offsets[end])
        log_probs[edges] += log_beta[targets[edges]]
        starts = edge_offsets[begin:end] - edges.start
        log_beta[begin:end] = np.logaddexp.reduceat(log_probs[edges], starts)
    costs = log_beta[sources] - log_probs
    probs = np.exp(-costs, dtype=np.float32)
    probs[edge_offsets[1:] - 1] = np.inf
    nodes = np.append(edge_offsets[:-1] + first_edge_id, _WORD_END)
    return (
        nodes[pos_to_node[bounds[:-1]]],
        pieces.astype(np.int32),
        nodes[targets],
        costs,
        probs,
    )


class Lattice(NamedTuple):
    """Segmentation lattice for a set of distinct words.

    A node is a byte position in a word, identified by its first outgoing edge. `entries[i]` is the
    start node of word i. Each edge has a `piece`, a `target` node, a transition probability
    (`chance`) marginalised over all continuations, and its negative log (`cost`). The probability
    of a node's last edge is stored as infinity so that it absorbs any rounding error.
    """

    entries: np.ndarray
    piece: np.ndarray
    target: np.ndarray
    cost: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, model: PieceModel, words: pa.Array) -> "Lattice":
        """Build a lattice by matching the model's pieces in `words` and running a backward pass."""
        parts, num_edges = [], 0
        for start in range(0, len(words) + 1, _WORDS_PER_BUILD):
            parts.append(
                _build_lattice_arrays(
                    model, words.slice(start, _WORDS_PER_BUILD), num_edges
                )
            )
            num_edges += len(parts[-1][1])
        return cls(*map(np.concatenate, zip(*parts)))

    def edges_from(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(
            node, next(edge for edge in count(node) if self.chance[edge] == np.inf) + 1
        )

    def walk(self, node: int, rng: random.Random) -> Iterator[int]:
        """Yield the edges of a random walk from `node` to the end of its word."""
        while node != _WORD_END:
            edge, draw = node, rng.random()
            while (draw := draw - self.chance[edge]) >= 0:
                edge += 1
            yield edge
            node = self.target[edge]

    def walk_all(
        self, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one random walk per word and return the concatenated edges and word offsets."""
        batches = [
            np.array_split(array, len(array) // _WORDS_PER_WALK + 1)
            for array in (words, seeds)
        ]
        paths, lengths = map(np.concatenate, zip(*map(self._walk_together, *batches)))
        return paths, lengths_to_offsets(lengths)

    def _walk_together(
        self, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        active = np.arange(len(words))
        edges = self.entries[words]
        steps = []
        lengths = np.zeros(len(words), np.int64)
        while len(active):
            seeds = mix64(seeds + GOLDEN_GAMMA)
            draws = (seeds >> 11).view(np.int64) * 2.0**-53 - self.chance[edges]
            pending = np.flatnonzero(draws >= 0)
            candidates, draws = edges[pending], draws[pending]
            while len(pending):
                edges[pending] = candidates = candidates + 1
                draws -= self.chance[candidates]
                rejected = np.flatnonzero(draws >= 0)
                pending = pending[rejected]
                candidates = candidates[rejected]
                draws = draws[rejected]
            steps.append((active, edges))
            lengths[active] = len(steps)
            nodes = self.target[edges]
            unfinished = np.flatnonzero(nodes != _WORD_END)
            active = active[unfinished]
            edges = nodes[unfinished]
            seeds = seeds[unfinished]
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (active, edges) in enumerate(steps):
            path[offsets[active] + step] = edges
        return path, lengths


class _Branch(NamedTuple):
    """The set of paths that first diverge from `path` at an edge index in [`depth`, `until`).

    If `edge` is set, they diverge via that edge. `costs` holds the cost of each prefix of `path`.
    """

    path: np.ndarray
    costs: np.ndarray
    depth: int
    until: int
    edge: int | None = None


class _AStarSearch:
    """Gumbel-perturbed A* search over the words of one text.

    Conditioned on its score, a branch's best path is an ordinary random walk. `walks` holds one
    pre-sampled walk through all words for each requested path.
    """

    def __init__(self, lattice: Lattice, walks: list[tuple], words: range, seed: int):
        self._lattice = lattice
        self._walks = walks
        self._words = words
        self._noise = random.Random(seed)
        self._queue = []
        self._order = count()

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._noise.expovariate() + 1e-300)

    def _push(self, score: float, branch: _Branch) -> None:
        heapq.heappush(self._queue, (-score, next(self._order), branch))

    def _push_below(self, upper_bound: float, branch: _Branch) -> None:
        """Enqueue a branch, if non-empty, with a Gumbel score truncated at `upper_bound`."""
        start_cost = branch.costs[branch.depth]
        end_cost = branch.costs[branch.until]
        if end_cost > start_cost:
            draw = self._gumbel(
                math.log(-math.expm1(start_cost - end_cost)) - start_cost
            )
            self._push(-math.log(math.exp(-upper_bound) + math.exp(-draw)), branch)

    def _word_at(self, path: np.ndarray, depth: int) -> int:
        return self._words.start + np.count_nonzero(
            self._lattice.target[path[:depth]] == _WORD_END
        )

    def _open(self, score: float, branch: _Branch, start_nodes: np.ndarray) -> None:
        """Expand a branch by sampling the node where its best path diverges and splitting there."""
        lattice, (path, costs, start, end, _) = self._lattice, branch
        neg_mass = self._noise.random() * math.expm1(costs[start] - costs[end])
        split_cost = min(
            costs[start] - math.log1p(neg_mass), math.nextafter(costs[end], 0)
        )
        depth = int(costs.searchsorted(split_cost, "right")) - 1
        self._push_below(score, _Branch(path, costs, start, depth))
        self._push_below(score, _Branch(path, costs, depth + 1, end))
        node = lattice.target[path[depth - 1]] if depth else _WORD_END
        if node == _WORD_END:
            node = start_nodes[self._word_at(path, depth)]
        edges = [edge for edge in lattice.edges_from(node) if edge != path[depth]]
        draws = [
            math.exp(-self._gumbel(-costs[depth] - lattice.cost[edge]))
            for edge in edges
        ]
        for edge, draw in zip(edges, draws):
            shifted_score = -math.log(math.exp(-score) + (draw - min(draws)))
            self._push(shifted_score, _Branch(path, costs, depth, depth + 1, edge))

    def _dive(
        self, score: float, branch: _Branch | None, walk: tuple
    ) -> tuple[np.ndarray, float]:
        """Return a branch's best path and its log probability, and enqueue the remaining paths.

        If `branch` is None, all paths through the text are considered.
        """
        (edges, offsets), lattice = walk, self._lattice
        prefix, depth, word = [], 0, self._words.start
        if branch:
            continuation = lattice.walk(lattice.target[branch.edge], self._noise)
            prefix = [branch.path[: branch.depth], [branch.edge, *continuation]]
            depth = branch.until
            word = self._word_at(branch.path, branch.depth) + 1
        path = np.concatenate(
            [*prefix, edges[offsets[word] : offsets[self._words.stop]]]
        )
        costs = np.zeros(len(path) + 1)
        lattice.cost[path].cumsum(out=costs[1:])
        self._push_below(score, _Branch(path, costs, depth, len(path)))
        return path, -costs[-1]

    def samples(
        self, start_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float, float, float]]:
        """Yield each top path with its log probability, score and log inclusion probability."""
        score = self._gumbel(0.0)
        results = [(*self._dive(score, None, self._walks[0]), score)]
        while self._queue and len(results) < len(self._walks):
            neg_score, _, branch = heapq.heappop(self._queue)
            if branch.edge is None:
                self._open(-neg_score, branch, start_nodes)
            else:
                results.append(
                    (
                        *self._dive(-neg_score, branch, self._walks[len(results)]),
                        -neg_score,
                    )
                )
        # A path is included in the sample if its score exceeds the highest score still queued.
        threshold = -self._queue[0][0] if self._queue else -math.inf
        for path, log_prob, score in results:
            margin = min(log_prob - threshold, 30)
            log_inclusion = (
                margin if margin < -30 else math.log(-math.expm1(-math.exp(margin)))
            )
            yield path, log_prob, score, log_inclusion


def _sample_batch(
    model: PieceModel, batch: pa.RecordBatch, num_samples: int
) -> pa.RecordBatch:
    texts = batch["text"]
    seeds = batch["seed"].to_numpy().view(np.uint64)
    prefixed = (
        pc.replace_substring_regex(texts, r"(?s)\A.", r" \0")
        if model.adds_space
        else texts
    )
    data, bounds = to_utf8(prefixed)
    distinct_words, words, offsets = distinct_chunks(data, bounds, model.cuts(data))
    lattice = Lattice.of(model, distinct_words)
    counts = np.diff(offsets)
    word_seeds = mix64(
        np.repeat(seeds, counts) + concat_ranges(0, counts).view(np.uint64)
    )
    walks = [
        lattice.walk_all(words, word_seeds + np.uint64(n)) for n in range(num_samples)
    ]
    start_nodes, results = lattice.entries[words], []
    for row, (span, seed) in enumerate(zip(pairwise(offsets.tolist()), seeds.tolist())):
        search = _AStarSearch(lattice, walks, range(*span), seed)
        for rank, (path, *scores) in enumerate(search.samples(start_nodes), 1):
            results.append((row, rank, lattice.piece[path], *scores))
    row_indices, ranks, pieces, *scores = map(list, zip(*results))
    ids = to_list_array(
        np.concatenate(pieces), lengths_to_offsets([len(sample) for sample in pieces])
    )
    round_trip = pc.equal(model.decode(ids), texts.take(row_indices).cast(pa.binary()))
    columns = [
        batch["doc_id"].take(row_indices),
        np.int32(ranks),
        ids,
        *map(np.float64, scores),
        round_trip,
    ]
    return pa.record_batch(
        columns, ["doc_id", *(f.split()[0] for f in _SAMPLE_SCHEMA.split(","))]
    )


def sample_segmentations(
    docs: DataFrame, model: PieceModel, num_samples: int = 3, seed: int = 0
) -> DataFrame:
    """Sample `num_samples` distinct segmentations of each full text, or all if fewer exist.

    Each output row has `doc_id`, a 1-based `rank`, `piece_ids`, `log_prob` (normalised over the
    text's segmentations) and the `perturbed` score. `log_inclusion` is the log inclusion
    probability; weighting samples by the inverse of that probability gives unbiased sums.
    `round_trip` indicates whether the IDs decode back to the text. All logarithms are natural.

    Sampling depends only on `doc_id`, `seed` and the text, so it is deterministic across
    partitionings and retries, and duplicate rows get the same samples. A null ID is treated as a
    regular key. Null or empty text has a single, empty segmentation. Other columns are ignored, and
    empty input returns no rows.
    """
    if num_samples < 1:
        raise ValueError(f"at least one sample is needed, not {num_samples}")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                byte_sizes(batch["text"]), (12 << 20) // (num_samples + 3)
            ):
                yield _sample_batch(model, batch[row_slice], num_samples)

    row_seed = F.xxhash64("doc_id", F.lit(seed)).alias("seed")
    input_df = docs.select("doc_id", sanitize_text().alias("text"), row_seed)
    return input_df.mapInArrow(
        sample_partition, f"doc_id {dict(input_df.dtypes)['doc_id']}, {_SAMPLE_SCHEMA}"
    )


def decode_piece_ids(
    model: PieceModel, piece_ids: Column | str = "piece_ids"
) -> Column:
    """Decode piece IDs to text. Null lists become empty strings; invalid UTF-8 becomes U+FFFD."""

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(piece_ids).cast("string"))
