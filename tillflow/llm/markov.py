"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The
hidden states emit a bounded set of symbols: one per frequent word, and one per suffix class for the
remaining rare words. Word probabilities within a class use add-one smoothing, with one pseudocount
reserved for unseen words. The vocabulary is unbounded, so it stays in a DataFrame and rare words
are looked up with a join. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import zero_if_null
from tillflow.llm.arrays import to_list_array, to_struct_array, reduce_runs
from tillflow.llm.batches import (
    byte_sizes,
    map_texts,
    slice_by_size,
    sum_over_partitions,
    sanitize_text,
)
from tillflow.llm.chains import TimeMajorLayout
from tillflow.llm.tokens import NON_SPACE_BYTE_CLASSES, Tokens, from_utf8, to_utf8
from tillflow.sources.scratch import Workspace, materialize

_NUM_SYMBOLS = 1 << 16
_NUM_CLASSES = 1 << 10
_SUFFIX_BYTES = 3
_MIN_WORD_COUNT = 3
# Weight of the unigram distribution in each state's emissions, to avoid zero probabilities.
_SMOOTHING = 0.02


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, suffix classes and text offsets. End-of-text has hash and class 0."""
    words = Tokens.split(pc.ascii_lower(texts), NON_SPACE_BYTE_CLASSES)
    classes = (words.endings(_SUFFIX_BYTES) % np.uint64(_NUM_CLASSES - 1) + 1).astype(
        np.int16
    )
    end_offsets = words.offsets[1:]
    hashes = np.insert(words.hashes().view(np.int64), end_offsets, 0)
    return (
        hashes,
        np.insert(classes, end_offsets, 0),
        words.offsets + np.arange(len(words.offsets)),
    )


@dataclass(frozen=True)
class Alphabet:
    """The emission symbols: suffix classes first, followed by the `frequent` words.

    `counts` holds the training token count per symbol, and `class_words` the number of distinct
    words per class.
    """

    frequent: pd.Index
    counts: np.ndarray
    class_words: np.ndarray

    def symbols(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Map each token to its symbol id."""
        indices = self.frequent.get_indexer(hashes)
        return np.where(indices < 0, classes, indices + _NUM_CLASSES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a sequence of two-byte symbol ids."""
        hashes, classes, offsets = _tokenize(texts)
        return from_utf8(
            self.symbols(hashes, classes).astype(np.uint16).tobytes(), 2 * offsets
        )


@dataclass(frozen=True)
class HmmParameters:
    """Initial (`start`), transition (`moves`) and emission (symbols by states) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def log_chances(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability given its prefix, summed over all state paths."""
        layout = TimeMajorLayout(lengths)
        likelihoods = self.emissions.take(layout.lay_out(symbols), axis=0)
        return np.log10(
            layout.forward(self.start, self.moves, likelihoods)[1][layout.slots, 0]
        )

    def add_counts(self, counts: np.ndarray, batch: pa.RecordBatch) -> None:
        """Accumulate the expected start, transition and emission counts of encoded texts.

        `counts` is updated in place and is laid out as one row per state.
        """
        states = len(self.start)
        n_symbols = len(self.emissions)
        start_counts, transition_counts, emission_counts = np.split(
            counts.reshape(states, -1), [1, 1 + states], axis=1
        )
        start, transitions, emissions = map(
            np.float32, (self.start, self.moves, self.emissions)
        )
        for chunk in slice_by_size(byte_sizes(batch["symbols"]), (8 << 20) // states):
            data, offsets = to_utf8(batch["symbols"][chunk])
            layout = TimeMajorLayout(np.diff(offsets) // 2)
            symbols = layout.lay_out(np.frombuffer(data, np.uint16)).astype(np.int64)
            posteriors, expected_transitions = layout.marginals(
                start, transitions, emissions.take(symbols, axis=0)
            )
            start_counts[:, 0] += posteriors[: layout.widths[0]].sum(axis=0)
            transition_counts += expected_transitions
            for state in range(states):
                emission_counts[state] += np.bincount(
                    symbols, posteriors[:, state], n_symbols
                )


@dataclass(frozen=True)
class MarkovModel:
    """A trained model. `rare_words` holds the counts of words that have no dedicated symbol."""

    alphabet: Alphabet
    states: HmmParameters
    rare_words: DataFrame


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct token's hash (`word`), suffix class (`ending`) and `count`."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"]), 8 << 20):
                hashes, classes, _ = _tokenize(batch["text"][chunk])
                codes, words = pd.factorize(hashes)
                word_classes = np.empty(len(words), classes.dtype)
                word_classes[codes] = classes
                yield pa.record_batch(
                    {"word": words, "ending": word_classes, "n": np.bincount(codes)}
                )

    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_tokens, "word long, ending short, n long")
    return partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("count"))


def _split_vocabulary(vocabulary: DataFrame) -> tuple[Alphabet, DataFrame]:
    """Assign the available symbols to the most frequent words and return the rest as rare words."""
    capacity = _NUM_SYMBOLS - _NUM_CLASSES
    count = F.col("count")
    histogram = (
        vocabulary.groupBy(count)
        .agg(F.count("*"))
        .orderBy(count.desc())
        .limit(capacity + 1)
    )
    min_count = _MIN_WORD_COUNT
    for frequency, n_words in histogram.collect():
        capacity -= n_words
        if capacity < 0:
            min_count = max(min_count, frequency + 1)
    frequent = (
        vocabulary.where(count >= min_count)
        .select("word", count)
        .toArrow()
        .sort_by("word")
    )
    rare = vocabulary.where(count < min_count)
    class_totals = np.zeros((2, _NUM_CLASSES), np.int64)
    for suffix_class, *totals in (
        rare.groupBy("ending").agg(F.sum(count), F.count("*")).collect()
    ):
        class_totals[:, suffix_class] = totals
    counts = np.append(class_totals[0], frequent["count"].to_numpy())
    return (
        Alphabet(pd.Index(frequent["word"].to_numpy()), counts, class_totals[1]),
        rare,
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def fit_markov_model(
    docs: DataFrame, states: int = 8, iterations: int = 4, seed: int = 0
) -> MarkovModel:
    """Train on every token of every row. Each iteration is one pass over the encoded corpus.

    States are initialized with high self-transition probabilities and randomly perturbed emissions,
    so they converge on the corpus's languages and styles within a few passes. Null texts are
    treated as empty and duplicate rows are counted each time. Empty input produces a model that
    treats every word as unseen.
    """
    alphabet, rare_words = _split_vocabulary(materialize(_count_words(docs)))
    unigram = _normalize_counts(alphabet.counts + 1.0)
    noise = np.random.default_rng(seed).lognormal(0, 0.7, (states, len(unigram)))
    transitions = _normalize_counts(np.eye(states) + 0.02 / states)
    hmm = HmmParameters(
        _normalize_counts(np.ones(states)),
        transitions,
        _normalize_counts(unigram * noise).T.copy(),
    )
    with Workspace() as workspace:
        encoded = docs.select(map_texts(alphabet.encode, "binary").alias("symbols"))
        encoded = workspace.store(encoded.sortWithinPartitions(F.length("symbols")))
        for _ in range(iterations):
            n_params = states * (1 + states + len(unigram))
            counts = sum_over_partitions(encoded, hmm.add_counts, n_params).reshape(
                states, -1
            )
            start_counts, transition_counts, emission_counts = np.split(
                counts, [1, 1 + states], axis=1
            )
            emissions = (1 - _SMOOTHING) * _normalize_counts(
                emission_counts + unigram
            ) + _SMOOTHING * unigram
            start, transitions = _normalize_counts(
                start_counts[:, 0] + 0.1
            ), _normalize_counts(transition_counts + 0.1)
            hmm = HmmParameters(start, transitions, emissions.T.copy())
    return MarkovModel(alphabet, hmm, rare_words)


def score_likelihood(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Compute each row's exact log10 probability under the model (`score`) and a baseline.

    The other output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (the log10 probability under an add-one smoothed unigram model) and
    `perplexity`.

    Texts are never truncated. A null or empty text has only the end-of-text token. Rows are scored
    independently, even if their ids are null or duplicated. Other input columns are ignored, and
    empty input returns no rows.
    """
    alphabet, hmm = model.alphabet, model.states
    log_class_totals = np.log10(
        alphabet.counts[:_NUM_CLASSES] + alphabet.class_words + 1
    )
    log_frequent_counts = np.log10(alphabet.counts + 1) * (
        np.arange(len(alphabet.counts)) >= _NUM_CLASSES
    )

    def compute_partial_scores(texts: pa.Array) -> pa.StructArray:
        hashes, classes, offsets = _tokenize(texts)
        symbols = alphabet.symbols(hashes, classes)
        rare_indices = np.flatnonzero(symbols < _NUM_CLASSES)
        log_probs = hmm.log_chances(symbols, np.diff(offsets))
        log_probs[rare_indices] -= log_class_totals[symbols[rare_indices]]
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_frequent=np.diff(offsets - np.searchsorted(rare_indices, offsets)),
            base=reduce_runs(np.add, log_frequent_counts[symbols], offsets),
            chain=reduce_runs(np.add, log_probs, offsets),
            rare=to_list_array(
                hashes[rare_indices], np.searchsorted(rare_indices, offsets)
            ),
        )

    schema = (
        "n_tokens long, n_frequent long, base double, chain double, rare array<long>"
    )
    scored = docs.select(
        "doc_id", map_texts(compute_partial_scores, schema).alias("parts")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    partial_scores = materialize(scored.select("doc_id", row_id, "parts.*"))
    rare_counts = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(model.rare_words, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("counts"),
        )
    )
    train_tokens = int(alphabet.counts.sum())
    smoothed_total = (
        train_tokens + len(alphabet.frequent) + int(alphabet.class_words.sum()) + 1
    )
    n_tokens = F.col("n_tokens")
    score = F.col("chain") + zero_if_null("counts")
    return partial_scores.join(rare_counts, "row", "left").select(
        "doc_id",
        n_tokens,
        (F.col("n_frequent") + zero_if_null("n_rare")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("base")
            + zero_if_null("counts")
            - n_tokens * F.log10(F.lit(smoothed_total))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
