"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as clean or toxic from the word itself, its stems and its neighbours' tags
(Lafferty, McCallum and Pereira, 2001). Forward-backward gives each word's marginal probability of
being toxic. Runs of high-probability words form the spans, and the summed probabilities determine
the document's score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix64,
    parent_indices,
    concat_ranges,
    reduce_runs,
)
from tillflow.llm.batches import byte_sizes, map_texts, slice_by_size, sanitize_text
from tillflow.llm.chains import TimeMajorLayout
from tillflow.llm.tokens import (
    WORD_BYTE_CLASSES,
    Tokens,
    normalize_texts,
    window_hashes,
)
from tillflow.llm.training import (
    SampleLimit,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)

_SPANS_TYPE = "array<struct<start:long,end:long,chance:double>>"
_DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=8000, bytes=12 << 20)
_STEM_BYTES = (4, 5, 6, 7)
_TRAINING_WINDOW = 16
_WEIGHT_VARIANCE = 10.0
# Probabilities below this are ignored as noise, which would accumulate over a long, clean text.
_BACKGROUND_RATE = 0.02


def _iter_feature_codes(words: Tokens) -> Iterator[np.ndarray]:
    """Yield per-word codes for one feature type at a time, to limit memory use."""
    yield words.hashes()
    yield from words.stems(_STEM_BYTES)


def _is_in(codes: np.ndarray, known_codes: np.ndarray) -> np.ndarray:
    return pd.Index(known_codes).unique().get_indexer(codes) >= 0


def _compute_marginals(
    emission_scores: np.ndarray, layout: TimeMajorLayout, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's toxic probability and the expected transition counts.

    Every text starts from the clean state.
    """
    emissions = np.ones((len(emission_scores), 2))
    emissions[layout.slots, 1] = np.exp(emission_scores)
    state_probs, transition_counts = layout.marginals(
        np.exp(transitions[0]), np.exp(transitions), emissions
    )
    transition_counts[0] += state_probs[: layout.widths[0]].sum(axis=0)
    return state_probs[layout.slots, 1], transition_counts


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the calibration curve that maps expected toxic words to a score.

    `weights` has one entry per feature, plus a trailing 0 for unknown features. `moves` holds the
    transition weights.
    """

    features: pd.Index
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float] = (-3.0, 6.0)

    def chances(self, words: Tokens) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        emission_scores = sum(
            self.weights[self.features.get_indexer(codes)]
            for codes in _iter_feature_codes(words)
        )
        return _compute_marginals(
            emission_scores, TimeMajorLayout(words.counts), self.moves
        )[0]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, expected number of toxic words and toxic spans of each text."""
        words = Tokens.split(normalize_texts(texts), WORD_BYTE_CLASSES)
        probs = self.chances(words)
        expected_counts = reduce_runs(
            np.add, probs * (probs >= _BACKGROUND_RATE), words.offsets
        ).round(10)
        score = sigmoid(self.curve[0] + self.curve[1] * np.log1p(expected_counts))
        return to_struct_array(
            score=score, toxic_words=expected_counts, spans=_extract_spans(words, probs)
        )


def _extract_spans(words: Tokens, probs: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(probs >= 0.5)
    text_indices = np.searchsorted(words.offsets, toxic_indices, "right") - 1
    run_offsets = np.append(
        np.flatnonzero(np.diff(toxic_indices + text_indices, prepend=-2) != 1),
        len(toxic_indices),
    )
    text_indices = text_indices[run_offsets[:-1]]
    spans = to_struct_array(
        start=words.code_points(
            text_indices, words.starts[toxic_indices[run_offsets[:-1]]]
        ),
        end=words.code_points(
            text_indices, words.ends[toxic_indices[run_offsets[1:] - 1]]
        ),
        chance=reduce_runs(np.maximum, probs[toxic_indices], run_offsets).round(10),
    )
    return to_list_array(
        spans, np.searchsorted(text_indices, np.arange(len(words.offsets)))
    )


def fit_crf(words: Tokens, tags: np.ndarray, iterations: int = 60) -> ToxicityModel:
    """Maximise the conditional likelihood of the word tags with resilient backpropagation (Rprop).

    Texts are split into short windows. Only words that share a feature with a toxic word get
    weights, so all windows without such a word are equivalent and are computed once.
    """
    toxic_feature_masks = [
        _is_in(codes, codes[tags]) for codes in _iter_feature_codes(words)
    ]
    candidate_indices = np.flatnonzero(np.any(toxic_feature_masks, axis=0))
    candidate_codes = [codes[candidate_indices] for codes in _iter_feature_codes(words)]
    feature_ids, features = pd.factorize(np.concatenate(candidate_codes))

    is_window_start = concat_ranges(0, words.counts) % _TRAINING_WINDOW == 0
    window_offsets = np.append(np.flatnonzero(is_window_start), len(tags))
    active_windows = np.unique(
        np.searchsorted(window_offsets, candidate_indices, "right") - 1
    )
    lengths = np.diff(window_offsets)[active_windows]
    active_indices = concat_ranges(window_offsets[active_windows], lengths)
    positions = np.tile(
        np.searchsorted(active_indices, candidate_indices), len(candidate_codes)
    )
    layout = TimeMajorLayout(lengths)
    inactive_layout = TimeMajorLayout(np.array([_TRAINING_WINDOW]))
    num_inactive_windows = (len(tags) - len(active_indices)) / _TRAINING_WINDOW
    observed_counts = np.bincount(
        2 * (np.roll(tags, 1) & ~is_window_start) + tags, minlength=4
    )

    # The first four parameters are the transition weights. The prior assumes toxic words are rare.
    prior = np.concatenate([[0, -8, 0, -8], np.zeros(len(features))])
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_gradient = np.zeros(len(prior))
    for _ in range(iterations):
        transitions = params[:4].reshape(2, 2)
        weights = params[4:]
        probs, expected_counts = _compute_marginals(
            np.bincount(positions, weights[feature_ids], len(active_indices)),
            layout,
            transitions,
        )
        expected_counts += (
            num_inactive_windows
            * _compute_marginals(
                np.zeros(_TRAINING_WINDOW), inactive_layout, transitions
            )[1]
        )
        feature_gradient = np.bincount(
            feature_ids, (tags[active_indices] - probs)[positions], len(features)
        )
        gradient = (
            np.append(observed_counts - expected_counts.ravel(), feature_gradient)
            - (params - prior) / _WEIGHT_VARIANCE
        )
        sign_agreement = np.sign(gradient * prev_gradient)
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        prev_gradient = np.where(sign_agreement < 0, 0, gradient)
        params += step_sizes * np.sign(prev_gradient)
    return ToxicityModel(
        pd.Index(features), np.append(params[4:], 0), params[:4].reshape(2, 2)
    )


def _is_first_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash.

    Each hash's low bits are replaced with its index, so a single sort is enough.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[
        packed[1:][packed[1:] ^ packed[:-1] < 1 << index_bits] & (1 << index_bits) - 1
    ] = False
    return is_first


def _novel_word_mask(words: Tokens) -> np.ndarray:
    """Return a mask marking the first occurrence of each word within its text.

    Words in repeated passages and in mostly duplicated texts are excluded.
    """
    hashes = words.hashes()
    is_new_trigram = _is_first_occurrence(window_hashes(hashes, words.offsets, 3))
    is_novel_text = (
        2 * reduce_runs(np.add, is_new_trigram, words.offsets, np.int32) > words.counts
    )
    hashes += parent_indices(words.counts).view(np.uint64)
    return (
        is_new_trigram
        & _is_first_occurrence(mix64(hashes))
        & np.repeat(is_novel_text, words.counts)
    )


def tags_from_text_labels(
    words: Tokens, is_toxic: np.ndarray, min_lift: float
) -> np.ndarray:
    """Derive word-level toxicity tags from text-level labels.

    A word in a toxic text is tagged if it or one of its stems is at least `min_lift` times as
    frequent in toxic texts as in clean ones, and the difference is significant after correcting
    for the number of features. Mostly duplicated texts and repeated passages are not counted.
    """
    is_novel = _novel_word_mask(words)
    in_toxic_text = np.repeat(is_toxic, words.counts)
    novel_labels = in_toxic_text[is_novel]
    base_rate = (novel_labels.sum() + 1) / (len(novel_labels) + 2)
    tags = np.zeros(len(is_novel), bool)
    for codes in _iter_feature_codes(words):
        feature_ids, features = pd.factorize(codes[is_novel])
        total_counts = np.bincount(feature_ids)
        toxic_counts = np.bincount(feature_ids, novel_labels)
        clean_counts = total_counts - toxic_counts
        log_likelihood_ratio = toxic_counts * np.log(
            np.maximum(toxic_counts, 1) / (total_counts * base_rate)
        )
        log_likelihood_ratio += clean_counts * np.log(
            np.maximum(clean_counts, 1) / (total_counts * (1 - base_rate))
        )
        meets_min_lift = toxic_counts / base_rate >= min_lift * (clean_counts + 0.5) / (
            1 - base_rate
        )
        is_predictive = meets_min_lift & (
            log_likelihood_ratio > np.log(1 + np.count_nonzero(total_counts >= 5))
        )
        tags |= _is_in(codes, features[is_predictive])
    return tags & in_toxic_text


def _fit_on_texts(
    texts: pa.Array, is_toxic: np.ndarray, min_lift: float
) -> ToxicityModel:
    words = Tokens.split(normalize_texts(texts), WORD_BYTE_CLASSES)
    pa.default_memory_pool().release_unused()
    return fit_crf(words, tags_from_text_labels(words, is_toxic, min_lift))


def _calibrate_model(
    model: ToxicityModel, texts: pa.Array, sample: pa.Table
) -> ToxicityModel:
    toxic_counts = [
        model.judge(texts[batch]).field("toxic_words")
        for batch in slice_by_size(byte_sizes(texts))
    ]
    features = np.column_stack(
        [np.ones(len(texts)), np.log1p(np.concatenate([[], *toxic_counts]))]
    )
    is_toxic = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    coefficients = fit_logistic(features, is_toxic, weights, np.array(model.curve))
    return replace(model, curve=tuple(coefficients))


def tags_from_spans(words: Tokens, spans: list[list[dict]]) -> np.ndarray:
    """Tag the words that overlap a span in their text. Span offsets are in code points."""
    text_indices = parent_indices(words.counts)
    tags = np.zeros(len(words.starts), bool)
    starts = words.code_points(text_indices, words.starts)
    ends = words.code_points(text_indices, words.ends)
    for (lo, hi), text_spans in zip(pairwise(words.offsets), spans):
        for span in text_spans:
            first_word = np.searchsorted(ends[lo:hi], span["start"], "right")
            tags[lo + first_word : lo + np.searchsorted(starts[lo:hi], span["end"])] = (
                True
            )
    return tags


def fit_toxic_spans(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = _DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Train a model on manually annotated spans, sampling documents up to `limit`.

    `labels` has `doc_id` and `spans` in the schema `score_toxicity` returns, so corrected results
    can be fed back. An empty list means a clean text. Null lists, and null or empty spans, are
    skipped. If duplicate texts have conflicting annotations, the one with the most spans is used,
    and a clean annotation is kept as a separate example.
    """
    valid_spans = F.sort_array(
        F.filter("spans", lambda span: span["start"] < span["end"])
    )
    annotations = labels.dropna(subset="spans").select(
        "doc_id", valid_spans.alias("spans")
    )
    is_toxic = F.size("spans") > 0
    key = F.xxhash64(sanitize_text()).alias("key")
    annotated_docs = docs.select("doc_id", key).join(annotations, "doc_id")
    by_text = annotated_docs.groupBy("key", is_toxic.alias("label"))
    deduplicated = by_text.agg(
        F.max(F.struct(F.size("spans"), "spans"))["spans"].alias("spans")
    )
    sample = (
        sample_labelled_texts(docs, is_toxic, limit, annotations)
        .join(deduplicated, ["key", "label"])
        .toArrow()
    )
    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    texts = sample["text"].combine_chunks()
    words = Tokens.split(normalize_texts(texts), WORD_BYTE_CLASSES)
    model = fit_crf(words, tags_from_spans(words, sample["spans"].to_pylist()))
    return _calibrate_model(model, texts, sample)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = _DEFAULT_SAMPLE_LIMIT,
    min_lift: float = 8.0,
) -> ToxicityModel:
    """Train a model on document-level `toxic` labels (1 or 0), sampling documents up to `limit`.

    Word tags are derived from these labels. Null labels are skipped, and a text with both labels
    counts once for each. Without toxic examples, no text gets a span and all scores are low.
    """
    sample = sample_labelled_texts(
        docs, F.col("toxic").cast("int") != 0, limit, labels
    ).toArrow()
    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    return _calibrate_model(_fit_on_texts(texts, is_toxic, min_lift), texts, sample)


def toxicity_column(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a struct column with each text's `score`, `toxic_words` and `spans`."""
    return map_texts(
        model.judge, f"score double, toxic_words double, spans {_SPANS_TYPE}", text
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, expected `toxic_words` and `spans`.

    A span covers [`start`, `end`) in zero-based code points, and its `chance` is the highest
    probability among its words. Texts are never truncated. A null or empty text has no spans and
    scores as clean. Duplicate texts and rows get identical results, other columns are ignored,
    and empty input returns no rows.
    """
    return docs.select("doc_id", toxicity_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return docs.where(toxicity_column(model)["score"] < threshold)
