"""Document quality scoring with random-indexing word vectors and a small neural network.

Every word has a fixed, sparse, random index vector. Its word vector is the sum of the index vectors
of its context words across the corpus (Sahlgren, "An introduction to random indexing", 2005). A
document's word vectors are pooled and fed to a two-layer network, whose output is calibrated with
temperature scaling (Guo et al., "On calibration of modern neural networks", 2017).
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import from_list_array, matrix_to_list_array, parent_indices
from tillflow.llm.batches import (
    byte_sizes,
    map_texts,
    slice_by_size,
    sum_over_partitions,
    sanitize_text,
)
from tillflow.llm.tokens import WORD_AND_PUNCT_BYTE_CLASSES, Tokens
from tillflow.llm.training import (
    SampleLimit,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)

# The non-zero entries of an index vector.
_SIGNS = (1.0, -1.0, 1.0, -1.0)


def _hash_tokens_to_rows(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each word or punctuation run (case-sensitive)."""
    tokens = Tokens.split(texts, WORD_AND_PUNCT_BYTE_CLASSES)
    return (tokens.hashes() % np.uint64(num_buckets)).view(np.int64), parent_indices(
        tokens.counts
    )


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector per hash bucket, or zeros for unseen buckets."""

    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        """The number of features that `pool` returns per text."""
        return 2 * self.table.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors into a feature vector.

        The features are the mean over all words, the mean over distinct words, the Euclidean
        distance between the two, and the log1p of the total and distinct word counts.
        """
        num_buckets, dimensions = self.table.shape
        buckets, text_indices = _hash_tokens_to_rows(texts, num_buckets)
        keys, counts = np.unique(
            text_indices * num_buckets + buckets, return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * num_buckets)
        buckets = keys % num_buckets
        weights = np.array([counts, np.ones_like(counts)], np.float32)
        sums = np.zeros((len(texts), 2, dimensions))
        for i, (begin, end) in enumerate(pairwise(offsets.tolist())):
            sums[i] = weights[:, begin:end] @ self.table.take(
                buckets[begin:end], axis=0
            )
        word_counts = np.column_stack(
            [np.bincount(text_indices, minlength=len(texts)), np.diff(offsets)]
        )
        means = sums / np.maximum(word_counts, 1)[:, :, None]
        distance = np.linalg.norm(means[:, 0] - means[:, 1], axis=1)
        return np.column_stack(
            [means[:, 0], means[:, 1], distance, np.log1p(word_counts)]
        )


def learn_word_vectors(
    docs: DataFrame,
    num_buckets: int = 1 << 15,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
) -> WordVectors:
    """Learn word vectors by summing the index vectors within `window` words of each occurrence.

    Words are hashed into `num_buckets` buckets, so model size is independent of vocabulary size.
    """
    nonzero_dims = np.random.default_rng(seed).integers(
        dimensions, size=(len(_SIGNS), num_buckets)
    )

    def accumulate_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for row_slice in slice_by_size(byte_sizes(batch["text"])):
            buckets, text_indices = _hash_tokens_to_rows(
                batch["text"][row_slice], num_buckets
            )
            for distance in range(1, window + 1):
                same_text = text_indices[distance:] == text_indices[:-distance]
                left = buckets[:-distance][same_text]
                right = buckets[distance:][same_text]
                for row_offsets, neighbours in (left * dimensions, right), (
                    right * dimensions,
                    left,
                ):
                    for dims, sign in zip(nonzero_dims, _SIGNS):
                        np.add.at(table, row_offsets + dims[neighbours], sign)

    texts = docs.select(sanitize_text().alias("text"))
    sums = sum_over_partitions(
        texts, accumulate_contexts, num_buckets * dimensions
    ).reshape(num_buckets, dimensions)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return WordVectors((sums / np.maximum(norms, 1)).astype(np.float32))


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output.

    Each layer's bias is stored in the last row or element of its weight array.
    """

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass, returning scaled inputs, activations and uncalibrated logits."""
        bias = np.ones((len(features), 1))
        scaled = np.hstack([(features - self.centre) / self.spread, bias])
        activations = np.hstack([np.maximum(scaled @ self.hidden, 0), bias])
        return scaled, activations, activations @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    hidden_units: int = 48,
    steps: int = 1500,
    seed: int = 0,
) -> Network:
    """Train with Adam on 80% of the rows and fit the temperature on the held-out 20%."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden = rng.normal(0, num_features**-0.5, (num_features + 1, hidden_units))
    if not len(features):
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            hidden,
            np.zeros(hidden_units + 1),
        )
    network = Network(
        features.mean(0), features.std(0) + 1e-3, hidden, np.zeros(hidden_units + 1)
    )
    held_out = np.arange(len(features)) % 5 == 4
    sample_probs = weights * ~held_out / weights[~held_out].sum()
    moments = [
        np.zeros((2, *layer.shape)) for layer in (network.hidden, network.output)
    ]
    for step, batch in enumerate(
        rng.choice(len(features), (steps, 128), p=sample_probs), 1
    ):
        scaled, activations, logits = network.layers(features[batch])
        logit_grad = (sigmoid(logits) - labels[batch]) / len(batch)
        hidden_grad = np.outer(logit_grad, network.output[:-1]) * (
            activations[:, :-1] > 0
        )
        grads = scaled.T @ hidden_grad, activations.T @ logit_grad
        learning_rate = (
            0.01 * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for layer, grad, (exp_avg, exp_avg_sq) in zip(
            (network.hidden, network.output), grads, moments
        ):
            grad += 1e-4 * layer
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            layer -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    logits = network.layers(features[held_out])[2]
    (inv_temperature,) = fit_logistic(
        logits[:, None], labels[held_out], weights[held_out], np.ones(1)
    )
    return replace(network, temperature=1 / max(inv_temperature, 0.01))


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier made of word vectors and a network over their pooled features."""

    vectors: WordVectors
    network: Network

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 for blank text."""
        pooled = self.vectors.pool(texts)
        return pa.array(
            self.network.probabilities(pooled).round(10) * pooled.any(axis=1)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(rows=12_000, bytes=64 << 20),
    vectors: WordVectors | None = None,
) -> QualityModel:
    """Train a quality classifier on a sample of labelled documents, capped at `limit`.

    The `quality` column of `labels` is 1 (high quality) or 0. Unless provided, word vectors are
    learned unsupervised from all documents. Null labels are skipped, and a text with both labels
    counts once per label. If there are no labels, the model scores non-blank texts 0.5.
    """
    vectors = vectors or learn_word_vectors(docs)
    sample = sample_labelled_texts(
        docs, F.col("quality").cast("int") != 0, limit, labels
    )
    pooled = map_texts(
        lambda texts: matrix_to_list_array(vectors.pool(texts)), "array<double>"
    )
    table = sample.select("key", "label", "weight", pooled.alias("pooled")).toArrow()
    table = table.sort_by([("key", "ascending"), ("label", "ascending")])
    features = from_list_array(table["pooled"].combine_chunks())[0].reshape(
        -1, vectors.pooled_size
    )
    network = fit_network(
        features, table["label"].to_numpy(), table["weight"].to_numpy()
    )
    return QualityModel(vectors, network)


def predict_quality(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a column with the calibrated probability that the text is high quality."""
    return map_texts(model.judge, "double", text, row_bytes=256)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` between 0 and 1 for each row.

    Texts are pooled without truncation. Null, empty or blank text scores 0. Identical texts and
    duplicate rows get the same score. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", predict_quality(model).alias("score"))
