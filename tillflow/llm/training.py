"""Shared classifier utilities: folds, bounded sampling of labelled texts, and calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import sanitize_text
from tillflow.session import cached


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a classifier's training sample, in rows and bytes of text."""

    rows: int
    bytes: int


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string, modulo `num_folds`, equals `fold`.

    A null id belongs to no fold.
    """
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, label: Column, limit: SampleLimit, labels: DataFrame | None = None
) -> DataFrame:
    """Return a stratified sample of distinct texts, splitting `limit` equally across labels.

    `label` is evaluated on `labels`, joined on `doc_id`, or on `docs` if `labels` is omitted. Rows
    with a null label are excluded. Texts are sampled by their hash `key`, so the sample does not
    depend on ids or partitioning, and only sampled texts are shuffled. Texts are never truncated,
    and any that exceed a tenth of their label's byte budget are skipped. `weight` is the number of
    distinct texts with the same label that a sampled text represents.
    """
    key = F.xxhash64(sanitize_text()).alias("key")
    size = F.octet_length(sanitize_text()).alias("size")
    if labels is None:
        labelled_keys = docs.select(key, size, label.alias("label"))
    else:
        doc_labels = labels.select("doc_id", label.alias("label")).distinct()
        labelled_keys = (
            docs.select("doc_id", key, size).join(doc_labels, "doc_id").drop("doc_id")
        )
    with cached(labelled_keys.dropna(subset="label").distinct()) as text_keys:
        sampled_keys = _sample_per_label(text_keys, limit)
    return (
        docs.select(key, sanitize_text().alias("text"))
        .join(F.broadcast(sampled_keys), "key")
        .distinct()
    )


def _sample_per_label(text_keys: DataFrame, limit: SampleLimit) -> DataFrame:
    """Select each label's first texts in `key` order and compute their `weight`.

    Keys are uniformly distributed, so a key approximates its text's rank within the label. This
    allows a single top-k over all labels, without collecting a whole label in one task.
    """
    spark = text_keys.sparkSession
    label_counts = text_keys.groupBy("label").count()
    counts_table = label_counts.limit(limit.rows + 1).toArrow()
    num_labels = max(len(counts_table), 1)
    if num_labels > limit.rows:
        raise ValueError(
            f"a sample of {limit.rows} rows cannot hold one of every label"
        )
    rows_per_label = limit.rows // num_labels
    bytes_per_label = limit.bytes // num_labels
    approx_rank = (F.col("key") / 2.0**64 + 0.5) * F.col("count")
    max_rank = 2 * rows_per_label + 20
    with_counts = text_keys.join(
        F.broadcast(spark.createDataFrame(counts_table, label_counts.schema)), "label"
    )
    candidates = with_counts.where(
        (approx_rank <= max_rank) & (F.col("size") <= bytes_per_label // 10)
    )
    sample = (
        candidates.orderBy(approx_rank, "key")
        .limit(max_rank * num_labels)
        .toArrow()
        .sort_by("key")
    )
    by_label = sample.to_pandas().groupby("label")
    within_limit = (by_label.cumcount() < rows_per_label) & (
        by_label["size"].cumsum() <= bytes_per_label
    )
    sample = sample.filter(pa.array(within_limit, pa.bool_()))
    sampled_counts = (
        sample.to_pandas().groupby("label")["key"].transform("size").to_numpy()
    )
    weights = pa.array(sample["count"].to_numpy() / sampled_counts, pa.float64())
    return spark.createDataFrame(
        sample.select(["key", "label"]).append_column("weight", weights)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the coefficients of a small logistic calibration model, weakly regularized to `prior`.

    Uses Newton's method, halving each step until it lowers the loss, so the fit stays stable on
    separable data.
    """
    l2_penalty = 0.02
    weights = weights * len(weights) / max(weights.sum(), 1e-12)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + l2_penalty / 2 * np.sum((candidate - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients) + 1e-9:
            step /= 2
        coefficients -= step
    return coefficients
