"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and one binary classifier over hashed byte n-grams predicts each bit
(Dietterich and Bakiri, 1995). Loss-weighted decoding selects the language with the nearest
codeword, weighting each bit by its classifier's accuracy on that language (Escalera, Pujol and
Radeva, "On the decoding process in ternary error-correcting output codes", 2010).
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import to_struct_array
from tillflow.llm.batches import SLICE_BYTES, map_texts
from tillflow.llm.tokens import normalize_texts, to_utf8
from tillflow.llm.training import SampleLimit, sample_labelled_texts, sigmoid

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)
_FEATURE_BITS = 14
_TEXTS_PER_BATCH = 256
_SPACE = np.uint32(ord(" "))
_LETTERS = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# One odd multiplier per n-gram length, starting at 2. The hash is the high bits of the product.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def generate_codewords(num_classes: int, seed: int = 0) -> np.ndarray:
    """Generate a code matrix with one well-separated +1/-1 codeword per language.

    Uses an exhaustive code for up to six languages. Otherwise, samples random codes of about
    10 log2(n) bits and selects the one with the largest minimum Hamming distance.
    """
    if num_classes <= 6:
        splits = np.arange(1, max(2 ** (num_classes - 1), 2))
        return np.where(splits >> np.arange(num_classes)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    num_bits = int(np.ceil(10 * np.log2(num_classes)))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_classes), (num_bits, 1)).T
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's relative frequencies of hashed byte 2- to 4-grams."""
    data, offsets = to_utf8(normalize_texts(texts))
    padded = b"".join(
        b"   %b " % data[start:end] for start, end in pairwise(offsets.tolist())
    )
    letters = np.frombuffer(padded.translate(_LETTERS), np.uint8) ^ _SPACE
    hashes = np.empty((len(letters), len(_MULTIPLIERS)), np.uint16)
    ngrams = letters.copy()
    for lag, multiplier in enumerate(_MULTIPLIERS, 1):
        ngrams[lag:] |= letters[:-lag] << np.uint32(8 * lag)
        hashes[:, lag - 1] = ngrams * multiplier >> np.uint32(32 - _FEATURE_BITS)
    counts = np.empty((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, (start, end) in enumerate(
        pairwise((offsets + 4 * np.arange(len(offsets))).tolist())
    ):
        counts[row] = np.bincount(
            hashes[start + 3 : end].ravel(), minlength=counts.shape[1]
        )
    # Discard bucket 0, which all-space n-grams hash to.
    counts[:, 0] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with a `code` matrix, per-bit n-gram `weights` and decoding weights (`trust`)."""

    languages: np.ndarray
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    margin: float

    def chances(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit logits to language probabilities using the weighted logistic loss."""
        losses = np.logaddexp(0, -logits) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, logits) @ (self.trust * (self.code < 0)).T
        # Scale by 2: codewords differ in about half their bits, which all use the same features.
        likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return (likelihoods / likelihoods.sum(axis=1, keepdims=True)).round(10)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, along with its score, runner-up and ambiguity flag."""
        logits = np.array(
            [self.weights @ profile for profile in _ngram_profiles(texts)], float
        )
        probs = np.pad(self.chances(logits), ((0, 0), (0, 1)))
        probs *= pc.match_substring_regex(texts, r"\pL").to_numpy(False)[:, None]
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best, second = np.take_along_axis(probs, top_two, axis=1).T
        langs = np.where(
            best > 0, np.append(self.languages, UNDETERMINED)[top_two.T], UNDETERMINED
        )
        is_determined = langs[0] != UNDETERMINED
        return to_struct_array(
            lang_pred=pa.array(langs[0].tolist()),
            score=best * is_determined,
            runner_up=pa.array(langs[1].tolist()),
            ambiguous=~is_determined | (best - second < self.margin),
        )


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(rows=4000, bytes=12 << 20),
    margin: float = 0.2,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on documents with a non-null `lang`, sampled up to `limit`.

    Predictions are flagged as ambiguous when the top two scores differ by less than `margin`.
    If there is no labelled text, the model always predicts `UNDETERMINED`.
    """
    sample = sample_labelled_texts(docs, F.col("lang").cast("string"), limit).toArrow()
    sample = sample.sort_by([("key", "ascending"), ("label", "ascending")])
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    code = generate_codewords(max(len(languages), 1), seed)
    weights = np.zeros((code.shape[1], 1 << _FEATURE_BITS), np.float32)
    model = LanguageModel(languages, code, weights, np.ones_like(code), margin)
    if not len(texts):
        return replace(model, languages=np.array([UNDETERMINED]))

    correct_counts = np.ones_like(code)
    total_counts = np.full((len(code), 1), 2.0)
    squared_grad_sum = np.full_like(weights, 1e-3)
    targets = (code > 0).astype(np.float32)
    batches = np.resize(
        np.random.default_rng(seed).permutation(len(texts)), (steps, 64)
    )
    for step, batch in enumerate(batches):
        profiles = _ngram_profiles(texts.take(batch))
        errors = sigmoid(profiles @ weights.T) - targets[labels[batch]]
        if 2 * step >= steps:
            np.add.at(correct_counts, labels[batch], np.abs(errors) < 0.5)
            np.add.at(total_counts, labels[batch], 1)
        gradient = errors.T @ profiles
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    accuracy = correct_counts / total_counts
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct column with each text's `lang_pred`, `score`, `runner_up` and `ambiguous`."""
    return map_texts(
        model.judge, _PREDICTION_SCHEMA, text, row_bytes=SLICE_BYTES // _TEXTS_PER_BATCH
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`.

    Texts are never truncated. Text that is null or has no letters is labelled `und`, scores 0 and
    is flagged as ambiguous. Ties are broken by language name. Duplicate texts and rows get
    identical results, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", predict_language(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: list[str] | None = None
) -> DataFrame:
    """Keep rows unambiguously in one of `languages` (any by default), preserving all columns."""
    prediction = predict_language(model)
    allowed = model.languages.tolist() if languages is None else languages
    return docs.filter(~prediction["ambiguous"] & prediction["lang_pred"].isin(allowed))
