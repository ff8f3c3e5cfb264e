"""Detect licences by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, comment markers, list numbering,
copyright lines and a few spellings, none of which changes its meaning. Canonicalization removes
these differences, so copies can be found with a hash join on their digests. Any other change, even
to a single word, prevents a match.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.arrays import lengths_to_offsets, reduce_runs
from tillflow.llm.batches import map_texts
from tillflow.llm.licence_texts import iter_known_texts
from tillflow.llm.tokens import WORD_BYTE_CLASSES, normalize_texts, from_utf8, to_utf8
from tillflow.sources.scratch import materialize

# Maps spelling variants to their canonical spelling. Applied after whitespace and punctuation are
# stripped, which also makes "non-commercial" equal "noncommercial".
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_SPELLING_VARIANT_PATTERN = "|".join(_SPELLINGS)
# Text to strip from the start of a line, after any comment markers: a copyright statement, an
# "all rights reserved" notice, or a list item number.
_LINE_PREFIX_PATTERN = (
    r"(?m)^[[:punct:] \t]*?(?:"
    r"(?:copyright[ :]*(?:\(c\)|\d{4}|[<\[]y)|\(c\) *\d{4}).*"
    r"|all rights reserved[[:punct:] \t\r]*$"
    r"|(?:\d{1,2}[.)]|(?:[a-z]|[ivx]{2,4})\))[ \t])"
)
_NON_WORD_BYTES = bytes(byte for byte in range(256) if not WORD_BYTE_CLASSES[byte])
_MAX_BROADCAST_DIGESTS = 200_000


def _keep_alphanumeric(texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8(texts)
    lengths = reduce_runs(
        np.add,
        np.frombuffer(data.translate(WORD_BYTE_CLASSES), np.uint8),
        offsets,
        np.int32,
    )
    return from_utf8(
        data.translate(None, _NON_WORD_BYTES), lengths_to_offsets(lengths)
    ).view(pa.string())


def canonical_forms(texts: pa.Array) -> pa.Array:
    """Reduce each text to lowercase alphanumerics, with canonical spelling and no copyright lines.

    If a text contains only such lines, they are kept so that a standalone "all rights reserved"
    notice can still be identified.
    """
    expanded = pc.replace_substring_regex(texts, "&", "and")
    normalized = normalize_texts(
        pc.replace_substring_regex(expanded, "\N{COPYRIGHT SIGN}", "(c)")
    )
    body = pc.replace_substring_regex(normalized, _LINE_PREFIX_PATTERN, "")
    has_words = pc.match_substring_regex(body, "[^[:punct:][:space:]]")
    forms = _keep_alphanumeric(pc.if_else(has_words, body, normalized))
    has_variant = pc.match_substring_regex(forms, _SPELLING_VARIANT_PATTERN)
    replacements = [
        re.sub(_SPELLING_VARIANT_PATTERN, lambda match: _SPELLINGS[match[0]], form)
        for form in forms.filter(has_variant).to_pylist()
    ]
    return pc.replace_with_mask(forms, has_variant, pa.array(replacements, pa.string()))


def canonical_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 hex digest of a text's canonical form."""
    return F.sha2(map_texts(canonical_forms, "string", text), 256)


def load_known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Load the built-in licences and any in `folder` as (`licence`, `text`) rows.

    Licences read from `folder` are named after their files.
    """
    licences, texts = zip(*iter_known_texts())
    builtin_licences = spark.createDataFrame(
        pa.table({"licence": list(licences), "text": list(texts)})
    )
    if folder is None:
        return builtin_licences
    licence_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return builtin_licences.union(
        spark.read.text(folder, wholetext=True).select(licence_name, "value")
    )


def _candidate_passages(text: Column) -> Column:
    """Return an array of the full text and, if it has several, its paragraphs and lines."""

    def make_passage(scope: str, number: Column, part: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"), number.alias("number"), part.alias("text")
        )

    def split_passages(scope: str, separator: str) -> Column:
        passages = F.transform(
            F.split(text, separator), lambda part, i: make_passage(scope, i + 1, part)
        )
        return F.filter(
            passages,
            lambda passage: F.octet_length(passage["text"]) < F.octet_length(text),
        )

    document = F.array(make_passage("document", F.lit(1), text))
    return F.concat(
        document,
        split_passages("paragraph", r"\n[ \t\r]*\n"),
        split_passages("line", "\n"),
    )


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Match each complete document, paragraph and line against the known licences.

    `licences` has `licence` and `text` columns and defaults to `load_known_licences`. The result
    has one row per `doc_id`, with the full text's `digest`, the sorted `licences` found, and
    `matches`: for each licence and `scope` (document, paragraph or line), the 1-based `number` of
    the first matching passage. If the full text matches, only document-level matches are reported.
    Licences with identical wording are all reported.

    Texts are never truncated, and null or empty texts match nothing. Rows with a duplicate or null
    id are merged into one row with the minimum digest. Other columns are ignored, and empty input
    returns no rows.
    """
    licences = load_known_licences(docs.sparkSession) if licences is None else licences
    valid_licences = licences.filter(F.col("text").rlike(r"\p{L}"))
    known_digests = materialize(
        valid_licences.select("licence", canonical_digest().alias("digest")).distinct()
    )
    if known_digests.count() <= _MAX_BROADCAST_DIGESTS:
        known_digests = F.broadcast(known_digests)
    passages = docs.select(
        "doc_id", F.inline(_candidate_passages(F.coalesce("text", F.lit(""))))
    )
    is_document = F.col("scope") == "document"
    is_match = F.col("licence").isNotNull()
    doc_digest = F.min(F.when(is_document, F.col("digest"))).alias("digest")
    first_matches = (
        passages.select("doc_id", "scope", "number", canonical_digest().alias("digest"))
        .join(known_digests, "digest", "left")
        .filter(is_document | is_match)
        .groupBy("doc_id", "licence", "scope")
        .agg(F.min("number").alias("number"), doc_digest)
    )
    all_matches = F.sort_array(
        F.collect_list(F.when(is_match, F.struct("licence", "scope", "number")))
    )
    scanned = first_matches.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), all_matches.alias("found")
    )
    doc_matches = F.filter("found", lambda match: match["scope"] == "document")
    matches = F.when(F.size(doc_matches) > 0, doc_matches).otherwise(F.col("found"))
    licence_names = F.array_distinct(matches["licence"]).alias("licences")
    return scanned.select("doc_id", "digest", licence_names, matches.alias("matches"))
