"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = "\n".join(
    f"line {n} of a long text, with word{n % 977} in it" for n in range(6000)
)

# Null, empty, blank, short, non-ASCII and very long texts, irregular whitespace, and one long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "12 34 !!",
    "Ünïcödé ΣΊΣΥΦΟΣ 東京 🙂 \x00 ▁x",
    "  two  spaces\r\n\n \x0b\x0ctab\t it's <|endoftext|> é   end ",
    "ab" * 1500,
    LONG_TEXT,
]
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "a row without an id")]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = "score verdict key size label count node word digest part rank seed kept row".split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and optional `lang`, plus name-collision columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("x"))
    return spark.createDataFrame(table).coalesce(2).withColumns(conflicting_columns)


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def generate_words(
    rng: random.Random, count: int, syllables: str = "ta ri mo ken su la"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
