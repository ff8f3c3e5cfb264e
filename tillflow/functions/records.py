"""Parsing of JSON strings and CSV lines into struct columns."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_BODY_PATTERN}|[^"\d-]++)*+)({_JSON_NUMBER_PATTERN})'
)
# Matches Spark's output for a fraction, negative zero or overflow, alone or in an array or object.
_REFORMATTED_NUMBER_PATTERN = (
    r'(?s)\A(?:(?=[\[{]).*?[\[:,])?(?:-?\d++\.\d[\dE-]*+|0|"-?Infinity")(?:[,\]}]|\z)'
)
# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_SENTINEL = "\ufdd0"
_QUOTED_CSV_FIELD_PATTERN = r'(?<![^,])(?:"[^"]*+")++'


def evaluate_once(expr: Column) -> Column:
    """Force an expression to be evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would repeat
    an expensive parse. Wrapping the expression in a generator prevents that.
    """
    return F.explode(F.array(expr))


def with_json_record(
    df: DataFrame, text: Column, schema: StructType, verbatim_fields: Sequence[str]
) -> DataFrame:
    """Add a `record` struct parsed from `text`, or null unless it is exactly one valid JSON object.

    A type mismatch nulls only that field, and string fields accept any value as JSON text. Fields
    in `verbatim_fields` also preserve numeric literals as written. Most rows are parsed only once.
    """
    record = _parse_single_value(F.try_validate_utf8(text), schema)
    parsed_df = df.withColumn("record", evaluate_once(record))
    record = F.col("record")
    # Spark can recover from a malformed value, leaving only that field null.
    has_null_field = reduce(or_, [record[name].isNull() for name in schema.names])
    is_malformed = has_null_field & F.json_object_keys(text).isNull()
    # It also reformats unquoted numbers, e.g. 12345678.0 as 1.2345678E7.
    needs_reparse = reduce(
        or_,
        [record[name].rlike(_REFORMATTED_NUMBER_PATTERN) for name in verbatim_fields],
    )
    validated_record = F.when(is_malformed | _escapes_envelope(text), None)
    validated_record = validated_record.when(
        needs_reparse, _preserve_number_literals(record, text, schema)
    ).otherwise(record)
    return parsed_df.withColumn("record", evaluate_once(validated_record))


def _preserve_number_literals(
    record: Column, text: Column, schema: StructType
) -> Column:
    """Reparse string fields with numbers quoted and sentinel-tagged to preserve their formatting."""
    tagged_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )

    def merge_fields(reparsed: Column) -> Column:
        fields = [
            (
                F.regexp_replace(
                    reparsed[field.name],
                    f'"?{_NUMBER_SENTINEL}({_JSON_NUMBER_PATTERN}){_NUMBER_SENTINEL}"?',
                    "$1",
                )
                if field.dataType == StringType()
                else record[field.name]
            )
            for field in schema
        ]
        return F.struct(*fields).cast(schema)

    return F.get(
        F.transform(
            F.array(F.from_json(tagged_json, schema, _STRICT_JSON_OPTIONS)),
            merge_fields,
        ),
        0,
    )


def json_array_size(text: Column) -> Column:
    """Return the element count if `text` is exactly one valid JSON array, otherwise null."""
    size = F.array_size(_parse_single_value(text, ArrayType(StringType())))
    return F.when(~_escapes_envelope(text), size)


def json_field_types(text: Column) -> Column:
    """List each `field_name` and `json_type` in a valid object. Duplicate keys use the last value."""
    tagged_json = F.regexp_replace(text, f'"({_STRING_BODY_PATTERN})', '"s$1')
    types_by_prefix = {
        "s": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
    }

    def describe_field(entry: Column) -> Column:
        type_cases = [
            F.when(entry["value"].startswith(prefix), type_name)
            for prefix, type_name in types_by_prefix.items()
        ]
        json_type = F.coalesce(
            F.when(entry["value"].isNull(), "null"), *type_cases, F.lit("number")
        )
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def deduplicate_keys(entries: Column) -> Column:
        keys, count = entries["key"], F.size(entries)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, count), entry["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) < count, deduplicated).otherwise(
            entries
        )

    entries = F.array(
        F.map_entries(
            F.from_json(tagged_json, "map<string,string>", _STRICT_JSON_OPTIONS)
        )
    )
    return F.transform(F.get(F.transform(entries, deduplicate_keys), 0), describe_field)


def _escapes_envelope(text: Column) -> Column:
    """Check whether `text` could close the envelope's array. Such text is invalid as a field value."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return (
        text.contains("]")
        & text.rlike(r"[}\]]\s*+\]")
        & F.json_object_keys(wrapped).isNull()
    )


def _parse_enveloped(text: Column, data_type: DataType) -> Column:
    """Parse JSON inside an envelope whose trailing flag is reached only after a complete value.

    On its own, `from_json` cannot distinguish malformed JSON from a type mismatch, and it ignores
    trailing content.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"whole":true}'))
    envelope_schema = (
        StructType().add("values", ArrayType(data_type)).add("whole", "boolean")
    )
    return F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value, or return null. The `transform` lambda avoids reparsing."""

    def unwrap(envelope: Column) -> Column:
        values = envelope["values"]
        return F.when(envelope["whole"] & (F.size(values) == 1), F.get(values, 0))

    return F.get(F.transform(F.array(_parse_enveloped(text, data_type)), unwrap), 0)


def with_csv_record(df: DataFrame, line: Column, schema: StructType) -> DataFrame:
    """Parse a CSV line by position into a `record` struct of strings, and add `field_count`.

    Empty fields become empty strings, and missing trailing fields become null. Spark parses both
    as null, so the field count is used to distinguish them.
    """
    without_quoted_fields = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_CSV_FIELD_PATTERN, "")
    )
    parsed = F.struct(
        F.from_csv(line, schema.simpleString(), {"escape": '"'}).alias("fields"),
        F.size(F.split(without_quoted_fields.otherwise(line), ",")).alias("count"),
    )
    fields = [
        F.when(
            F.col("record.count") > position,
            F.coalesce(f"record.fields.{name}", F.lit("")),
        )
        for position, name in enumerate(schema.names)
    ]
    return df.withColumn("record", evaluate_once(parsed)).withColumns(
        {"field_count": F.col("record.count"), "record": F.struct(*fields).cast(schema)}
    )
