"""Test decoding of malformed messages and file lines. The corrupted inputs are synthetic."""

import csv
import io
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import building as build
from tests.comparing import assert_rows_equal
from tillflow.operators import decode, drift
from tillflow.schemas import REVIEWS, SALES, REVIEW_PAYLOAD, SALES_PAYLOAD

NAN, INF = float("nan"), float("inf")

INVALID_JSON_OBJECTS = [
    None,
    "",
    "plain text",
    "null",
    '"InvoiceNo"',
    '[{"InvoiceNo": "1"}]',
    '{"InvoiceNo": "1", "rating": 5',
    '{"InvoiceNo": "1", "title": "cut',
    '{"InvoiceNo": "1"} tail',
    '{"InvoiceNo": "1"}}',
    '{"InvoiceNo": "1"}]',
    '{"InvoiceNo": "1"},{"InvoiceNo": "2"}',
    '{"InvoiceNo": "1"}],"x":[1',
    '{"InvoiceNo": "1"} ],"whole":true}',
    build.make_sale_payload() + '],"x":[1',
    build.make_review_payload() + '],"whole":true}',
    '{"InvoiceNo": "1",}',
    "{'InvoiceNo': '1'}",
    '{"InvoiceNo": "1", "rating": NaN}',
    '{"images": [{"url": "a"], "InvoiceNo": "1"}',
    r'{"title": "\u605", "InvoiceNo": "1"}',
    b'{"InvoiceNo": "\xff"}',
]


def decode_field(spark, field, values, **options):
    messages = build.messages(
        spark, *[build.make_sale_payload(**{field: value}) for value in values]
    )
    sales = decode.decode_sales(messages, keep=["msg_offset"], **options)
    return sales.select("msg_offset", SALES.names[SALES_PAYLOAD.names.index(field)])


def test_quantities_are_truncated_and_invalid_values_default_to_zero(spark):
    cases = {"6": 6, "-2": -2, " 7 ": 7, "+1e3": 1000, "2.9": 2, "-2.9": -2, ".5": 0}
    cases |= {12: 12, 3.5: 3}
    cases |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        [None, "", "6 pcs", "1,5", "1d", "0x1p3", "NaN", "inf", "2147483648"], 0
    )
    assert_rows_equal(decode_field(spark, "Quantity", cases), enumerate(cases.values()))


def test_invalid_prices_default_to_zero_but_nan_and_infinity_are_preserved(spark):
    cases = {
        "2.5": 2.5,
        " -1e2": -100.0,
        3: 3.0,
        "NaN": NAN,
        "inf": INF,
        "-Infinity": -INF,
    }
    cases |= dict.fromkeys([None, "", "2,50", "£2.5", "1.5f"], 0.0)
    assert_rows_equal(
        decode_field(spark, "UnitPrice", cases), enumerate(cases.values())
    )


@pytest.mark.parametrize("lenient", [False, True])
@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_dates_must_be_valid_and_match_source_format(spark, configure, lenient, zone):
    configure({"spark.sql.session.timeZone": zone})
    cases = {
        "12/1/2010 8:26": date(2010, 12, 1),
        "01/02/2011 23:59": date(2011, 1, 2),
        "10/17/2010 0:30": date(2010, 10, 17),
        "12/31/1969 23:00": date(1969, 12, 31),
        "12/1/2010 8:26:59": date(2010, 12, 1) if lenient else None,
        "12/1/2010 8:26\n": date(2010, 12, 1) if lenient else None,
    }
    cases |= dict.fromkeys(
        ["12/1/10 8:26", "2/29/2011 1:00", "1/1/2011 24:00", "1/1/2011 1:60"]
    )
    cases |= dict.fromkeys(
        ["12/1/2010", "2010-12-01 08:26", " 12/1/2010 8:26", "", None]
    )
    decoded = decode_field(spark, "InvoiceDate", cases, lenient_dates=lenient)
    assert_rows_equal(decoded, enumerate(cases.values()))


def test_numbers_in_string_fields_preserve_raw_text(spark):
    payload = '{"InvoiceNo":12345678.0, "StockCode": 1e2, "Description":"2.50", "CustomerID":7.10}'
    sales = decode.decode_sales(build.messages(spark, payload))
    assert_rows_equal(
        sales, [("12345678.0", "1e2", "2.50", 0, None, 0.0, "7.10", None)]
    )


def test_negative_zero_overflow_and_nested_numbers_preserve_raw_text(spark):
    sales = decode.decode_sales(
        build.messages(spark, '{"InvoiceNo": -0}', '{"InvoiceNo": 1e400}')
    )
    assert_rows_equal(sales.select("invoice_no"), [("-0",), ("1e400",)])
    images = r'[{"size":12345678.0,"url":"a\":1.50"},-0]'
    payload = (
        f'{{"rating": 4.50, "title": "2.50", "images": {images}, "helpful_vote": 3}}'
    )
    reviews = decode.decode_reviews(build.messages(spark, payload))
    assert_rows_equal(
        reviews["rating", "title", "images", "helpful_vote"], [(4.5, "2.50", images, 3)]
    )


def test_schema_drift_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    payload = (
        r'{"a": 1, "\u0061": "1", "b": 1e400, "c": "true", "": null, "d": {"e": []}}'
    )
    fields = drift.detect_schema_drift(
        build.messages(spark, payload, "[]"), SALES_PAYLOAD
    )
    assert_rows_equal(
        fields.select("field_name", "json_type"),
        [
            ("a", "string"),
            ("b", "number"),
            ("c", "string"),
            ("", "null"),
            ("d", "object"),
        ]
        + [(name, "missing") for name in SALES_PAYLOAD.names],
    )


def test_malformed_message_decodes_to_nulls_and_zeros(spark):
    messages = build.messages(
        spark, *INVALID_JSON_OBJECTS, "{}", '{"invoiceno": "1", "Rating": 5}'
    )
    message_count = len(INVALID_JSON_OBJECTS) + 2
    blank_sale = (None, None, None, 0, None, 0.0, None, None)
    assert_rows_equal(decode.decode_sales(messages), [blank_sale] * message_count)
    assert_rows_equal(decode.decode_reviews(messages), [(None,) * 10] * message_count)


def test_review_type_mismatch_nulls_only_affected_field(spark):
    payload = build.make_review_payload(
        rating="5",
        helpful_vote=2.0,
        verified_purchase="true",
        user_id=7,
        images=[{"url": "a b"}],
    )
    expected = build.review(
        rating=None, helpful_vote=None, verified_purchase=None, images='[{"url":"a b"}]'
    )
    assert_rows_equal(
        decode.decode_reviews(build.messages(spark, payload)), [expected.values()]
    )


def test_payload_fields_are_renamed_to_table_columns(spark):
    joined = spark.createDataFrame(
        [], SALES_PAYLOAD.toDDL() + ", " + REVIEW_PAYLOAD.toDDL()
    )
    assert decode.rename_to_table_columns(joined).columns == SALES.names + REVIEWS.names


special_char_text = st.text(st.sampled_from(list("ab ,\"'\\#\té😀{}")), max_size=6)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(special_char_text, min_size=1, max_size=10), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = decode.parse_sales_lines(
        build.lines(spark, *buffer.getvalue().splitlines())
    )
    expected = [(len(fields), *(fields + [None] * 8)[:8]) for fields in records]
    assert_rows_equal(parsed.select("field_count", "record.*"), expected)
