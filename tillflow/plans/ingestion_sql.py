"""DuckDB reference SQL for the queries in `plans.ingestion`."""

from tillflow import schemas
from tillflow.plans.shared_sql import (
    IN_PERIOD,
    REVIEW_FIELDS,
    SALE_COLUMNS,
    SALES_FIELDS,
    DECODED_REVIEWS,
    curated_sales,
    invoice_time,
    json_objects,
    number,
    stacked_summaries,
    typed_sales,
)

_CSV_FIELDS = """
SELECT len(f) AS field_count, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
       f[4] AS quantity, f[5] AS invoice_date, f[6] AS unit_price, f[7] AS customer_id,
       f[8] AS country
FROM (
    SELECT [if(cell LIKE ',"%', replace(cell[3:-2], '""', '"'), cell[2:])
            FOR cell IN regexp_extract_all(',' || line_text, ',(?:(?:"[^"]*")+|[^,]*)')] AS f
    FROM invoice_csv_lines WHERE line_no <> 1 AND line_text <> ''
)
"""

_JSON_LINES = (
    f"FROM ({json_objects('review_jsonl_lines', 'line_text')}) WHERE body IS NOT NULL"
)

PUBLISHED_SALES = f"SELECT {SALE_COLUMNS} FROM ({_CSV_FIELDS})"

PUBLISHED_REVIEWS = rf"SELECT trim(body, E' \t\r\n') AS payload {_JSON_LINES}"

LOADED_SALES = (
    f"SELECT {SALE_COLUMNS} FROM ({typed_sales(_CSV_FIELDS)}) WHERE field_count = 8"
)

LOADED_REVIEWS = f"SELECT {REVIEW_FIELDS} {_JSON_LINES}"

QUARANTINED_SALES = f"""
SELECT msg_offset,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN {invoice_time()} IS NULL THEN 'bad_date'
            WHEN (units = trunc(units) AND units BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
                THEN 'bad_quantity'
            WHEN isfinite({number("unit_price")}) IS NOT TRUE THEN 'bad_price'
       END AS reason
FROM (SELECT *, {number("quantity")} AS units FROM ({SALES_FIELDS}))
WHERE reason IS NOT NULL
"""

REPLAYED_SALES = rf"""
WITH reread AS (
    SELECT msg_offset, body,
           CASE WHEN invoice_date ~ '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:\d\d)?)?'
                  OR invoice_date ~ '\d{{4}}-\d\d-\d\d \d\d:\d\d'
                THEN try_strptime(invoice_date,
                    ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y', '%Y-%m-%d %H:%M'])::DATE
           END AS sold_on,
           {number("regexp_replace(quantity, ' pcs$', '')")} AS units,
           if(unit_price ~ '-?\d+,\d\d', TRY_CAST(replace(unit_price, ',', '.') AS DOUBLE),
              {number("regexp_replace(unit_price, '^£', '')")}) AS price
    FROM ({SALES_FIELDS}) SEMI JOIN ({QUARANTINED_SALES}) USING (msg_offset)
)
SELECT msg_offset,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN sold_on IS NULL THEN 'bad_date'
            WHEN (units = trunc(units) AND units BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
                THEN 'bad_quantity'
            WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
            ELSE 'recovered'
       END AS outcome,
       if(outcome = 'recovered', sold_on, NULL) AS invoice_date,
       if(outcome = 'recovered', TRY_CAST(units AS INTEGER), NULL) AS quantity,
       if(outcome = 'recovered', price, NULL) AS unit_price
FROM reread
"""


def _field_types_sql(topic: str, table: str, expected_fields: list[str]) -> str:
    return f"""
    SELECT '{topic}' AS topic, field_name,
           CASE lower(coalesce(json_type(body, '/' || field_name), 'missing'))
               WHEN 'varchar' THEN 'string'
               WHEN 'bigint' THEN 'number' WHEN 'ubigint' THEN 'number' WHEN 'double' THEN 'number'
               ELSE lower(coalesce(json_type(body, '/' || field_name), 'missing'))
           END AS json_type,
           list_contains({expected_fields}, field_name) AS is_expected, count(*) AS message_count,
           make_timestamp(min(epoch_us(received_at))) AS first_received,
           make_timestamp(max(epoch_us(received_at))) AS last_received
    FROM (
        SELECT *, unnest(list_distinct(json_keys(body) || {expected_fields})) AS field_name
        FROM ({json_objects(table, "try(decode(payload))")}) WHERE body IS NOT NULL
    )
    GROUP BY ALL
    """


TOPIC_FIELD_TYPES = f"""
{_field_types_sql("sales", "invoice_messages", schemas.SALES_PAYLOAD.names)}
UNION ALL
{_field_types_sql("reviews", "review_messages", schemas.REVIEW_PAYLOAD.names)}
"""

QUARANTINED_REVIEWS = f"""
SELECT msg_offset,
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'no_user'
            WHEN rating IS NULL THEN 'no_rating'
            WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range'
       END AS reason
FROM ({DECODED_REVIEWS}) WHERE reason IS NOT NULL
"""

CURATED_SALES = curated_sales("FROM invoice_lines")

COPIED_REVIEWS = "SELECT * FROM prepared_reviews"

FILE_SUMMARIES = stacked_summaries(f"""
SELECT * FROM ({typed_sales(_CSV_FIELDS, lenient=True)})
JOIN ({LOADED_REVIEWS}) ON user_id = customer_id
WHERE {IN_PERIOD}
""")
