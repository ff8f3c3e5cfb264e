"""DuckDB reference queries defining the expected results of `plans.tables`."""

from tillflow.plans.shared_sql import (
    IN_PERIOD,
    LENIENT_DECODED_SALES,
    LINE_AMOUNT,
    PERIOD_PAIRS,
    SALE_COLUMNS,
    DECODED_REVIEWS,
    DECODED_SALES,
)

JOINED_SALES = (
    "SELECT * FROM invoice_lines JOIN prepared_reviews ON user_id = customer_id"
)

LEFT_JOINED_SALES = """
SELECT * FROM invoice_lines LEFT JOIN prepared_reviews ON user_id = customer_id
"""

SALES_WITH_NEW_INVOICES = f"""
SELECT * FROM invoice_lines
UNION ALL
SELECT {SALE_COLUMNS} FROM ({DECODED_SALES}) ANTI JOIN invoice_lines USING (invoice_no)
WHERE invoice_no <> ''
"""

UPSERTED_REVIEWS = f"""
SELECT user_id, asin, rating, timestamp_ms,
       CASE WHEN NOT sent THEN 'kept'
            WHEN bool_and(sent) OVER (PARTITION BY user_id, asin) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (
    SELECT *, false AS sent FROM prepared_reviews
    UNION ALL BY NAME
    SELECT *, true AS sent FROM ({DECODED_REVIEWS})
)
WHERE user_id IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, asin
    ORDER BY timestamp_ms DESC NULLS LAST, sent DESC, msg_offset DESC, rating DESC NULLS LAST
) = 1
"""

BACKFILLED_PAIRS = f"""
WITH late AS (
    SELECT * FROM ({DECODED_REVIEWS}) m
    WHERE NOT EXISTS (
        FROM prepared_reviews p
        WHERE p.user_id = m.user_id AND p.asin IS NOT DISTINCT FROM m.asin
          AND p.timestamp_ms IS NOT DISTINCT FROM m.timestamp_ms
    )
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY user_id, asin, timestamp_ms)
)
SELECT invoice_no, stock_code, quantity, invoice_date, customer_id, asin, timestamp_ms, rating
FROM invoice_lines JOIN late ON user_id = customer_id
"""

MERGED_DAILY_SUMMARY = f"""
SELECT invoice_date::VARCHAR AS date,
       (sum(units) FILTER (NOT sent))::BIGINT AS previous_quantity,
       coalesce(sum(units) FILTER (sent), 0)::BIGINT AS added_quantity,
       sum(units)::BIGINT AS total_quantity
FROM (
    SELECT invoice_date, coalesce(quantity, 0) AS units, false AS sent FROM ({PERIOD_PAIRS})
    UNION ALL
    SELECT invoice_date, quantity, true
    FROM ({LENIENT_DECODED_SALES}) JOIN prepared_reviews ON user_id = customer_id WHERE {IN_PERIOD}
)
GROUP BY 1
"""

WAREHOUSE_MONTHS = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       sum({LINE_AMOUNT})::DOUBLE AS total_sales
FROM invoice_lines GROUP BY 1
"""

EXPORTED_SALES = """
SELECT * REPLACE (if(isfinite(unit_price), unit_price, NULL) AS unit_price) FROM invoice_lines
"""
