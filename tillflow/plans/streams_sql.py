"""DuckDB reference queries defining the expected results of `plans.streams`."""

from tillflow.plans.shared_sql import (
    IN_PERIOD,
    LENIENT_DECODED_SALES,
    LINE_AMOUNT,
    PERIOD_SALES,
    SALE_COLUMNS,
    SALES_FIELDS,
    DECODED_REVIEWS,
    DECODED_SALES,
    curated_sales,
    invoice_time,
    product_ratings,
)

INGESTED_SALES = f"SELECT {SALE_COLUMNS} FROM ({DECODED_SALES})"

INGESTED_REVIEWS = (
    f"SELECT * EXCLUDE (msg_offset, received_at, body) FROM ({DECODED_REVIEWS})"
)

DISTINCT_SALES = f"""
SELECT DISTINCT ON (payload) {SALE_COLUMNS} FROM ({DECODED_SALES}) WHERE body IS NOT NULL
"""

RAW_MESSAGES = """
SELECT topic, msg_offset, make_timestamp(epoch_us(received_at))::DATE AS received_date,
       decode(payload) AS payload_text
FROM (
    SELECT 'sales' AS topic, * FROM invoice_messages
    UNION ALL
    SELECT 'reviews', * FROM review_messages
)
"""

CURATED_RAW_SALES = curated_sales(LENIENT_DECODED_SALES)

ENRICHED_SALES = f"""
SELECT {SALE_COLUMNS}, r.*
FROM ({LENIENT_DECODED_SALES}) JOIN prepared_reviews r ON user_id = customer_id
"""

JOINED_TOPICS = f"""
SELECT s.msg_offset AS sale_offset, r.msg_offset AS review_offset,
       customer_id, description, quantity, rating
FROM ({DECODED_SALES}) s JOIN ({DECODED_REVIEWS}) r ON user_id = customer_id
WHERE (epoch_us(r.received_at) - epoch_us(s.received_at)) / 3600e6 BETWEEN 0 AND 720
"""

QUANTITY_BY_COUNTRY = f"""
SELECT country, sum(quantity)::BIGINT AS total_quantity
FROM ({ENRICHED_SALES}) WHERE {IN_PERIOD} GROUP BY 1
"""

OPEN_ALERTS = f"""
SELECT description, avg_rating, review_count
FROM ({product_ratings(f"FROM ({PERIOD_SALES}) JOIN ({DECODED_REVIEWS}) ON user_id = customer_id")})
WHERE avg_rating < 3.5
"""

TOPIC_HEALTH = f"""
SELECT date_trunc('hour', arrival) AS hour_start, count(*) AS message_count,
       count(*) - count(body) AS unreadable_count, count(body) - count(sold_at) AS undated_count,
       count(*) FILTER (arrival > sold_at + INTERVAL 1 HOUR) AS late_count
FROM (
    SELECT body, make_timestamp(epoch_us(received_at)) AS arrival, {invoice_time()} AS sold_at
    FROM ({SALES_FIELDS})
)
GROUP BY 1
"""

TRENDING_PRODUCTS = f"""
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, description)
       )::INTEGER AS trend_rank,
       description, sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT description, quantity, invoice_date - unnest(range(7))::INTEGER AS window_start
    FROM ({DECODED_SALES}) WHERE invoice_date IS NOT NULL AND description <> ''
)
GROUP BY window_start, description QUALIFY trend_rank <= 10
"""

INVOICE_DELIVERIES = f"""
WITH lines AS (
    SELECT invoice_no, quantity, {LINE_AMOUNT} AS amount,
           make_timestamp(epoch_us(received_at)) AS arrival
    FROM ({DECODED_SALES}) WHERE invoice_no <> ''
), paused AS (
    SELECT *, arrival > lag(arrival) OVER (PARTITION BY invoice_no ORDER BY arrival)
                        + INTERVAL 30 MINUTE AS starts
    FROM lines
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY invoice_no ORDER BY arrival) AS delivery
    FROM paused
)
SELECT invoice_no, min(arrival) AS first_received, max(arrival) AS last_received,
       count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DOUBLE AS total_sales
FROM numbered GROUP BY invoice_no, delivery
"""

RETAINED_DAYS = f"""
WITH arrived AS (
    SELECT invoice_date, quantity, make_timestamp(epoch_us(received_at))::DATE AS arrival
    FROM ({DECODED_SALES})
), judged AS (
    SELECT quantity, coalesce(invoice_date, arrival) AS history_date,
           CASE WHEN history_date < arrival - 3 THEN 'late'
                WHEN history_date < max(arrival) OVER () - 3 THEN 'expired'
                ELSE 'kept' END AS status
    FROM arrived
)
SELECT history_date, status, count(*) AS message_count, sum(quantity)::BIGINT AS total_quantity
FROM judged GROUP BY 1, 2
"""
