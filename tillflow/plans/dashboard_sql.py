"""DuckDB reference SQL for the queries in `plans.dashboard`."""

from tillflow.plans.shared_sql import (
    IN_PERIOD,
    MEAN_RATING,
    PERIOD_PAIRS,
    PERIOD_SALES,
    RATING_CATEGORY,
    SALES_FIELDS,
    invoice_time,
    product_ratings,
    stacked_summaries,
    typed_sales,
)

_PAIR_QUANTITY_AGG = (
    f"sum(quantity)::BIGINT AS total_quantity FROM ({PERIOD_PAIRS}) GROUP BY ALL"
)

QUANTITY_BY_COUNTRY = f"SELECT country, {_PAIR_QUANTITY_AGG}"

QUANTITY_BY_DATE = f"SELECT invoice_date::VARCHAR AS date, {_PAIR_QUANTITY_AGG}"

QUANTITY_BY_WEEKDAY = (
    f"SELECT dayname(invoice_date) AS day_of_week, {_PAIR_QUANTITY_AGG}"
)

QUANTITY_BY_MONTH = f"SELECT month, {_PAIR_QUANTITY_AGG}"

QUANTITY_BY_COUNTRY_ITEM = f"SELECT country, description, {_PAIR_QUANTITY_AGG}"

RATING_SUMMARY = product_ratings(PERIOD_PAIRS)

ALL_SUMMARIES = stacked_summaries(PERIOD_PAIRS)

LOW_RATING_ALERTS = f"""
SELECT description, avg_rating, review_count FROM ({RATING_SUMMARY}) WHERE avg_rating < 3.5
"""

SALES_CUBE = f"""
SELECT grouping(country, month, day_of_week)::INTEGER AS rolled_up, country, month, day_of_week,
       count(*) AS line_count, count(DISTINCT nullif(invoice_no, '')) AS invoice_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales
FROM (SELECT *, dayname(invoice_date) AS day_of_week FROM ({PERIOD_SALES}))
GROUP BY CUBE (country, month, day_of_week) HAVING count(*) > 0
"""

MONTHLY_SALES_GROWTH = f"""
WITH monthly AS (
    SELECT description, month, datediff('month', DATE '2010-01-01', invoice_date) AS age,
           sum(amount) AS total
    FROM ({PERIOD_SALES}) GROUP BY ALL
), compared AS (
    SELECT m.description, m.month, m.total, sum(e.total) AS running,
           if(m.age >= 1, coalesce(sum(e.total) FILTER (e.age = m.age - 1), 0), NULL) AS previous,
           if(m.age >= 12, coalesce(sum(e.total) FILTER (e.age = m.age - 12), 0), NULL) AS year_ago
    FROM monthly m
    JOIN monthly e ON e.description IS NOT DISTINCT FROM m.description AND e.age <= m.age
    GROUP BY m.description, m.month, m.total, m.age
)
SELECT description, month, total::DOUBLE AS total_sales, previous::DOUBLE AS previous_sales,
       year_ago::DOUBLE AS year_ago_sales,
       if(previous > 0, (total - previous)::DOUBLE / previous::DOUBLE, NULL) AS growth,
       running::DOUBLE AS running_sales
FROM compared
"""

DAILY_QUANTITY_TREND = f"""
WITH sales AS ({PERIOD_SALES}), daily AS (
    SELECT country, invoice_date AS sale_date, sum(quantity)::BIGINT AS total_quantity
    FROM (
        SELECT country, invoice_date, quantity FROM sales
        UNION ALL
        SELECT country, DATE '2010-01-01' + unnest(range(730))::INTEGER, 0
        FROM (SELECT DISTINCT country FROM sales)
    )
    GROUP BY ALL
)
SELECT *,
       avg(total_quantity) OVER (in_order ROWS 6 PRECEDING) AS avg_7_days,
       avg(total_quantity) OVER (in_order ROWS 27 PRECEDING) AS avg_28_days
FROM daily WINDOW in_order AS (PARTITION BY country ORDER BY sale_date)
"""

QUANTITY_BY_WEEKDAY_HOUR = f"""
SELECT dayname(invoice_date) AS day_of_week, hour(sold_at)::INTEGER AS hour_of_day,
       count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity
FROM ({typed_sales(f"SELECT *, {invoice_time()} AS sold_at FROM ({SALES_FIELDS})")})
WHERE {IN_PERIOD} GROUP BY ALL
"""

RATING_BY_LINKED_LISTING = f"""
WITH rated AS (FROM buyer_reviews WHERE parent_asin IS NOT NULL AND isfinite(rating)),
entered AS (
    SELECT parent_asin, arg_max(description, link_id) AS description
    FROM listing_links WHERE description <> '' GROUP BY 1
),
votes AS (
    SELECT parent_asin, description, count(DISTINCT user_id) AS buyers
    FROM rated ANTI JOIN entered USING (parent_asin) JOIN invoice_lines ON customer_id = user_id
    WHERE user_id <> '' AND description <> '' AND quantity > 0
      AND floor(timestamp_ms / 86400000) - (invoice_date - DATE '1970-01-01') BETWEEN 0 AND 60
    GROUP BY ALL
),
inferred AS (
    SELECT parent_asin, description FROM votes WHERE buyers >= 3
    QUALIFY count(*) OVER (PARTITION BY parent_asin ORDER BY buyers DESC) = 1
)
SELECT description, count(DISTINCT parent_asin) AS listing_count, count(*) AS review_count,
       {MEAN_RATING} AS avg_rating, {RATING_CATEGORY} AS rating_category
FROM rated JOIN (FROM entered UNION ALL FROM inferred) USING (parent_asin)
GROUP BY description HAVING count(*) >= 5
"""
