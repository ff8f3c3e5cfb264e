"""DuckDB reference queries defining the expected results of `plans.products`."""

from tillflow.plans.shared_sql import (
    MEAN_RATING,
    PERIOD_PAIRS,
    PERIOD_SALES,
    RATED_PRODUCT_SALES,
    RATING_CATEGORY,
    product_ratings,
)

_SALES_RANK_ORDER = "ORDER BY sum(amount) DESC, description NULLS LAST"

_BASKET_LINES = """
SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
WHERE quantity > 0 AND invoice_no <> '' AND stock_code <> ''
"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER ({_SALES_RANK_ORDER}))::INTEGER AS sales_rank, description,
       sum(amount)::DOUBLE AS total_sales
FROM ({PERIOD_SALES}) GROUP BY description QUALIFY sales_rank <= 10
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
SELECT country, (row_number() OVER (PARTITION BY country {_SALES_RANK_ORDER}))::INTEGER AS sales_rank,
       description, sum(amount)::DOUBLE AS total_sales
FROM ({PERIOD_SALES}) GROUP BY country, description QUALIFY sales_rank <= 10
"""

SALES_SHARES = f"""
SELECT row_number() OVER ({_SALES_RANK_ORDER}) AS sales_rank, description,
       sum(amount)::DOUBLE AS total_sales,
       total_sales / (sum(sum(amount)) OVER ())::DOUBLE AS share,
       (sum(sum(amount)) OVER ({_SALES_RANK_ORDER}))::DOUBLE / (sum(sum(amount)) OVER ())::DOUBLE
           AS cumulative_share
FROM ({PERIOD_SALES}) GROUP BY description HAVING sum(amount) > 0
"""

REVIEW_SALES_CORRELATION = f"""
SELECT count(*) AS product_count,
       nullif(corr(review_count, total_sales::DOUBLE), 'NaN'::DOUBLE) AS correlation
FROM ({RATED_PRODUCT_SALES})
"""

SENTIMENT_VS_SALES = f"""
SELECT rating_category, count(*) AS product_count, sum(p.total_sales)::DOUBLE AS total_sales,
       sum(p.total_sales)::DOUBLE / count(*) AS avg_sales
FROM ({RATED_PRODUCT_SALES}) p GROUP BY 1
"""

CHURN_RISK_PRODUCTS = f"""
SELECT r.description, avg_rating, review_count,
       sum(if(month = '2011-11', amount, 0))::DOUBLE AS previous_sales,
       sum(if(month = '2011-12', amount, 0))::DOUBLE AS last_sales
FROM ({product_ratings(PERIOD_PAIRS)}) r
JOIN ({PERIOD_SALES}) s ON r.description IS NOT DISTINCT FROM s.description
WHERE avg_rating < 3.5 GROUP BY 1, 2, 3 HAVING last_sales < previous_sales
"""

PRODUCT_SCORECARD = f"""
SELECT s.*, coalesce(r.reviews, 0) AS review_count, if(r.reviews >= 5, r.mean, NULL) AS avg_rating
FROM (
    SELECT description, sum(amount)::DOUBLE AS total_sales,
           sum(if(quantity > 0, quantity, 0))::BIGINT AS sold_quantity,
           -sum(if(quantity < 0, quantity, 0))::BIGINT AS returned_quantity,
           count(DISTINCT customer_id) FILTER (quantity > 0 AND customer_id <> '') AS buyer_count
    FROM ({PERIOD_SALES}) GROUP BY 1
) s
LEFT JOIN (
    SELECT description, count(*) AS reviews, {MEAN_RATING} AS mean
    FROM ({PERIOD_PAIRS}) WHERE isfinite(rating) GROUP BY 1
) r ON r.description IS NOT DISTINCT FROM s.description
"""

RATING_ONCE_PER_BUYER = f"""
SELECT description, {MEAN_RATING} AS avg_rating, count(*) AS review_count,
       count(DISTINCT user_id) AS reviewer_count, {RATING_CATEGORY} AS rating_category
FROM (SELECT DISTINCT description, customer_id FROM ({PERIOD_SALES}) WHERE customer_id <> '')
JOIN prepared_reviews ON user_id = customer_id
WHERE isfinite(rating) GROUP BY description HAVING count(*) >= 5
"""

RATING_BY_MONTH = f"""
SELECT *, lag(avg_rating) OVER (PARTITION BY description ORDER BY month) AS previous_rating,
       avg_rating < 3.5 AND coalesce(previous_rating, 3.5) >= 3.5 AS new_alert
FROM (
    SELECT description, month, count(*) AS review_count, {MEAN_RATING} AS avg_rating
    FROM ({PERIOD_PAIRS}) WHERE isfinite(rating) GROUP BY 1, 2 HAVING count(*) >= 5
)
"""

PRODUCT_CATALOG = """
WITH folded AS (
    SELECT upper(trim(stock_code, ' ')) AS code, upper(trim(description, ' ')) AS name,
           invoice_date, unit_price, count(*) OVER (PARTITION BY code, name) AS uses
    FROM invoice_lines WHERE code <> '' AND name <> '' AND isfinite(unit_price) AND unit_price > 0
)
SELECT code AS stock_code, first(name ORDER BY uses DESC, name) AS description,
       count(DISTINCT name) AS name_count, min(invoice_date) AS first_sold,
       max(invoice_date) AS last_sold, median(unit_price) AS median_price
FROM folded GROUP BY code
"""

IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT stock_code, description FROM invoice_lines
    WHERE stock_code <> '' AND description <> '' AND isfinite(unit_price) AND unit_price > 0
), reachable(stock_code, other) AS (
    SELECT DISTINCT stock_code, stock_code FROM named
    UNION
    SELECT r.stock_code, b.stock_code
    FROM reachable r JOIN named a ON a.stock_code = r.other JOIN named b USING (description)
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY 1
"""

BOUGHT_TOGETHER = f"""
WITH lines AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM ({_BASKET_LINES}))
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM lines) / (a.baskets * b.baskets) AS lift
FROM lines a JOIN lines b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE lines AS ({_BASKET_LINES}),
threshold AS (SELECT greatest(10, count(DISTINCT invoice_no) / 500) FROM lines),
found(invoice_no, codes) AS (
    SELECT invoice_no, [stock_code] FROM lines
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= (FROM threshold)
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code) FROM found JOIN lines USING (invoice_no)
    WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= (FROM threshold)
)
SELECT array_to_string(codes, '|') AS stock_codes, len(codes)::INTEGER AS set_size,
       count(*) AS basket_count
FROM found WHERE len(codes) > 1 GROUP BY codes
"""
