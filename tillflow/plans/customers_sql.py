"""DuckDB reference SQL for the queries in `plans.customers`."""

from tillflow.plans.shared_sql import (
    LINE_AMOUNT,
    MEAN_RATING,
    PERIOD_SALES,
    RATING_CATEGORY,
)

_REVIEWS_WITH_STARS = """
SELECT *, floor(rating::DOUBLE + 0.5)::INTEGER AS stars FROM prepared_reviews
WHERE rating BETWEEN 1 AND 5
"""

CUSTOMER_SCORECARD = f"""
SELECT s.*, coalesce(reviews, 0) AS review_count, avg_rating
FROM (
    SELECT customer_id, sum(amount)::DOUBLE AS total_sales,
           count(DISTINCT invoice_no) FILTER (quantity > 0 AND invoice_no <> '') AS invoice_count,
           (DATE '2011-12-31' - max(invoice_date) FILTER (quantity > 0))::INTEGER
               AS days_since_purchase
    FROM ({PERIOD_SALES}) WHERE customer_id <> '' GROUP BY 1
) s
LEFT JOIN (
    SELECT user_id, count(*) AS reviews, avg(rating) AS avg_rating
    FROM prepared_reviews WHERE isfinite(rating) GROUP BY 1
) ON user_id = customer_id
"""

COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS first_day
    FROM ({PERIOD_SALES}) WHERE quantity > 0 AND customer_id <> ''
), moods AS (
    SELECT user_id, {MEAN_RATING} AS avg_rating, {RATING_CATEGORY} AS category
    FROM prepared_reviews WHERE isfinite(rating) GROUP BY user_id
), counts AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month, coalesce(category, 'Unrated') AS sentiment,
           datediff('month', first_day, invoice_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM purchases LEFT JOIN moods ON user_id = customer_id GROUP BY ALL
)
SELECT c.*, s.active_customers AS cohort_size, c.active_customers / s.active_customers AS retention
FROM counts c JOIN counts s USING (cohort_month, sentiment) WHERE s.months_since = 0
"""

MATCHED_RETURNS = """
SELECT r.invoice_no, r.customer_id, r.stock_code, r.invoice_date, r.quantity,
       p.invoice_no AS purchase_invoice_no, p.invoice_date AS purchase_date,
       (r.invoice_date - p.invoice_date)::INTEGER AS days_kept
FROM (SELECT *, row_number() OVER () AS line FROM invoice_lines WHERE quantity < 0) r
LEFT JOIN (FROM invoice_lines WHERE quantity > 0 AND customer_id <> '' AND stock_code <> '') p
  ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code
 AND p.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY p.invoice_date DESC, p.invoice_no DESC NULLS LAST
) = 1
"""

LATEST_RATING_AT_SALE = """
SELECT customer_id, invoice_date, total_quantity, count(rating) AS earlier_reviews,
       max(timestamp_ms) AS last_review_ms,
       first(rating ORDER BY timestamp_ms DESC, rating) AS last_rating
FROM (
    SELECT customer_id, invoice_date, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM invoice_lines WHERE customer_id <> '' AND invoice_date IS NOT NULL GROUP BY ALL
)
LEFT JOIN (FROM prepared_reviews WHERE isfinite(rating))
  ON user_id = customer_id AND timestamp_ms < epoch_ms(invoice_date)
GROUP BY ALL
"""

SALES_AROUND_REVIEWS = f"""
WITH reviews AS (
    SELECT *, row_number() OVER () AS review, floor(timestamp_ms / 86400000) AS review_day
    FROM ({_REVIEWS_WITH_STARS}) WHERE user_id <> '' AND timestamp_ms IS NOT NULL
), pairs AS (
    SELECT review, stars, {LINE_AMOUNT} AS amount,
           invoice_date - DATE '1970-01-01' - review_day AS days_after
    FROM reviews LEFT JOIN invoice_lines ON user_id = customer_id
)
SELECT stars, count(DISTINCT review) AS review_count,
       sum(if(days_after BETWEEN -90 AND -1, amount, 0))::DOUBLE AS sales_before,
       sum(if(days_after BETWEEN 1 AND 90, amount, 0))::DOUBLE AS sales_after
FROM pairs GROUP BY 1
"""

LISTING_SUMMARY = f"""
SELECT parent_asin, count(*) AS review_count, avg(rating) AS avg_rating,
       count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
       count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
       count(*) FILTER (stars = 5) AS stars_5,
       avg(rating) FILTER (verified_purchase) AS verified_avg_rating,
       coalesce(sum(try(json_array_length(images))), 0)::BIGINT AS image_count,
       sum(if(helpful_vote > 0, helpful_vote, 0))::BIGINT AS helpful_votes
FROM ({_REVIEWS_WITH_STARS}) GROUP BY 1
"""

MOST_HELPFUL_COMPLAINTS = """
SELECT parent_asin,
       (row_number() OVER (
           PARTITION BY parent_asin
           ORDER BY helpful_vote DESC NULLS LAST, timestamp_ms DESC NULLS LAST, rating,
                    user_id NULLS LAST, title NULLS LAST, text NULLS LAST
       ))::INTEGER AS complaint_rank,
       helpful_vote, timestamp_ms, rating, user_id, title, text
FROM (
    SELECT DISTINCT parent_asin, helpful_vote, timestamp_ms, rating, user_id, title, text
    FROM prepared_reviews WHERE parent_asin IS NOT NULL AND rating >= 1 AND rating < 3.5
)
QUALIFY complaint_rank <= 3
"""

COMPLAINT_TERMS = r"""
WITH rated AS (
    SELECT rating < 3.5 AS complains, replace(lower(text), '<br />', ' ') AS plain
    FROM prepared_reviews WHERE rating BETWEEN 1 AND 5
), counts AS (
    SELECT word, count(*) FILTER (complains) AS complaint_reviews,
           count(*) FILTER (NOT complains) AS other_reviews
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(plain, '\pL+'))) AS word FROM rated)
    GROUP BY word HAVING count(*) >= 5
)
SELECT *, ((complaint_reviews + 1) / (SELECT count(*) + 2 FROM rated WHERE complains))
        / ((other_reviews + 1) / (SELECT count(*) + 2 FROM rated WHERE NOT complains)) AS ratio
FROM counts
"""
