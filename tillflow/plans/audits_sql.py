"""DuckDB reference SQL for the queries in `plans.audits`."""

from tillflow.plans.shared_sql import PERIOD_SALES, SALE_COLUMNS, DECODED_SALES
from tillflow.schemas import SALES

SALES_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_count, count(*) - count({field.name}) AS null_count,
           count(DISTINCT {field.name}) AS distinct_count
    FROM invoice_lines
    """ for field in SALES)

DUPLICATE_LINES = f"""
SELECT *, count(*) AS copies, coalesce(quantity, 0) * (count(*) - 1) AS excess_quantity
FROM invoice_lines GROUP BY {SALE_COLUMNS} HAVING count(*) > 1
"""

RECONCILED_INVOICES = f"""
SELECT invoice_no,
       count(*) FILTER (sent) AS message_count,
       (sum(quantity) FILTER (sent))::BIGINT AS message_quantity,
       count(*) FILTER (NOT sent) AS stored_count,
       coalesce(sum(quantity) FILTER (NOT sent), 0)::BIGINT AS stored_quantity,
       CASE WHEN stored_count = 0 THEN 'missing'
            WHEN message_count = stored_count AND message_quantity = stored_quantity THEN 'equal'
            ELSE 'different' END AS status
FROM (
    SELECT invoice_no, quantity, true AS sent FROM ({DECODED_SALES})
    UNION ALL
    SELECT invoice_no, quantity, false FROM invoice_lines
)
WHERE invoice_no <> '' GROUP BY invoice_no HAVING bool_or(sent)
"""

JOIN_INFLATION = f"""
SELECT month, coalesce(sum(quantity), 0)::BIGINT AS sold_quantity,
       coalesce(sum(quantity) FILTER (reviews > 0), 0)::BIGINT AS reviewed_quantity,
       coalesce(sum(quantity * reviews), 0)::BIGINT AS joined_quantity,
       sum(reviews)::BIGINT AS joined_rows
FROM (
    SELECT *, (SELECT count(*) FROM prepared_reviews WHERE user_id = customer_id) AS reviews
    FROM ({PERIOD_SALES})
)
GROUP BY month
"""

JOIN_COVERAGE = """
SELECT customer_id, count(*) FILTER (sold) AS line_count,
       count(*) FILTER (NOT sold) AS review_count,
       line_count * review_count AS pair_count,
       CASE WHEN pair_count > 0 THEN 'both' WHEN line_count > 0 THEN 'sales_only'
            ELSE 'reviews_only' END AS found_in
FROM (
    SELECT customer_id, true AS sold FROM invoice_lines
    UNION ALL
    SELECT user_id, false FROM prepared_reviews
)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SPLIT_CUSTOMER_KEYS = rf"""
SELECT regexp_replace(regexp_replace(trim(k.customer_id, ' '), ' +', ' ', 'g'), '^(\d+)\.0$', '\1')
           AS customer_id,
       count(*) AS spellings, sum(k.line_count)::BIGINT AS line_count,
       sum(k.review_count)::BIGINT AS review_count,
       (sum(k.line_count) * sum(k.review_count) - sum(pair_count))::BIGINT AS missed_pairs
FROM ({JOIN_COVERAGE}) k WHERE trim(k.customer_id, ' ') <> '' GROUP BY 1 HAVING count(*) > 1
"""
