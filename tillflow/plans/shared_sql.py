"""DuckDB SQL fragments shared by the reference queries.

The queries are deliberately naive: they compute every joined row and every window in full, so
they validate the optimizations in the Spark plans instead of reproducing them.
"""

IN_PERIOD = "invoice_date BETWEEN DATE '2010-01-01' AND DATE '2011-12-31'"

LINE_AMOUNT = """
coalesce(TRY_CAST(unit_price::VARCHAR AS DECIMAL(18, 4))::DECIMAL(28, 4) * quantity, 0)
"""

# Round half up to two decimals. DuckDB's round() would round 4.475 down, as its double is inexact.
MEAN_RATING = """
floor((200 * sum(rating::DOUBLE) + count(rating)) / (2 * nullif(count(rating), 0))) / 100
"""

RATING_CATEGORY = "CASE WHEN avg_rating >= 4.5 THEN 'Good' ELSE 'Bad' END"

SALE_COLUMNS = """
invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
"""

PERIOD_SALES = f"""
SELECT *, {LINE_AMOUNT} AS amount, strftime(invoice_date, '%Y-%m') AS month
FROM invoice_lines WHERE {IN_PERIOD}
"""

PERIOD_PAIRS = (
    f"SELECT * FROM ({PERIOD_SALES}) JOIN prepared_reviews ON user_id = customer_id"
)


def product_ratings(pairs_sql: str) -> str:
    """Return a query that aggregates ratings per product from sale-review pairs."""
    return f"""
    SELECT description, {MEAN_RATING} AS avg_rating, count(*) AS review_count,
           {RATING_CATEGORY} AS rating_category
    FROM ({pairs_sql}) WHERE isfinite(rating) GROUP BY description HAVING count(*) >= 5
    """


def stacked_summaries(pairs_sql: str) -> str:
    """Return a query that unions the five summaries of the sale-review pairs."""
    return f"""
    WITH pairs AS ({pairs_sql})
    SELECT 'country' AS summary, country AS label, sum(quantity)::BIGINT AS total_quantity,
           NULL AS avg_rating, NULL AS review_count, NULL AS rating_category
    FROM pairs GROUP BY 2
    UNION ALL
    SELECT 'date', invoice_date::VARCHAR, sum(quantity)::BIGINT, NULL, NULL, NULL
    FROM pairs GROUP BY 2
    UNION ALL
    SELECT 'weekday', dayname(invoice_date), sum(quantity)::BIGINT, NULL, NULL, NULL
    FROM pairs GROUP BY 2
    UNION ALL
    SELECT 'month', strftime(invoice_date, '%Y-%m'), sum(quantity)::BIGINT, NULL, NULL, NULL
    FROM pairs GROUP BY 2
    UNION ALL
    SELECT 'rating', description, NULL, avg_rating, review_count, rating_category
    FROM ({product_ratings("FROM pairs")})
    """


RATED_PRODUCT_SALES = f"""
SELECT r.*, s.total_sales
FROM ({product_ratings(PERIOD_PAIRS)}) r
JOIN (SELECT description, sum(amount) AS total_sales FROM ({PERIOD_SALES}) GROUP BY 1) s
  ON r.description IS NOT DISTINCT FROM s.description
"""


def curated_sales(sales_sql: str) -> str:
    """Return a query that normalizes sales, drops invalid rows and deduplicates the rest."""
    return rf"""
    WITH tidied AS (
        SELECT quantity, invoice_date, unit_price, nullif(regexp_replace(
            trim(COLUMNS('invoice_no|stock_code|description|customer_id|country'), ' '),
            ' +', ' ', 'g'), '')
        FROM ({sales_sql})
    )
    SELECT DISTINCT invoice_no, upper(stock_code) AS stock_code, upper(description) AS description,
           quantity, invoice_date, unit_price,
           regexp_replace(customer_id, '^([0-9]+)\.0$', '\1') AS customer_id, country
    FROM tidied
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL AND quantity <> 0
      AND isfinite(unit_price) AND unit_price >= 0
    """


def json_objects(table: str, expr: str) -> str:
    """Return a query that adds a `body` column: `expr` if it is a JSON object, otherwise null."""
    return f"SELECT *, if(try(json_type({expr})) = 'OBJECT', {expr}, NULL) AS body FROM {table}"


def number(expr: str) -> str:
    """Return an expression that casts a string to a double, or null if it is invalid.

    Underscores are rejected explicitly because DuckDB would otherwise accept 1_000.
    """
    return f"if(contains({expr}, '_'), NULL, TRY_CAST({expr} AS DOUBLE))"


def invoice_time(lenient: bool = False) -> str:
    """Return an expression that parses `invoice_date` as a timestamp, or null if it is invalid."""
    pattern = r"^\d\d?/\d\d?/\d{4} \d\d?:\d\d" + ("" if lenient else "$")
    return f"try_strptime(regexp_extract(invoice_date, '{pattern}'), '%m/%d/%Y %H:%M')"


def typed_sales(raw_sales_sql: str, lenient: bool = False) -> str:
    """Return a query that casts the quantity, date and price strings to their target types."""
    return f"""
    SELECT * REPLACE (
        coalesce(TRY_CAST(trunc({number("quantity")}) AS INTEGER), 0) AS quantity,
        {invoice_time(lenient)}::DATE AS invoice_date,
        coalesce({number("unit_price")}, 0) AS unit_price)
    FROM ({raw_sales_sql})
    """


SALES_FIELDS = f"""
SELECT *, body->>'InvoiceNo' AS invoice_no, body->>'StockCode' AS stock_code,
       body->>'Description' AS description, body->>'Quantity' AS quantity,
       body->>'InvoiceDate' AS invoice_date, body->>'UnitPrice' AS unit_price,
       body->>'CustomerID' AS customer_id, body->>'Country' AS country
FROM ({json_objects("invoice_messages", "try(decode(payload))")})
"""

DECODED_SALES = typed_sales(SALES_FIELDS)

LENIENT_DECODED_SALES = typed_sales(SALES_FIELDS, lenient=True)

REVIEW_FIELDS = """
if(json_type(body, 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
   TRY_CAST(body->>'rating' AS FLOAT), NULL) AS rating,
body->>'title' AS title, body->>'text' AS text, body->>'images' AS images,
body->>'asin' AS asin, body->>'parent_asin' AS parent_asin, body->>'user_id' AS user_id,
if(json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT'),
   TRY_CAST(body->>'timestamp' AS BIGINT), NULL) AS timestamp_ms,
if(json_type(body, 'helpful_vote') IN ('BIGINT', 'UBIGINT'),
   TRY_CAST(body->>'helpful_vote' AS BIGINT), NULL) AS helpful_vote,
if(json_type(body, 'verified_purchase') = 'BOOLEAN',
   TRY_CAST(body->>'verified_purchase' AS BOOLEAN), NULL) AS verified_purchase
"""

DECODED_REVIEWS = f"""
SELECT msg_offset, received_at, body, {REVIEW_FIELDS}
FROM ({json_objects("review_messages", "try(decode(payload))")})
"""
