"""Independent DuckDB statements of the layer datasets, used to test them.

Each ``*_SQL`` constant states what one dataset returns, over DuckDB views
named after the raw tables (``order_messages``, ``reviews``, ...).  They are
written from the dataset definitions, not from the Spark plans, so a test that
compares the two checks both.  Calendar fields are taken in UTC whatever the
DuckDB session's zone, and means are rounded with integer arithmetic.
"""

from __future__ import annotations

# Parse each message's value as a JSON object with the nine declared fields.
_BRONZE_SELECT = r"""
  SELECT
    json_extract_string(j, '$.order_id') AS order_id,
    json_extract_string(j, '$.timestamp') AS "timestamp",
    json_extract_string(j, '$.restaurant_id') AS restaurant_id,
    json_extract_string(j, '$.customer_id') AS customer_id,
    json_extract_string(j, '$.order_type') AS order_type,
    json_extract_string(j, '$.items') AS items,
    CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
    json_extract_string(j, '$.payment_method') AS payment_method,
    json_extract_string(j, '$.order_status') AS order_status
  FROM (
    SELECT CASE WHEN json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT' THEN CAST(t AS JSON) END AS j
    FROM (SELECT decode(value) AS t FROM @messages)
  )"""


def bronze_cte(name: str, messages: str) -> str:
    """CTE ``name`` with the bronze rows of the message relation ``messages``."""
    return f"\n{name} AS ({_BRONZE_SELECT.replace('@messages', messages)}\n)"


BRONZE_ORDERS_CTE = bronze_cte("bronze_orders", "order_messages")

# Live orders followed by history rows.
BRONZE_WITH_HISTORY_CTE = BRONZE_ORDERS_CTE + r""",
bronze_all AS (
  SELECT * FROM bronze_orders
  UNION ALL
  SELECT order_id, "timestamp", restaurant_id, customer_id, order_type, items, total_amount,
         payment_method, order_status
  FROM order_history
)"""

# Order time as a naive UTC timestamp, the line array and its shape.
_ORDER_PARTS = r"""
SELECT *,
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
       THEN CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$')
                 THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 ELSE TRY_CAST("timestamp" AS TIMESTAMP) END
  END AS ts,
  CASE WHEN json_valid(items) THEN json_type(CAST(items AS JSON)) END AS lines_type
FROM {source}"""


def _fact_ctes(source: str) -> str:
    parts = _ORDER_PARTS.replace("{source}", source)
    return rf"""
order_candidates AS (
  SELECT order_id, ts AS order_timestamp, CAST(ts AS DATE) AS order_date,
    CAST(hour(ts) AS INTEGER) AS order_hour, dayname(ts) AS day_of_week,
    coalesce(dayofweek(ts) IN (0, 6), false) AS is_weekend,
    restaurant_id, customer_id, order_type,
    CAST(CASE WHEN lines_type = 'ARRAY' THEN json_array_length(CAST(items AS JSON))
              WHEN lines_type = 'OBJECT' THEN 1 END AS INTEGER) AS item_count,
    TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
    payment_method, order_status
  FROM ({parts})
),
fact_orders AS (
  SELECT * FROM order_candidates
  WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
    AND restaurant_id IS NOT NULL AND coalesce(item_count > 0, false)
    AND coalesce(order_status IN ('completed', 'pending', 'ready', 'delivered', 'preparing', 'confirmed'), false)
    AND coalesce(payment_method IN ('cash', 'card', 'wallet'), false)
    AND coalesce(total_amount > 0, false)
),
line_candidates AS (
  SELECT order_id, restaurant_id, ts AS order_timestamp, CAST(ts AS DATE) AS order_date,
    json_extract_string(e, '$.item_id') AS item_id,
    json_extract_string(e, '$.name') AS item_name,
    json_extract_string(e, '$.category') AS item_category,
    CASE WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(e, '$.quantity') AS INTEGER) END AS item_quantity,
    CASE WHEN json_type(e, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(e, '$.unit_price') AS DECIMAL(10,2)) END AS item_unit_price,
    CASE WHEN json_type(e, '$.subtotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(e, '$.subtotal') AS DECIMAL(10,2)) END AS item_subtotal
  FROM (
    SELECT *, unnest(json_extract(
      CASE WHEN lines_type = 'ARRAY' THEN CAST(items AS JSON)
           WHEN lines_type = 'OBJECT' THEN CAST('[' || items || ']' AS JSON) END, '$[*]')) AS e
    FROM ({parts})
    WHERE lines_type IN ('ARRAY', 'OBJECT')
  )
),
fact_order_items AS (
  SELECT * FROM line_candidates
  WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND item_name IS NOT NULL
    AND restaurant_id IS NOT NULL AND coalesce(item_quantity > 0, false)
    AND coalesce(item_unit_price > 0, false) AND coalesce(item_subtotal > 0, false)
)"""


FACTS_CTES = BRONZE_ORDERS_CTE + "," + _fact_ctes("bronze_orders")
FACTS_WITH_HISTORY_CTES = BRONZE_WITH_HISTORY_CTE + "," + _fact_ctes("bronze_all")

# Keyword classifier over review text, then the two review rules.
_WORDS = "regexp_split_to_array(lower(review_text), '[^\\p{L}]+')"


def _count(words: list[str]) -> str:
    quoted = ", ".join(f"'{w}'" for w in words)
    return f"len(list_filter({_WORDS}, lambda w: w IN ({quoted})))"


def _first(words: list[str]) -> str:
    quoted = ", ".join(f"'{w}'" for w in words)
    return f"coalesce(list_filter({_WORDS}, lambda w: w IN ({quoted}))[1], '')"


_ISSUES = {
    "delivery": ["late", "delayed", "slow"],
    "food_quality": ["cold", "stale", "burnt", "soggy"],
    "pricing": ["overpriced", "expensive"],
    "portion_size": ["tiny", "small", "skimpy"],
}
_POS = _count(["great", "delicious", "excellent", "fresh"])
_NEG = _count(["terrible", "awful", "bad", "worst"])
_ISSUE_COLS = ",\n".join(
    f"CASE WHEN review_text IS NOT NULL THEN CASE WHEN {_count(w)} > 0 THEN 'true' ELSE 'false' END END AS issue_{i},\n"
    f"CASE WHEN review_text IS NOT NULL THEN {_first(w)} END AS issue_{i}_reason"
    for i, w in _ISSUES.items()
)

FACT_REVIEWS_CTES = f"""
classified_reviews AS (
  SELECT review_id, order_id, customer_id, restaurant_id, rating, review_text,
    CASE WHEN review_text IS NOT NULL THEN
      CASE WHEN {_POS} > {_NEG} THEN 'positive' WHEN {_NEG} > {_POS} THEN 'negative' ELSE 'neutral' END
    END AS sentiment,
    {_ISSUE_COLS},
    review_timestamp
  FROM reviews
),
fact_reviews AS (
  SELECT * FROM classified_reviews
  WHERE coalesce(sentiment IN ('positive', 'neutral', 'negative'), false) AND coalesce(rating >= 0, false)
)"""

_TRIM = "regexp_replace(@c, '^\\s+|\\s+$', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.replace("@c", c)


DIMS_CTES = f"""
dim_restaurants AS (
  SELECT restaurant_id, name, city, cuisine, opened_date, is_active, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY updated_at DESC NULLS LAST,
      name NULLS LAST, city NULLS LAST, cuisine NULLS LAST, opened_date NULLS LAST, is_active NULLS LAST) AS rn
    FROM (SELECT {_trim('restaurant_id')} AS restaurant_id, {_trim('name')} AS name, {_trim('city')} AS city,
            {_trim('cuisine')} AS cuisine, opened_date, is_active, updated_at FROM restaurants)
    WHERE restaurant_id IS NOT NULL AND restaurant_id <> ''
  ) WHERE rn = 1
),
clean_customers AS (
  SELECT customer_id, name, email, city, join_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name NULLS LAST, email NULLS LAST,
      city NULLS LAST, join_date NULLS LAST) AS rn
    FROM (SELECT {_trim('customer_id')} AS customer_id, {_trim('name')} AS name, {_trim('email')} AS email,
            {_trim('city')} AS city, join_date FROM customers)
    WHERE customer_id IS NOT NULL AND customer_id <> ''
  ) WHERE rn = 1
)"""


def _mean_money(col: str, scale_pow: int = 2) -> str:
    """Exact half-up mean of a positive two-decimal column to 2 or 6 places."""
    factor = 10 ** (scale_pow - 2)
    units = f"(sum(CAST({col} * 100 AS HUGEINT)) * {factor})"
    n = f"count({col})"
    unit = "0.01" if scale_pow == 2 else "0.000001"
    return f"CAST(CAST((2 * {units} + {n}) // (2 * {n}) AS DECIMAL(38,0)) * {unit} AS DECIMAL({10 if scale_pow == 2 else 14},{scale_pow}))"


def _mean_rating(col: str) -> str:
    n = f"count({col})"
    return f"CAST(CAST((200 * sum(CAST({col} AS HUGEINT)) + {n}) // (2 * {n}) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))"


FACT_ORDERS_SQL = f"WITH {FACTS_CTES} SELECT * FROM fact_orders"
FACT_ORDER_ITEMS_SQL = f"WITH {FACTS_CTES} SELECT * FROM fact_order_items"
FACT_REVIEWS_SQL = (
    f"WITH {FACT_REVIEWS_CTES} SELECT review_id, order_id, customer_id, restaurant_id, rating, review_text, "
    "CAST(json_object('sentiment', sentiment, 'issue_delivery', issue_delivery, "
    "'issue_delivery_reason', issue_delivery_reason, 'issue_food_quality', issue_food_quality, "
    "'issue_food_quality_reason', issue_food_quality_reason, 'issue_pricing', issue_pricing, "
    "'issue_pricing_reason', issue_pricing_reason, 'issue_portion_size', issue_portion_size, "
    "'issue_portion_size_reason', issue_portion_size_reason) AS VARCHAR) AS analysis_json, "
    "sentiment, issue_delivery, issue_delivery_reason, issue_food_quality, issue_food_quality_reason, "
    "issue_pricing, issue_pricing_reason, issue_portion_size, issue_portion_size_reason, review_timestamp "
    "FROM fact_reviews"
)
BACKFILL_SQL = f"WITH {BRONZE_WITH_HISTORY_CTE} SELECT order_id, \"timestamp\", restaurant_id, customer_id, order_type, total_amount, payment_method, order_status FROM bronze_all"

SALES_SUMMARY_SQL = f"""WITH {FACTS_CTES}
SELECT order_date,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  {_mean_money('total_amount', 6)} AS avg_order_value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  CAST(count(DISTINCT restaurant_id) AS BIGINT) AS unique_restaurants,
  CAST(count(DISTINCT CASE WHEN order_type = 'dine_in' THEN order_id END) AS BIGINT) AS dine_in_orders,
  CAST(count(DISTINCT CASE WHEN order_type = 'takeaway' THEN order_id END) AS BIGINT) AS takeaway_orders,
  CAST(count(DISTINCT CASE WHEN order_type = 'delivery' THEN order_id END) AS BIGINT) AS delivery_orders
FROM fact_orders GROUP BY order_date"""

_ORDER_STATS = f"""
order_stats AS (
  SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS lifetime_spend,
    {_mean_money('total_amount')} AS avg_order_value, max(order_date) AS last_order_date
  FROM fact_orders GROUP BY customer_id
)"""

CUSTOMER_ORDER_STATS_SQL = f"WITH {FACTS_CTES}, {_ORDER_STATS} SELECT * FROM order_stats"

_TIER = """CASE WHEN {s} IS NULL THEN NULL WHEN {s} >= 5000 THEN 'Platinum' WHEN {s} >= 2000 THEN 'Gold'
  WHEN {s} >= 1000 THEN 'Silver' ELSE 'Bronze' END"""

CUSTOMER_LOYALTY_TIERS_SQL = f"""WITH {FACTS_CTES}, {_ORDER_STATS}
SELECT customer_id, lifetime_spend, {_TIER.format(s='lifetime_spend')} AS loyalty_tier,
  coalesce(lifetime_spend >= 5000, false) AS is_vip FROM order_stats"""

_REVIEW_STATS = f"""
review_stats AS (
  SELECT customer_id, CAST(count(DISTINCT review_id) AS BIGINT) AS total_reviews,
    {_mean_rating('rating')} AS avg_rating
  FROM fact_reviews GROUP BY customer_id
)"""

CUSTOMER_REVIEW_STATS_SQL = f"WITH {FACT_REVIEWS_CTES}, {_REVIEW_STATS} SELECT * FROM review_stats"

_RESTAURANT_STATS = f"""
restaurant_stats AS (
  SELECT restaurant_id, CAST(count(DISTINCT review_id) AS BIGINT) AS total_reviews,
    CAST({_mean_rating('rating')} AS DOUBLE) AS avg_rating,
    CAST(count_if(rating = 5) AS BIGINT) AS total_5_stars, CAST(count_if(rating = 4) AS BIGINT) AS total_4_stars,
    CAST(count_if(rating = 3) AS BIGINT) AS total_3_stars, CAST(count_if(rating = 2) AS BIGINT) AS total_2_stars,
    CAST(count_if(rating = 1) AS BIGINT) AS total_1_stars,
    CAST(count_if(sentiment = 'positive') AS BIGINT) AS sentiment_positive_count,
    CAST(count_if(sentiment = 'negative') AS BIGINT) AS sentiment_negative_count,
    CAST(count_if(sentiment = 'neutral') AS BIGINT) AS sentiment_neutral_count
  FROM fact_reviews GROUP BY restaurant_id
)"""

RESTAURANT_REVIEW_STATS_SQL = f"WITH {FACT_REVIEWS_CTES}, {_RESTAURANT_STATS} SELECT * FROM restaurant_stats"

RESTAURANT_REVIEWS_SQL = f"""WITH {FACT_REVIEWS_CTES}, {DIMS_CTES}, {_RESTAURANT_STATS}
SELECT s.restaurant_id, d.name AS restaurant_name, d.city, s.total_reviews, s.avg_rating AS average_rating,
  total_5_stars, total_4_stars, total_3_stars, total_2_stars, total_1_stars,
  sentiment_positive_count, sentiment_negative_count, sentiment_neutral_count
FROM restaurant_stats s LEFT JOIN dim_restaurants d ON s.restaurant_id = d.restaurant_id"""

_FAVOURITES = """
fav_restaurant AS (
  SELECT customer_id, name AS favourite_restaurant, order_count FROM (
    SELECT customer_id, name, order_count,
      row_number() OVER (PARTITION BY customer_id ORDER BY order_count DESC, name) AS rn
    FROM (SELECT o.customer_id, d.name, CAST(count(o.order_id) AS BIGINT) AS order_count
          FROM fact_orders o JOIN dim_restaurants d ON o.restaurant_id = d.restaurant_id
          GROUP BY o.customer_id, d.name)
  ) WHERE rn = 1
),
item_totals AS (
  SELECT o.customer_id, i.item_name, CAST(sum(i.item_quantity) AS BIGINT) AS total_quantity
  FROM fact_orders o JOIN fact_order_items i ON o.order_id = i.order_id
  GROUP BY o.customer_id, i.item_name
),
fav_item AS (
  SELECT customer_id, item_name AS favourite_item, total_quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY total_quantity DESC, item_name) AS rn
    FROM item_totals
  ) WHERE rn = 1
)"""

FAVOURITE_RESTAURANT_SQL = f"WITH {FACTS_CTES}, {DIMS_CTES}, {_FAVOURITES} SELECT * FROM fav_restaurant"
FAVOURITE_ITEM_SQL = f"WITH {FACTS_CTES}, {DIMS_CTES}, {_FAVOURITES} SELECT * FROM fav_item"
CUSTOMER_ITEM_QUANTITIES_SQL = f"WITH {FACTS_CTES}, {DIMS_CTES}, {_FAVOURITES} SELECT * FROM item_totals"

DIM_RESTAURANTS_SQL = f"WITH {DIMS_CTES} SELECT * FROM dim_restaurants"

DIM_CUSTOMERS_SQL = f"""WITH {FACTS_CTES}, {DIMS_CTES}
SELECT c.customer_id, c.name, c.email, c.city, c.join_date, {_TIER.format(s='s.spend')} AS loyalty_tier
FROM clean_customers c LEFT JOIN (SELECT customer_id, sum(total_amount) AS spend FROM fact_orders GROUP BY customer_id) s
  ON c.customer_id = s.customer_id"""

CUSTOMER_360_SQL = f"""WITH {FACTS_CTES}, {FACT_REVIEWS_CTES}, {DIMS_CTES}, {_ORDER_STATS}, {_REVIEW_STATS}, {_FAVOURITES}
SELECT c.customer_id, c.name AS customer_name, c.email, c.city, c.join_date,
  {_TIER.format(s='os.lifetime_spend')} AS loyalty_tier,
  CAST(coalesce(os.total_orders, 0) AS BIGINT) AS total_orders,
  CAST(coalesce(os.lifetime_spend, 0) AS DECIMAL(20,2)) AS lifetime_spend,
  CAST(coalesce(os.avg_order_value, 0) AS DECIMAL(10,2)) AS avg_order_value,
  os.last_order_date,
  CAST(coalesce(rs.total_reviews, 0) AS BIGINT) AS total_reviews,
  CAST(coalesce(rs.avg_rating, 0) AS DECIMAL(10,2)) AS avg_rating,
  fi.favourite_item, fr.favourite_restaurant,
  coalesce(os.lifetime_spend >= 5000, false) AS is_vip
FROM clean_customers c
LEFT JOIN order_stats os ON c.customer_id = os.customer_id
LEFT JOIN review_stats rs ON c.customer_id = rs.customer_id
LEFT JOIN fav_item fi ON c.customer_id = fi.customer_id
LEFT JOIN fav_restaurant fr ON c.customer_id = fr.customer_id"""
