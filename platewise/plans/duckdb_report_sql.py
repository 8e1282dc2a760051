"""Independent DuckDB statements of the reports, quality counts, change feeds,
stream results and refresh counts, used to test them.

They build on the layer statements of ``duckdb_sql`` and follow each report's
definition directly (plain windows and joins, no skew handling), so they also
serve as a brute-force check of the distributed plans.
"""

from __future__ import annotations

from platewise.plans.duckdb_sql import (
    BRONZE_ORDERS_CTE,
    BRONZE_WITH_HISTORY_CTE,
    DIMS_CTES,
    FACT_REVIEWS_CTES,
    FACTS_CTES,
    FACTS_WITH_HISTORY_CTES,
    _RESTAURANT_STATS,
    _mean_money,
    bronze_cte,
)

BRONZE_COLUMNS = (
    'order_id, "timestamp", restaurant_id, customer_id, order_type, items, total_amount, payment_method, order_status'
)

# Order time text as a naive UTC timestamp; NULL unless it has the accepted form.
ORDER_TIME = r"""CASE WHEN regexp_full_match(@c, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
  THEN CASE WHEN regexp_matches(@c, '(Z|[+-]\d{2}:\d{2})$')
            THEN TRY_CAST(@c AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(@c AS TIMESTAMP) END END"""


def _order_time(col: str) -> str:
    return ORDER_TIME.replace("@c", col)


def _month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def _week(col: str) -> str:
    return f"CAST(date_trunc('week', {col} AT TIME ZONE 'UTC') AS DATE)"


def _is_true(col: str) -> str:
    return f"lower(trim({col})) = 'true'"


DIM_MENU_ITEMS_CTE = """
dim_menu_items AS (
  SELECT item_id, restaurant_id, name, category, price, is_available, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST,
      restaurant_id NULLS LAST, name NULLS LAST, category NULLS LAST, price NULLS LAST, is_available NULLS LAST) AS rn
    FROM (SELECT regexp_replace(item_id, '^\\s+|\\s+$', '', 'g') AS item_id,
            regexp_replace(restaurant_id, '^\\s+|\\s+$', '', 'g') AS restaurant_id,
            regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
            regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS category,
            price, is_available, updated_at FROM menu_items)
    WHERE item_id IS NOT NULL AND item_id <> ''
  ) WHERE rn = 1
)"""

DIM_MENU_ITEMS_SQL = f"WITH {DIM_MENU_ITEMS_CTE} SELECT * FROM dim_menu_items"

# --- quality -----------------------------------------------------------------------

_ORDER_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_order_timestamp": "order_timestamp IS NOT NULL",
    "valid_customer_id": "customer_id IS NOT NULL",
    "valid_restaurant_id": "restaurant_id IS NOT NULL",
    "valid_item_count": "item_count > 0",
    "valid_order_status": "order_status IN ('completed', 'pending', 'ready', 'delivered', 'preparing', 'confirmed')",
    "valid_payment_method": "payment_method IN ('cash', 'card', 'wallet')",
    "valid_total_amount": "total_amount > 0",
}
_LINE_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_item_id": "item_id IS NOT NULL",
    "valid_item_name": "item_name IS NOT NULL",
    "valid_restaurant_id": "restaurant_id IS NOT NULL",
    "valid_quantity": "item_quantity > 0",
    "valid_unit_price": "item_unit_price > 0",
    "valid_subtotal": "item_subtotal > 0",
}
_REVIEW_RULES = {
    "valid_sentiment": "sentiment IN ('positive', 'neutral', 'negative')",
    "non_negative_rating": "rating >= 0",
}


def _failures(rules: dict[str, str], rows: str, kept: str) -> str:
    parts = [
        f"SELECT '{name}' AS rule_name, CAST(count_if(NOT coalesce({pred}, false)) AS BIGINT) AS failed_rows, "
        f"CAST((SELECT count(*) FROM {rows}) AS BIGINT) AS total_rows, "
        f"CAST((SELECT count(*) FROM {kept}) AS BIGINT) AS kept_rows FROM {rows}"
        for name, pred in rules.items()
    ]
    return "\nUNION ALL\n".join(parts)


ORDER_QUALITY_FAILURES_SQL = f"WITH {FACTS_CTES}\n" + _failures(_ORDER_RULES, "order_candidates", "fact_orders")
ITEM_QUALITY_FAILURES_SQL = f"WITH {FACTS_CTES}\n" + _failures(_LINE_RULES, "line_candidates", "fact_order_items")
REVIEW_QUALITY_FAILURES_SQL = f"WITH {FACT_REVIEWS_CTES}\n" + _failures(
    _REVIEW_RULES, "classified_reviews", "fact_reviews"
)

# --- customers --------------------------------------------------------------------

CUSTOMER_RFM_SQL = f"""WITH {FACTS_CTES},
per AS (
  SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_id) AS frequency,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS monetary
  FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
r AS (
  SELECT customer_id,
    CAST(date_diff('day', last_date, (SELECT max(order_date) FROM fact_orders WHERE customer_id IS NOT NULL)) AS INTEGER) AS recency_days,
    frequency, monetary
  FROM per
)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
  CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days ASC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS r_score,
  CAST(5 - floor(5 * (rank() OVER (ORDER BY frequency DESC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS f_score,
  CAST(5 - floor(5 * (rank() OVER (ORDER BY monetary DESC) - 1) / (SELECT count(*) FROM r)) AS INTEGER) AS m_score
FROM r"""

_DAYS = """
days AS (SELECT DISTINCT customer_id, order_date FROM fact_orders WHERE customer_id IS NOT NULL)"""

NEW_VS_RETURNING_BY_DAY_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES}, {_DAYS},
firsts AS (SELECT customer_id, min(order_date) AS first_date FROM days GROUP BY customer_id)
SELECT d.order_date, CAST(count_if(d.order_date = f.first_date) AS BIGINT) AS new_customers,
  CAST(count_if(d.order_date > f.first_date) AS BIGINT) AS returning_customers
FROM days d JOIN firsts f ON d.customer_id = f.customer_id GROUP BY d.order_date"""

CUSTOMER_ORDER_GAPS_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES}, {_DAYS},
gaps AS (
  SELECT customer_id, date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM days
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2"""

COHORT_RETENTION_BY_JOIN_MONTH_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES}, {DIMS_CTES},
members AS (SELECT customer_id, {_month('join_date')} AS cohort_month FROM clean_customers WHERE join_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month),
active AS (SELECT DISTINCT customer_id, {_month('order_date')} AS order_month FROM fact_orders WHERE customer_id IS NOT NULL)
SELECT m.cohort_month, a.order_month, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(count(*) AS BIGINT) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN members m ON a.customer_id = m.customer_id JOIN sizes s ON s.cohort_month = m.cohort_month
WHERE a.order_month >= m.cohort_month
GROUP BY m.cohort_month, a.order_month, s.cohort_size"""

CUSTOMER_FAVOURITE_CUISINE_SQL = f"""WITH {FACTS_CTES}, {DIMS_CTES},
c AS (
  SELECT o.customer_id, lower(d.cuisine) AS cuisine, count(DISTINCT o.order_id) AS n
  FROM fact_orders o JOIN dim_restaurants d ON o.restaurant_id = d.restaurant_id
  WHERE d.cuisine IS NOT NULL GROUP BY o.customer_id, lower(d.cuisine)
)
SELECT customer_id, cuisine AS favourite_cuisine, CAST(n AS BIGINT) AS cuisine_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, cuisine) AS rn FROM c
) WHERE rn = 1"""

CUSTOMER_CITY_MOVES_SQL = """WITH
r AS (SELECT DISTINCT * FROM customer_changes WHERE lower(op) IN ('insert', 'update') AND city IS NOT NULL),
l AS (SELECT customer_id, seq, city, lag(city) OVER (PARTITION BY customer_id ORDER BY seq) AS prev FROM r)
SELECT customer_id, CAST(count(*) AS BIGINT) AS changes,
  CAST(count_if(prev IS NOT NULL AND prev <> city) AS BIGINT) AS city_moves, arg_max(city, seq) AS last_city
FROM l GROUP BY customer_id"""

APPLY_CUSTOMER_CHANGES_SQL = """WITH
candidates AS (
  SELECT customer_id, name, email, city, join_date, CAST(0 AS BIGINT) AS seq, false AS deleted
  FROM customers WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT customer_id, name, email, city, join_date, seq, lower(op) = 'delete' AS deleted FROM customer_changes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, name NULLS LAST, email NULLS LAST,
    city NULLS LAST, join_date NULLS LAST) AS rn
  FROM candidates
)
SELECT customer_id, name, email, city, join_date, seq AS last_seq FROM ranked WHERE rn = 1 AND NOT deleted"""

# --- menu, baskets and sales ---------------------------------------------------------

ITEM_PAIR_CO_OCCURRENCE_SQL = f"""WITH {FACTS_CTES},
baskets AS (SELECT DISTINCT order_id, item_name FROM fact_order_items),
support AS (SELECT item_name, count(*) AS a_orders FROM baskets GROUP BY item_name),
pairs AS (
  SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS pair_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_name < b.item_name
  GROUP BY a.item_name, b.item_name HAVING count(*) >= 20
)
SELECT item_a, item_b, CAST(pair_orders AS BIGINT) AS pair_orders, CAST(s.a_orders AS BIGINT) AS a_orders,
  pair_orders / s.a_orders AS confidence
FROM pairs JOIN support s ON s.item_name = pairs.item_a"""

MENU_PRICE_DRIFT_SQL = f"""WITH {FACTS_CTES}, {DIM_MENU_ITEMS_CTE}
SELECT i.item_id, m.price AS menu_price, CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(i.item_unit_price <> m.price) AS BIGINT) AS off_price_lines,
  min(i.item_unit_price) AS min_unit_price, max(i.item_unit_price) AS max_unit_price
FROM fact_order_items i JOIN dim_menu_items m ON i.item_id = m.item_id
WHERE m.price IS NOT NULL GROUP BY i.item_id, m.price"""

MENU_CATEGORY_MIX_SQL = f"""WITH {FACTS_CTES}
SELECT lower(trim(item_category)) AS category, {_month('order_date')} AS order_month, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(item_quantity) AS BIGINT) AS quantity, CAST(sum(item_subtotal) AS DECIMAL(20,2)) AS revenue
FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY 1, 2"""

TOP_ITEMS_PER_RESTAURANT_SQL = f"""WITH {FACTS_CTES},
t AS (
  SELECT restaurant_id, item_name, CAST(sum(item_quantity) AS BIGINT) AS quantity,
    CAST(sum(item_subtotal) AS DECIMAL(20,2)) AS revenue
  FROM fact_order_items GROUP BY restaurant_id, item_name
)
SELECT restaurant_id, CAST(rk AS INTEGER) AS "rank", item_name, quantity, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY quantity DESC, item_name) AS rk FROM t
) WHERE rk <= 5"""

ORDER_TOTAL_MISMATCHES_SQL = f"""WITH {FACTS_CTES},
single AS (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1),
lines AS (SELECT order_id, sum(item_subtotal) AS s FROM fact_order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount AS order_total, CAST(coalesce(l.s, 0) AS DECIMAL(20,2)) AS lines_total,
  CAST(o.total_amount - coalesce(l.s, 0) AS DECIMAL(21,2)) AS difference
FROM fact_orders o JOIN single ON o.order_id = single.order_id LEFT JOIN lines l ON o.order_id = l.order_id
WHERE o.total_amount <> coalesce(l.s, 0)"""

HOURLY_ORDER_PROFILE_SQL = f"""WITH {FACTS_CTES}
SELECT day_of_week, order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, {_mean_money('total_amount')} AS avg_order_value
FROM fact_orders GROUP BY day_of_week, order_hour"""

WEEKEND_VS_WEEKDAY_SALES_SQL = f"""WITH {FACTS_CTES}
SELECT is_weekend, CAST(count(DISTINCT order_date) AS BIGINT) AS days, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
  count(DISTINCT order_id) / count(DISTINCT order_date) AS orders_per_day,
  count(DISTINCT CASE WHEN order_type = 'delivery' THEN order_id END) / count(DISTINCT order_id) AS delivery_share
FROM fact_orders GROUP BY is_weekend"""

CHANNEL_MIX_BY_RESTAURANT_SQL = f"""WITH {FACTS_CTES}
SELECT restaurant_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(count(DISTINCT CASE WHEN order_type = 'dine_in' THEN order_id END) AS BIGINT) AS dine_in_orders,
  CAST(count(DISTINCT CASE WHEN order_type = 'takeaway' THEN order_id END) AS BIGINT) AS takeaway_orders,
  CAST(count(DISTINCT CASE WHEN order_type = 'delivery' THEN order_id END) AS BIGINT) AS delivery_orders,
  CAST(count(DISTINCT CASE WHEN order_type IS NULL OR order_type NOT IN ('dine_in', 'takeaway', 'delivery')
                           THEN order_id END) AS BIGINT) AS other_orders,
  count(DISTINCT CASE WHEN order_type = 'delivery' THEN order_id END) / count(DISTINCT order_id) AS delivery_share
FROM fact_orders GROUP BY restaurant_id"""

_TIMED_BRONZE = f"""
timed_bronze AS (SELECT *, {_order_time('"timestamp"')} AS ts FROM bronze_orders)"""

PAYMENT_MIX_BY_DAY_SQL = f"""WITH {BRONZE_ORDERS_CTE}, {_TIMED_BRONZE}
SELECT CAST(ts AS DATE) AS order_date, payment_method, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(total_amount) AS amount
FROM timed_bronze WHERE ts IS NOT NULL GROUP BY 1, 2"""

ORDER_STATUS_BY_DAY_SQL = f"""WITH {BRONZE_ORDERS_CTE}, {_TIMED_BRONZE}
SELECT CAST(ts AS DATE) AS order_date, order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM timed_bronze WHERE ts IS NOT NULL GROUP BY 1, 2"""

RESTAURANT_DAILY_SALES_SQL = f"""WITH {FACTS_CTES}
SELECT restaurant_id, order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, {_mean_money('total_amount')} AS avg_order_value
FROM fact_orders GROUP BY restaurant_id, order_date"""

REVENUE_BY_CUISINE_MONTH_SQL = f"""WITH {FACTS_CTES}, {DIMS_CTES}
SELECT lower(d.cuisine) AS cuisine, {_month('o.order_date')} AS order_month,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_orders o JOIN dim_restaurants d ON o.restaurant_id = d.restaurant_id GROUP BY 1, 2"""

TOP_RESTAURANTS_PER_CITY_SQL = f"""WITH {FACTS_CTES}, {DIMS_CTES},
t AS (
  SELECT d.city, o.restaurant_id, d.name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue,
    CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
  FROM fact_orders o JOIN dim_restaurants d ON o.restaurant_id = d.restaurant_id
  WHERE d.city IS NOT NULL GROUP BY d.city, o.restaurant_id, d.name
)
SELECT city, CAST(rk AS INTEGER) AS "rank", restaurant_id, name, revenue, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, restaurant_id) AS rk FROM t
) WHERE rk <= 3"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {FACTS_CTES}
SELECT item_count, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM fact_orders) AS share,
  {_mean_money('total_amount')} AS avg_order_value
FROM fact_orders GROUP BY item_count"""

DAILY_ACTIVE_RESTAURANTS_SQL = f"""WITH {FACTS_CTES}, {DIMS_CTES},
a AS (SELECT DISTINCT order_date, restaurant_id FROM fact_orders)
SELECT a.order_date, CAST(count(*) AS BIGINT) AS active_restaurants,
  CAST(count_if(d.restaurant_id IS NULL) AS BIGINT) AS unknown_restaurants,
  CAST(count_if(d.is_active = false) AS BIGINT) AS inactive_restaurants
FROM a LEFT JOIN dim_restaurants d ON a.restaurant_id = d.restaurant_id GROUP BY a.order_date"""

RESTAURANT_NAMESAKES_SQL = f"""WITH {DIMS_CTES}
SELECT name, CAST(count(DISTINCT restaurant_id) AS BIGINT) AS restaurants,
  coalesce(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), CAST([] AS VARCHAR[])) AS cities
FROM dim_restaurants GROUP BY name HAVING count(DISTINCT restaurant_id) >= 2"""

# --- messages -----------------------------------------------------------------------

DUPLICATE_ORDER_MESSAGES_SQL = f"""WITH {BRONZE_ORDERS_CTE}
SELECT order_id, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(DISTINCT ({BRONZE_COLUMNS})) AS BIGINT) AS distinct_payloads,
  coalesce(list_sort(list(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL)), CAST([] AS VARCHAR[])) AS statuses
FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

LATE_ARRIVING_MESSAGES_SQL = f"""WITH
texts AS (
  SELECT "timestamp" AS broker,
    CASE WHEN json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT'
         THEN json_extract_string(CAST(t AS JSON), '$.timestamp') END AS order_text
  FROM (SELECT decode(value) AS t, "timestamp" FROM order_messages)
),
timed AS (SELECT broker, {_order_time('order_text')} AS ts FROM texts),
lags AS (SELECT CAST(ts AS DATE) AS order_date, epoch_us(broker) - epoch_us(ts) AS lag_us FROM timed WHERE ts IS NOT NULL)
SELECT order_date, CAST(count(*) AS BIGINT) AS messages, CAST(count_if(lag_us > 3600000000) AS BIGINT) AS late_messages,
  CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY order_date"""

INGEST_ORDER_STREAM_SQL = f"WITH {BRONZE_ORDERS_CTE} SELECT {BRONZE_COLUMNS} FROM bronze_orders"

BACKFILL_HISTORICAL_ORDERS_SQL = f"WITH {BRONZE_WITH_HISTORY_CTE} SELECT {BRONZE_COLUMNS} FROM bronze_all"

STREAM_DEDUPE_ORDERS_SQL = (
    "WITH "
    + bronze_cte(
        "bronze_unique",
        "(SELECT DISTINCT value FROM order_messages WHERE value IS NOT NULL "
        "UNION ALL SELECT value FROM order_messages WHERE value IS NULL)",
    )
    + f" SELECT {BRONZE_COLUMNS} FROM bronze_unique"
)

STREAM_ORDER_LATEST_STATUS_SQL = """WITH
parsed AS (
  SELECT json_extract_string(j, '$.order_id') AS order_id, json_extract_string(j, '$.restaurant_id') AS restaurant_id,
    json_extract_string(j, '$.order_status') AS order_status,
    CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
    broker, p, o
  FROM (
    SELECT CASE WHEN json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT' THEN CAST(t AS JSON) END AS j,
      broker, p, o
    FROM (SELECT decode(value) AS t, "timestamp" AS broker, "partition" AS p, "offset" AS o FROM order_messages)
  )
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY broker DESC, p DESC, o DESC) AS rn,
    count(*) OVER (PARTITION BY order_id) AS messages
  FROM parsed WHERE order_id IS NOT NULL
)
SELECT order_id, restaurant_id, order_status, total_amount, CAST(messages AS BIGINT) AS messages, broker AS last_seen
FROM ranked WHERE rn = 1"""

# --- reviews -------------------------------------------------------------------------

RATING_SENTIMENT_CROSSTAB_SQL = f"""WITH {FACT_REVIEWS_CTES},
c AS (SELECT rating, sentiment, count(*) AS n FROM fact_reviews GROUP BY rating, sentiment)
SELECT rating, sentiment, CAST(n AS BIGINT) AS reviews, n / sum(n) OVER (PARTITION BY rating) AS share_of_rating FROM c"""

RESTAURANT_RATING_TREND_WEEKLY_SQL = f"""WITH {FACT_REVIEWS_CTES},
w AS (
  SELECT restaurant_id, {_week('review_timestamp')} AS week_start, count(*) AS reviews, avg(rating) AS avg_rating
  FROM fact_reviews WHERE review_timestamp IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY 1, 2
)
SELECT restaurant_id, week_start, CAST(reviews AS BIGINT) AS reviews, avg_rating,
  avg_rating - lag(avg_rating) OVER (PARTITION BY restaurant_id ORDER BY week_start) AS change
FROM w"""

ISSUE_TREND_WEEKLY_SQL = f"""WITH {FACT_REVIEWS_CTES}
SELECT {_week('review_timestamp')} AS week_start, CAST(count(*) AS BIGINT) AS reviews,
  count_if({_is_true('issue_delivery')}) / count(*) AS delivery_rate,
  count_if({_is_true('issue_food_quality')}) / count(*) AS food_quality_rate,
  count_if({_is_true('issue_pricing')}) / count(*) AS pricing_rate,
  count_if({_is_true('issue_portion_size')}) / count(*) AS portion_size_rate
FROM fact_reviews WHERE review_timestamp IS NOT NULL GROUP BY 1"""

RESTAURANT_ISSUE_BREAKDOWN_SQL = f"""WITH {FACT_REVIEWS_CTES}
SELECT restaurant_id, CAST(count(*) AS BIGINT) AS reviews,
  CAST(count_if({_is_true('issue_delivery')}) AS BIGINT) AS delivery_issues,
  CAST(count_if({_is_true('issue_food_quality')}) AS BIGINT) AS food_quality_issues,
  CAST(count_if({_is_true('issue_pricing')}) AS BIGINT) AS pricing_issues,
  CAST(count_if({_is_true('issue_portion_size')}) AS BIGINT) AS portion_size_issues
FROM fact_reviews GROUP BY restaurant_id"""

CUSTOMER_SENTIMENT_COUNTS_SQL = f"""WITH {FACT_REVIEWS_CTES}
SELECT customer_id, CAST(count_if(sentiment = 'positive') AS BIGINT) AS positive_reviews,
  CAST(count_if(sentiment = 'neutral') AS BIGINT) AS neutral_reviews,
  CAST(count_if(sentiment = 'negative') AS BIGINT) AS negative_reviews
FROM fact_reviews GROUP BY customer_id"""

REVIEW_RATE_BY_RESTAURANT_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES},
o AS (SELECT DISTINCT restaurant_id, order_id FROM fact_orders),
r AS (SELECT DISTINCT order_id FROM reviews)
SELECT o.restaurant_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(r.order_id) AS BIGINT) AS reviewed_orders,
  count(r.order_id) / count(*) AS review_rate
FROM o LEFT JOIN r ON o.order_id = r.order_id GROUP BY o.restaurant_id"""

REVIEW_DELAY_BY_RESTAURANT_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES},
f AS (SELECT order_id, min(order_timestamp) AS t FROM fact_orders GROUP BY order_id),
p AS (
  SELECT r.restaurant_id, (epoch_us(r.review_timestamp) - epoch_us(f.t)) / 3600000000.0 AS d
  FROM (SELECT DISTINCT * FROM reviews) r JOIN f ON r.order_id = f.order_id
  WHERE r.review_timestamp IS NOT NULL
),
ranked AS (
  SELECT restaurant_id, d, row_number() OVER (PARTITION BY restaurant_id ORDER BY d) AS rn,
    count(*) OVER (PARTITION BY restaurant_id) AS n
  FROM p
)
SELECT restaurant_id, CAST(max(n) AS BIGINT) AS reviews, max(CASE WHEN rn = (n + 1) // 2 THEN d END) AS median_delay_hours,
  CAST(count_if(d < 0) AS BIGINT) AS early_reviews
FROM ranked GROUP BY restaurant_id"""

UNKNOWN_REFERENCE_REPORT_SQL = f"""WITH {FACTS_CTES}, {FACT_REVIEWS_CTES}, {DIMS_CTES}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, '{key}' AS reference,
  CAST(count_if(f.{key} IS NOT NULL AND d.{key} IS NULL) AS BIGINT) AS "rows",
  CAST(count(DISTINCT CASE WHEN f.{key} IS NOT NULL AND d.{key} IS NULL THEN f.{key} END) AS BIGINT) AS distinct_ids,
  CAST(count_if(f.{key} IS NULL) AS BIGINT) AS null_rows
FROM {src} f LEFT JOIN {dim} d ON f.{key} = d.{key}"""
    for src, key, dim in [
        ("fact_orders", "restaurant_id", "dim_restaurants"),
        ("fact_orders", "customer_id", "clean_customers"),
        ("fact_reviews", "restaurant_id", "dim_restaurants"),
        ("fact_reviews", "customer_id", "clean_customers"),
    ]
)

ANNOTATION_AGREEMENT_SQL = """WITH
per AS (
  SELECT review_id, count(*) AS n, count(DISTINCT annotator_id) AS a,
    min(sentiment) = max(sentiment) AS s, bool_and(issue_delivery) = bool_or(issue_delivery) AS d,
    bool_and(issue_food_quality) = bool_or(issue_food_quality) AS fq,
    bool_and(issue_pricing) = bool_or(issue_pricing) AS pr,
    bool_and(issue_portion_size) = bool_or(issue_portion_size) AS ps
  FROM review_annotations GROUP BY review_id
),
two AS (SELECT * FROM per WHERE n = 2 AND a = 2)
""" + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS label, CAST(count(*) AS BIGINT) AS reviews, CAST(count_if({c}) AS BIGINT) AS agreed, "
    f"count_if({c}) / count(*) AS agreement FROM two"
    for label, c in [
        ("sentiment", "s"),
        ("issue_delivery", "d"),
        ("issue_food_quality", "fq"),
        ("issue_pricing", "pr"),
        ("issue_portion_size", "ps"),
    ]
)

CLASSIFIER_AGREEMENT_SQL = f"""WITH {FACT_REVIEWS_CTES},
fact AS (SELECT DISTINCT review_id, sentiment, issue_delivery, issue_food_quality, issue_pricing, issue_portion_size FROM fact_reviews),
pairs AS (
  SELECT f.*, a.sentiment AS h_sentiment, a.issue_delivery AS h_delivery, a.issue_food_quality AS h_food,
    a.issue_pricing AS h_pricing, a.issue_portion_size AS h_portion
  FROM review_annotations a JOIN fact f ON a.review_id = f.review_id
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS label, CAST(count(*) AS BIGINT) AS pairs, CAST(count_if({cond}) AS BIGINT) AS agreed, "
    f"count_if({cond}) / count(*) AS agreement FROM pairs"
    for label, cond in [
        ("sentiment", "sentiment = h_sentiment"),
        ("issue_delivery", "lower(issue_delivery) = lower(CAST(h_delivery AS VARCHAR))"),
        ("issue_food_quality", "lower(issue_food_quality) = lower(CAST(h_food AS VARCHAR))"),
        ("issue_pricing", "lower(issue_pricing) = lower(CAST(h_pricing AS VARCHAR))"),
        ("issue_portion_size", "lower(issue_portion_size) = lower(CAST(h_portion AS VARCHAR))"),
    ]
)

PREVIEW_REVIEW_CLASSIFICATION_SQL = f"""WITH {FACT_REVIEWS_CTES},
first_ids AS (SELECT DISTINCT review_id FROM reviews ORDER BY review_id LIMIT 3)
SELECT DISTINCT c.review_id, c.review_text,
  CASE WHEN c.review_text IS NOT NULL THEN CAST(json_object('sentiment', sentiment, 'issue_delivery', issue_delivery,
    'issue_delivery_reason', issue_delivery_reason, 'issue_food_quality', issue_food_quality,
    'issue_food_quality_reason', issue_food_quality_reason, 'issue_pricing', issue_pricing,
    'issue_pricing_reason', issue_pricing_reason, 'issue_portion_size', issue_portion_size,
    'issue_portion_size_reason', issue_portion_size_reason) AS VARCHAR) END AS analysis_json,
  sentiment, issue_delivery, issue_food_quality, issue_pricing, issue_portion_size
FROM classified_reviews c JOIN first_ids USING (review_id)"""

LAND_RELATIONAL_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, CAST(count(*) AS BIGINT) AS rows_landed, "
    f"CAST(count(DISTINCT {k}) AS BIGINT) AS distinct_keys FROM {t}"
    for t, k in [
        ("customers", "customer_id"),
        ("restaurants", "restaurant_id"),
        ("menu_items", "item_id"),
        ("order_history", "order_id"),
        ("reviews", "review_id"),
    ]
)

REFRESH_ALL_LAYERS_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES}, {FACT_REVIEWS_CTES}, {DIMS_CTES}, {DIM_MENU_ITEMS_CTE}
SELECT 'bronze_orders' AS table_name, 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows_written FROM bronze_all
UNION ALL SELECT 'fact_orders', 'silver', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', 'silver', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_reviews', 'silver', count(*) FROM fact_reviews
UNION ALL SELECT 'dim_customers', 'silver', count(*) FROM clean_customers
UNION ALL SELECT 'dim_restaurants', 'silver', count(*) FROM dim_restaurants
UNION ALL SELECT 'dim_menu_items', 'silver', count(*) FROM dim_menu_items
UNION ALL SELECT 'sales_summary', 'gold', count(DISTINCT order_date) FROM fact_orders
UNION ALL SELECT 'customer_360', 'gold', count(*) FROM clean_customers
UNION ALL SELECT 'restaurant_reviews', 'gold', count(*) FROM (SELECT DISTINCT restaurant_id FROM fact_reviews)"""

ORDER_RULE_FAILURES_BY_DAY_SQL = f"WITH {FACTS_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT order_date, '{name}' AS rule_name, CAST(count_if(NOT coalesce({pred}, false)) AS BIGINT) AS failed_rows, "
    f"CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count_if(order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL "
    f"AND restaurant_id IS NOT NULL AND coalesce(item_count > 0, false) "
    f"AND coalesce(order_status IN ('completed', 'pending', 'ready', 'delivered', 'preparing', 'confirmed'), false) "
    f"AND coalesce(payment_method IN ('cash', 'card', 'wallet'), false) AND coalesce(total_amount > 0, false)) AS BIGINT) AS kept_rows "
    f"FROM order_candidates GROUP BY order_date"
    for name, pred in _ORDER_RULES.items()
)

CUSTOMER_CHURN_RISK_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES}, {_DAYS},
gaps AS (
  SELECT customer_id, order_date,
    date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM days
),
per AS (
  SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, max(order_date) AS last_order_date
  FROM gaps GROUP BY customer_id HAVING count(*) >= 2
),
scored AS (
  SELECT *, CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM fact_orders)) AS INTEGER) AS days_since_last
  FROM per
)
SELECT customer_id, CAST(order_days AS BIGINT) AS order_days, mean_gap_days, last_order_date, days_since_last
FROM scored WHERE days_since_last > 3 * mean_gap_days"""

DELIVERY_FEE_BY_RESTAURANT_SQL = f"""WITH {FACTS_CTES},
single AS (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1),
lines AS (SELECT order_id, sum(item_subtotal) AS s, count(*) AS n FROM fact_order_items GROUP BY order_id),
fees AS (
  SELECT o.restaurant_id, o.total_amount - l.s AS fee
  FROM fact_orders o JOIN single ON o.order_id = single.order_id JOIN lines l ON o.order_id = l.order_id
  WHERE o.order_type = 'delivery' AND l.n = o.item_count
),
ranked AS (
  SELECT restaurant_id, fee, row_number() OVER (PARTITION BY restaurant_id ORDER BY fee) AS rn,
    count(*) OVER (PARTITION BY restaurant_id) AS n
  FROM fees
)
SELECT restaurant_id, CAST(max(n) AS BIGINT) AS delivery_orders,
  CAST(max(CASE WHEN rn = (n + 1) // 2 THEN fee END) AS DECIMAL(21,2)) AS median_fee,
  CAST(min(fee) AS DECIMAL(21,2)) AS min_fee, CAST(max(fee) AS DECIMAL(21,2)) AS max_fee
FROM ranked GROUP BY restaurant_id"""

SALES_CUBE_SQL = f"""WITH {FACTS_CTES}, {DIMS_CTES},
sales AS (
  SELECT {_month('order_date')} AS month, d.city, lower(d.cuisine) AS cuisine, order_type, order_id, customer_id, total_amount
  FROM fact_orders o LEFT JOIN dim_restaurants d ON o.restaurant_id = d.restaurant_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
    CASE WHEN grouping(cuisine) = 0 THEN 'cuisine' END, CASE WHEN grouping(order_type) = 0 THEN 'order_type' END) AS grouped_by,
  month, city, cuisine, order_type,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM sales GROUP BY CUBE (month, city, cuisine, order_type)"""

RESTAURANT_360_SQL = f"""WITH {FACTS_CTES}, {FACT_REVIEWS_CTES}, {DIMS_CTES}, {_RESTAURANT_STATS},
sold AS (
  SELECT restaurant_id, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS revenue,
    count(DISTINCT customer_id) AS unique_customers, max(order_date) AS last_order_date
  FROM fact_orders GROUP BY restaurant_id
),
repeats AS (
  SELECT restaurant_id, count(*) AS repeat_customers FROM (
    SELECT restaurant_id, customer_id FROM fact_orders GROUP BY ALL HAVING count(DISTINCT order_id) > 1
  ) GROUP BY restaurant_id
),
cancelled AS (
  SELECT restaurant_id, count(DISTINCT order_id) AS cancelled_orders
  FROM bronze_orders WHERE lower(order_status) = 'cancelled' GROUP BY restaurant_id
),
best AS (
  SELECT restaurant_id, item_name AS best_seller
  FROM (SELECT restaurant_id, item_name, sum(item_quantity) AS quantity FROM fact_order_items GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY quantity DESC, item_name) = 1
),
measured AS (
  SELECT d.restaurant_id, d.name, d.city, d.cuisine, coalesce(s.total_orders, 0) AS total_orders,
    CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue, coalesce(s.unique_customers, 0) AS unique_customers,
    coalesce(r.repeat_customers, 0) AS repeat_customers, s.last_order_date, coalesce(c.cancelled_orders, 0) AS cancelled_orders,
    b.best_seller, coalesce(v.total_reviews, 0) AS total_reviews, coalesce(v.avg_rating, 0) AS average_rating
  FROM dim_restaurants d LEFT JOIN sold s ON s.restaurant_id = d.restaurant_id
  LEFT JOIN repeats r ON r.restaurant_id = d.restaurant_id LEFT JOIN cancelled c ON c.restaurant_id = d.restaurant_id
  LEFT JOIN best b ON b.restaurant_id = d.restaurant_id LEFT JOIN restaurant_stats v ON v.restaurant_id = d.restaurant_id
)
SELECT *, CASE WHEN city IS NOT NULL
  THEN 1 + (SELECT count(*) FROM measured o WHERE o.city = m.city AND o.revenue > m.revenue) END AS city_rank
FROM measured m"""

REORDERS_AFTER_REVIEW_SQL = f"""WITH {FACTS_WITH_HISTORY_CTES}, {FACT_REVIEWS_CTES},
judged AS (
  SELECT r.*, EXISTS (
    SELECT 1 FROM fact_orders o WHERE o.customer_id = r.customer_id AND o.restaurant_id = r.restaurant_id
      AND o.order_id <> r.order_id AND o.order_timestamp > r.written AND o.order_timestamp <= r.written + INTERVAL 720 HOUR
  ) AS returned
  FROM (SELECT DISTINCT *, review_timestamp AT TIME ZONE 'UTC' AS written FROM fact_reviews) r
  WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL
    AND written <= (SELECT max(order_timestamp) FROM fact_orders) - INTERVAL 720 HOUR
),
findings AS (
  SELECT unnest(['positive', 'neutral', 'negative', 'issue_delivery', 'issue_food_quality', 'issue_pricing', 'issue_portion_size']) AS finding
)
SELECT finding, count(review_id) AS reviews, count_if(returned) AS returned, count_if(returned) / nullif(count(review_id), 0) AS return_rate
FROM findings LEFT JOIN judged ON CASE finding WHEN 'issue_delivery' THEN issue_delivery = 'true'
  WHEN 'issue_food_quality' THEN issue_food_quality = 'true' WHEN 'issue_pricing' THEN issue_pricing = 'true'
  WHEN 'issue_portion_size' THEN issue_portion_size = 'true' ELSE sentiment = finding END
GROUP BY finding"""

LAND_RELATIONAL_INCREMENTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS source_table, count(*) AS rows_landed, (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"max({mark}) AS high_mark FROM {name}"
    for name, mark in {
        "restaurants": "updated_at", "menu_items": "updated_at", "reviews": "review_timestamp", "customer_changes": "changed_at"
    }.items()
)
