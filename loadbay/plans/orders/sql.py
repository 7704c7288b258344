"""DuckDB reference SQL for the order queries, run against the tables in a data directory."""

FIELDS = (
    "customer_id, date, timestamp, order_id, items, amount, mode, restaurant, status, ratings, "
    "feedback"
)

TARGET = "if(status = 'delivered', 'delivered_orders', 'other_status_orders') AS target"

_TYPED_VALUES = """
    CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-(19|20)[0-9]{2}')
         THEN try_strptime(date, '%m-%d-%Y')::DATE END AS order_day,
    CASE WHEN regexp_full_match(timestamp, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN to_timestamp(epoch(order_day + try_cast(timestamp AS TIME))) END AS ordered_at,
    CASE WHEN regexp_full_match(amount, '[0-9]{1,9}') THEN amount::BIGINT END AS price,
    CASE WHEN regexp_full_match(ratings, '[1-5]') THEN ratings::BIGINT END AS rating
"""

# Shared CTEs: ``new_orders`` and ``stored_orders`` (both with typed columns),
# plus ``short_lines``.
WITH_ORDERS = rf"""
WITH data_lines AS (
    SELECT *, len(string_split(line, ',')) AS width FROM food_order_lines WHERE line_no > 1
), short_lines AS (
    SELECT * FROM data_lines WHERE width < 11 AND trim(line, ' ' || chr(9)) <> ''
), clean_lines AS (
    SELECT file_id, line_no,
           translate(lower(regexp_replace(line, '^((?:[^,]*,){{4}}[^,]*):,', '\1,')), '?%&', '')
           AS line
    FROM data_lines WHERE width >= 11
), new_orders AS (
    SELECT *, {_TYPED_VALUES}
    FROM (
        SELECT file_id, line_no, f[1] AS customer_id, f[2] AS date, f[3] AS timestamp,
               f[4] AS order_id, f[5] AS items, f[6] AS amount, f[7] AS mode, f[8] AS restaurant,
               f[9] AS status, f[10] AS ratings, array_to_string(f[11:], ',') AS feedback,
               '1' AS new_col
        FROM (SELECT *, string_split(line, ',') AS f FROM clean_lines)
    )
), stored_orders AS (
    SELECT *, {_TYPED_VALUES} FROM order_history
)
"""

ROUTE_COUNTS = f"""{WITH_ORDERS}
SELECT route, order_count, prefix || order_count AS label
FROM (
    SELECT 'total' AS route, 'Total Count:' AS prefix, count(*) AS order_count FROM new_orders
    UNION ALL
    SELECT 'delivered', 'Delivered count:', count(*) FROM new_orders WHERE status = 'delivered'
    UNION ALL
    SELECT 'other', 'Others count:', count(*) FROM new_orders WHERE status <> 'delivered'
)
"""

_WITH_FILE_COUNTS = f"""{WITH_ORDERS}, good AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (status = 'delivered') AS d
    FROM new_orders GROUP BY file_id
), bad AS (
    SELECT file_id, count(*) AS s, min(line_no) AS first_short_line
    FROM short_lines GROUP BY file_id
)
"""

FILE_OUTCOMES = f"""{_WITH_FILE_COUNTS}
SELECT file_id, if(s IS NULL, 'loaded', 'refused') AS outcome, first_short_line,
       if(s IS NULL, coalesce(d, 0), 0) AS delivered_rows,
       if(s IS NULL, coalesce(n - d, 0), 0) AS other_rows
FROM (SELECT DISTINCT file_id FROM food_order_lines)
LEFT JOIN good USING (file_id) LEFT JOIN bad USING (file_id)
"""

FILE_AUDIT = f"""{_WITH_FILE_COUNTS}
SELECT path AS filename, coalesce(n, 0) AS inserts, coalesce(s, 0) AS rejects,
       inserts + rejects AS total, coalesce(d, 0) AS delivered
FROM order_files LEFT JOIN good USING (file_id) LEFT JOIN bad USING (file_id)
"""

TYPED_ORDERS = f"""{WITH_ORDERS}
SELECT file_id, line_no, nullif(order_id, '') AS order_id, ordered_at, price AS amount, rating,
       CASE WHEN order_id = '' THEN 'order_id' WHEN ordered_at IS NULL THEN 'ordered_at'
            WHEN price IS NULL THEN 'amount' WHEN ratings <> '' AND rating IS NULL THEN 'rating'
       END AS failed_field
FROM new_orders
"""

CLEAN_LINES = f"{WITH_ORDERS} SELECT line || ',1' AS line FROM clean_lines"

ROWS_BEFORE_AND_AFTER = f"""{WITH_ORDERS}
SELECT status, count(stored) AS rows_before, count(*) AS rows_after
FROM (SELECT status, 1 AS stored FROM order_history UNION ALL SELECT status, NULL FROM new_orders)
GROUP BY status
"""

UPSERTED_ORDERS = f"""{WITH_ORDERS}, winners AS (
    SELECT {FIELDS}, new_col FROM new_orders LEFT JOIN order_files USING (file_id)
    WHERE order_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM order_history), 'updated', 'inserted') AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM order_history ANTI JOIN winners USING (order_id)
"""

DISTINCT_STORED_ORDERS = f"""
SELECT {FIELDS}, new_col, count(*) AS copies FROM order_history GROUP BY ALL
"""

REPAIRED_ORDERS = """
SELECT * REPLACE (
    if(repaired, coalesce(feedback, '') || ',' || new_col, feedback) AS feedback, '1' AS new_col)
FROM (SELECT *, coalesce(new_col <> '1', false) AS repaired FROM order_history)
"""

_MONTH = "coalesce(strftime(order_day, '%Y-%m'), 'undated') AS order_month"

MONTHLY_ROWS = f"""{WITH_ORDERS}
SELECT {_MONTH}, count(*) AS row_count, count(DISTINCT nullif(order_id, '')) AS order_ids
FROM stored_orders GROUP BY 1
"""

LATE_ARRIVALS = f"""{WITH_ORDERS}
SELECT *, sum(order_count) OVER (ORDER BY days_late) / sum(order_count) OVER () AS cumulative_share
FROM (
    SELECT (make_timestamp(epoch_us(landed_at))::DATE - order_day)::INT AS days_late,
           count(*) AS order_count, count(DISTINCT file_id) AS files
    FROM new_orders JOIN order_files USING (file_id) WHERE order_day IS NOT NULL GROUP BY 1
)
"""

DAILY_REVENUE = f"""{WITH_ORDERS}
SELECT restaurant, order_day, count(*) AS order_count, sum(price)::BIGINT AS revenue,
       sum(sum(price)) OVER (
           PARTITION BY restaurant ORDER BY order_day RANGE INTERVAL 6 DAYS PRECEDING
       )::BIGINT AS revenue_7d
FROM new_orders WHERE status = 'delivered' AND order_day IS NOT NULL AND price IS NOT NULL
GROUP BY restaurant, order_day
"""

SCORECARD = f"""{WITH_ORDERS}
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT restaurant, count(*) AS order_count, avg((status = 'delivered')::INT) AS delivered_rate,
           avg(rating) AS mean_rating,
           coalesce(sum(price) FILTER (status = 'delivered'), 0)::BIGINT AS revenue
    FROM new_orders WHERE restaurant <> '' GROUP BY restaurant
)
"""

TOP_DISHES = f"""{WITH_ORDERS}, mentions AS (
    SELECT file_id, line_no, restaurant, trim(unnest(string_split(items, ':')), ' ') AS dish
    FROM new_orders WHERE status = 'delivered' AND restaurant <> ''
)
SELECT restaurant,
       row_number() OVER (PARTITION BY restaurant ORDER BY count(*) DESC, dish)::INT AS dish_rank,
       dish, count(*) AS portions, count(DISTINCT (file_id, line_no)) AS order_count
FROM mentions WHERE dish <> '' GROUP BY restaurant, dish QUALIFY dish_rank <= 5
"""

STATUS_TRANSITIONS = f"""{WITH_ORDERS}
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_ids,
       (from_status = 'delivered') <> (to_status = 'delivered') AS changes_route
FROM (
    SELECT order_id, status AS to_status,
           lag(status) OVER (PARTITION BY order_id ORDER BY landed_at NULLS FIRST, file_id, line_no)
           AS from_status
    FROM new_orders LEFT JOIN order_files USING (file_id) WHERE order_id <> ''
)
WHERE from_status IS NOT NULL GROUP BY from_status, to_status
"""

TOTALS_CUBE = f"""{WITH_ORDERS}
SELECT order_month, mode, route, count(*) AS order_count,
       coalesce(sum(price), 0)::BIGINT AS amount_total
FROM (
    SELECT {_MONTH}, coalesce(nullif(mode, ''), 'unknown') AS mode,
           if(status = 'delivered', 'delivered', 'other') AS route, price
    FROM stored_orders
)
GROUP BY CUBE (order_month, mode, route) HAVING count(*) > 0
"""

CUSTOMER_SUMMARY = f"""{WITH_ORDERS}, used AS (
    SELECT DISTINCT * FROM stored_orders
    WHERE status = 'delivered' AND customer_id <> '' AND order_day IS NOT NULL
), favourites AS (
    SELECT customer_id, restaurant AS top_restaurant FROM used WHERE restaurant <> ''
    GROUP BY customer_id, restaurant
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, restaurant) = 1
)
SELECT customer_id, count(*) AS order_count, min(order_day) AS first_day,
       max(order_day) AS last_day, coalesce(sum(price), 0)::BIGINT AS spend, top_restaurant
FROM used LEFT JOIN favourites USING (customer_id) GROUP BY customer_id, top_restaurant
"""

COHORT_RETENTION = f"""{WITH_ORDERS}, visits AS (
    SELECT customer_id, date_trunc('month', order_day)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (
        SELECT customer_id, order_day FROM stored_orders
        UNION ALL SELECT customer_id, order_day FROM new_orders
    )
    WHERE customer_id <> '' AND order_day IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS size FROM visits GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, customers / size AS retention
FROM visits JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, size
"""

FREQUENT_DISH_SETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, dish
    FROM (SELECT order_id, trim(unnest(string_split(items, ':')), ' ') AS dish FROM order_history)
    WHERE order_id <> '' AND dish <> ''
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM contents
), held AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS members, '' AS last_dish FROM contents
    UNION ALL
    SELECT order_id, list_append(members, dish), dish
    FROM held JOIN contents USING (order_id) WHERE dish > last_dish
    QUALIFY count(*) OVER (PARTITION BY members, dish) >= (SELECT greatest(10, n / 1000) FROM total)
)
SELECT array_to_string(members, ':') AS dishes, len(members)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(members) > 0 GROUP BY members
"""

# Exact results used to validate the approximate queries.
EXACT_CUSTOMERS_PER_RESTAURANT = f"""{WITH_ORDERS}
SELECT restaurant, count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM new_orders WHERE restaurant <> '' AND customer_id <> '' GROUP BY restaurant
"""

EXACT_ROLLING_CUSTOMERS = f"""{WITH_ORDERS}
SELECT DISTINCT order_day, count(*) OVER one_day AS order_count,
       count(DISTINCT customer_id) OVER one_day AS customers_1d,
       count(DISTINCT customer_id) OVER four_weeks AS customers_28d
FROM stored_orders WHERE customer_id <> '' AND order_day IS NOT NULL
WINDOW one_day AS (PARTITION BY order_day),
       four_weeks AS (ORDER BY order_day RANGE INTERVAL 27 DAYS PRECEDING)
"""

SORTED_AMOUNTS = f"""{WITH_ORDERS}
SELECT mode, list(price ORDER BY price) AS amounts
FROM new_orders WHERE price IS NOT NULL GROUP BY mode
"""

FEED_GAPS = """
WITH drops AS (
    SELECT DISTINCT split_part(path, '/', 2) AS feed,
           try_cast(split_part(path, '/', 3) AS DATE) AS day
    FROM order_files
    WHERE regexp_matches(path, '^orders/[^/]+/(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}/')
)
SELECT a.feed, a.day + 1 AS first_missing, min(b.day) - 1 AS last_missing,
       (min(b.day) - a.day - 1)::INT AS missing_days
FROM drops a JOIN drops b ON a.feed = b.feed AND a.day < b.day
GROUP BY a.feed, a.day HAVING missing_days > 0
"""
