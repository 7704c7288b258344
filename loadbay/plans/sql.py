"""DuckDB reference SQL for the example queries, run against the tables in a data directory."""

from loadbay.plans.names.sql import WITH_NAME_LINES
from loadbay.plans.orders.sql import FIELDS
from loadbay.plans.requests.sql import CUTOFF

GENDER_AND_COUNT = "SELECT gender, count FROM name_counts"

BIRTHS_BY_GENDER = (
    "SELECT gender, sum(count)::BIGINT AS total_count FROM name_counts GROUP BY 1"
)

NAME_ROW_COUNT = "SELECT count(*) AS row_count FROM name_counts"

LARGEST_COUNTS = """
SELECT * FROM name_counts ORDER BY count DESC NULLS LAST, name, gender NULLS FIRST LIMIT 10
"""

TYPED_NAME_LINES = f"{WITH_NAME_LINES} SELECT name, gender, count FROM valid_lines"

NAME_FILE_COUNTS = f"{WITH_NAME_LINES} SELECT * FROM file_counts"

EXTENDED_AUDIT_TRAIL = f"""{NAME_FILE_COUNTS}
UNION ALL SELECT filename, inserts, rejects, total FROM load_audit
"""

RAW_ORDER_FIELDS = """
SELECT file_id, line_no, f[1] AS customer_id, f[2] AS date, f[3] AS timestamp, f[4] AS order_id,
       f[5] AS items, f[6] AS amount, f[7] AS mode, f[8] AS restaurant, f[9] AS status,
       f[10] AS ratings, f[11] AS feedback
FROM (SELECT *, string_split(line, ',') AS f FROM food_order_lines)
"""

RAW_STATUSES = f"SELECT file_id, line_no, status FROM ({RAW_ORDER_FIELDS})"

ITEMS_WITHOUT_TRAILING_COLON = f"""
SELECT file_id, line_no, regexp_replace(items, ':$', '') AS items FROM ({RAW_ORDER_FIELDS})
"""

LOWERCASED_LINES = "SELECT file_id, line_no, lower(line) AS line FROM food_order_lines"

LINES_WITHOUT_UNWANTED_CHARACTERS = """
SELECT file_id, line_no, translate(line, '?%&', '') AS line FROM food_order_lines
"""

LINES_WITH_CONSTANT = "SELECT *, '1' AS new_col FROM food_order_lines"

STORED_ORDERS_AS_LINES = f"""
SELECT array_to_string([coalesce(field, '') FOR field IN [{FIELDS}, new_col]], ',') AS line
FROM order_history
"""

DELIVERED_HISTORY = "SELECT * FROM order_history WHERE lower(status) = 'delivered'"

UNDELIVERED_HISTORY = (
    "SELECT * FROM order_history WHERE lower(status) IS DISTINCT FROM 'delivered'"
)

HISTORY_ROUTE_COUNTS = """
SELECT count(*) AS total, count(*) FILTER (status = 'delivered') AS delivered,
       total - delivered AS other
FROM order_history
"""

NORMALIZED_LINES = r"""
SELECT file_id, line_no, regexp_replace(line, '^((?:[^,]*,){4}[^,]*):(,|$)', '\1\2') AS mapped_line,
       len(string_split(line, ','))::INT AS field_count
FROM food_order_lines
"""

MODIFIED_REQUESTS = f"""
SELECT unique_key, complaint, status, created_date, last_updat_date
FROM service_requests WHERE created_date >= {CUTOFF} OR last_updat_date >= {CUTOFF}
"""

EXPLODED_DISHES = """
SELECT order_id, restaurant, generate_subscripts(dishes, 1)::INT AS dish_no, unnest(dishes) AS dish
FROM (
    SELECT *, [trim(p, ' ') FOR p IN string_split(items, ':') IF trim(p, ' ') <> ''] AS dishes
    FROM order_history
)
"""

REQUEST_QUALITY_TAGS = """
SELECT unnest(if(len(faults) = 0, ['sound'], faults)) AS tag, unique_key, created_date
FROM (
    SELECT *, list_distinct([
        if(created_date IS NULL, 'undated', NULL),
        if(lat IS NULL OR long IS NULL OR (lat = 0 AND long = 0), 'unlocated', NULL),
        if(close_date < created_date, 'closed_early', NULL),
        if(status = 'Closed' AND close_date IS NULL, 'missing_close', NULL)]) AS faults
    FROM service_requests
)
"""

NAME_SUMS_AND_MEDIANS = """
SELECT name, count(*) AS value_count, sum(count)::BIGINT AS total_count,
       list(count ORDER BY count NULLS LAST)[(count(count) + 1) // 2] AS median_count
FROM name_counts GROUP BY name
"""
