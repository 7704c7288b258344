"""DuckDB reference queries for the streaming jobs' final output, over a data folder's tables."""

from loadbay.plans.names.sql import WITH_NAME_LINES
from loadbay.plans.orders.sql import FIELDS, TARGET, WITH_ORDERS
from loadbay.plans.requests.sql import REQUESTS_SINCE_CUTOFF, WITH_REQUESTS

ROUTED_ORDERS = f"""{WITH_ORDERS}
SELECT file_id, line_no, {TARGET}, {FIELDS}, new_col FROM new_orders
"""

HOURLY_COUNTS = f"""{WITH_ORDERS}
SELECT to_timestamp(floor(epoch(ordered_at) / 3600) * 3600) AS hour_start, count(*) AS total,
       count(*) FILTER (status = 'delivered') AS delivered, total - delivered AS other
FROM new_orders WHERE ordered_at IS NOT NULL GROUP BY 1
"""

DISTINCT_ORDERS = f"{WITH_ORDERS} SELECT DISTINCT {FIELDS} FROM new_orders"

LOADED_FILES = f"""{WITH_NAME_LINES}
SELECT filename, inserts, rejects, total, coalesce(sum(count), 0)::BIGINT AS loaded_count
FROM file_counts LEFT JOIN valid_lines ON path = filename GROUP BY ALL
"""

GENDER_TOTALS = """
SELECT gender, count(*) AS row_count, sum(count)::BIGINT AS total_count
FROM name_counts GROUP BY gender
"""

DISTINCT_NEW_REQUESTS = f"SELECT DISTINCT * FROM ({REQUESTS_SINCE_CUTOFF})"

CURRENT_REQUESTS = f"""{WITH_REQUESTS}
SELECT unique_key, update_id, complaint, status, last_updat_date, close_date FROM newest
"""
