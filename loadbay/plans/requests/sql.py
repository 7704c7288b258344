"""DuckDB reference SQL for the request queries, run against the tables in a data directory."""

from loadbay.schemas import REQUESTS, STRING

CUTOFF = "TIMESTAMPTZ '2021-01-01 01:01:01+00'"

# Shared CTEs: deduplicated ``requests``, all ``versions`` of each, and the ``newest`` version.
WITH_REQUESTS = """
WITH requests AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(created_date))::DATE AS created_day,
           make_timestamp(epoch_us(close_date))::DATE AS close_day
    FROM service_requests
), versions AS (
    SELECT NULL::BIGINT AS update_id, * FROM service_requests
    UNION SELECT * EXCLUDE (published_at) FROM request_updates
), newest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY unique_key ORDER BY last_updat_date DESC NULLS LAST, update_id DESC NULLS LAST
    ) = 1
)
"""

REQUESTS_SINCE_CUTOFF = f"SELECT * FROM service_requests WHERE created_date >= {CUTOFF}"

PUBLISHED_LATEST_REQUESTS = f"""{WITH_REQUESTS}
SELECT * EXCLUDE (update_id)
         RENAME (last_updat_date AS last_update_date, lat AS latitude, long AS longitude)
FROM newest WHERE created_date >= {CUTOFF}
"""

NEXT_TWO_EXTRACTS = f"""
SELECT if(created_date < TIMESTAMPTZ '2021-12-01 00:00:00+00', 1, 2) AS extract_no,
       unique_key, complaint, status, created_date
FROM service_requests
WHERE created_date < TIMESTAMPTZ '2022-01-01 00:00:00+00' AND created_date >= (
    SELECT coalesce(max(covered_until), {CUTOFF}) FROM extract_runs WHERE outcome = 'succeeded')
"""

CORRECTIONS_BEFORE_WATERMARK = f"""{WITH_REQUESTS}
SELECT *, if(unique_key IN (SELECT unique_key FROM service_requests), 'changed', 'added') AS change
FROM (SELECT * EXCLUDE (update_id) FROM newest EXCEPT SELECT * FROM service_requests)
WHERE created_date >= {CUTOFF} AND created_date < (
    SELECT max(covered_until) FROM extract_runs WHERE outcome = 'succeeded')
"""

MONTHLY_MANIFEST = """
SELECT coalesce(strftime(make_timestamp(epoch_us(created_date)), '%Y-%m'), 'undated')
       AS created_month,
       count(*) AS row_count, count(DISTINCT unique_key) AS requests,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM service_requests GROUP BY 1
"""

UPSERTED_REQUESTS = f"""{WITH_REQUESTS}
SELECT * EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN unique_key IN (SELECT unique_key FROM service_requests) THEN 'updated'
            ELSE 'inserted' END AS action
FROM newest
"""

FIELD_CHANGES = f"""{WITH_REQUESTS}, last_updates AS (
    SELECT * FROM request_updates
    QUALIFY row_number() OVER (
        PARTITION BY unique_key ORDER BY last_updat_date DESC NULLS LAST, update_id DESC) = 1
)
SELECT * FROM (
    SELECT unique_key,
           unnest(['complaint', 'source', 'status', 'address', 'city', 'zip', 'map_tile'])
           AS column_name,
           unnest([s.complaint, s.source, s.status, s.address, s.city, s.zip, s.map_tile])
           AS old_value,
           unnest([u.complaint, u.source, u.status, u.address, u.city, u.zip, u.map_tile])
           AS new_value
    FROM requests s JOIN last_updates u USING (unique_key)
    WHERE s.last_updat_date IS NULL OR u.last_updat_date >= s.last_updat_date
)
WHERE old_value IS DISTINCT FROM new_value
"""

STATUS_PERIODS = f"""{WITH_REQUESTS}, dated AS (
    SELECT unique_key, last_updat_date AS valid_from, status
    FROM versions WHERE last_updat_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_key, last_updat_date ORDER BY update_id IS NULL, update_id DESC) = 1
), starts AS (
    SELECT * FROM dated WINDOW in_time AS (PARTITION BY unique_key ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT unique_key, valid_from,
       lead(valid_from) OVER (PARTITION BY unique_key ORDER BY valid_from) AS valid_to,
       status, valid_to IS NULL AS is_current
FROM starts
"""

CLOSED_BY_CHANNEL = f"""
SELECT complaint, source, count(*) AS row_count, count(DISTINCT unique_key) AS requests,
       max(created_date) AS last_created
FROM ({REQUESTS_SINCE_CUTOFF}) WHERE status = 'Closed' GROUP BY complaint, source
"""

CUTOFFS_BY_TIME_ZONE = """
SELECT zone, cutoff, count(created_date) AS kept_rows, min(created_date) AS first_created
FROM (VALUES ('UTC', TIMESTAMPTZ '2021-01-01 01:01:01+00'),
             ('Asia/Kolkata', TIMESTAMPTZ '2021-01-01 01:01:01+05:30'),
             ('Europe/Berlin', TIMESTAMPTZ '2021-01-01 01:01:01+01'),
             ('America/New_York', TIMESTAMPTZ '2021-01-01 01:01:01-05')) AS zones (zone, cutoff)
LEFT JOIN service_requests ON created_date >= cutoff
GROUP BY zone, cutoff
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(DISTINCT v) AS distinct_count,
           if({field.dataType == STRING}, count(*) FILTER (v::VARCHAR = ''), NULL) AS empty_count,
           if({field.dataType == STRING}, max(length(v::VARCHAR)), NULL) AS max_length
    FROM (SELECT "{field.name}" AS v FROM service_requests)
    """ for field in REQUESTS)

RESOLUTION_TIMES = f"""{WITH_REQUESTS}
SELECT complaint, requests, n AS resolved, list_avg(sorted) AS mean_hours,
       sorted[(n + 1) // 2] AS median_hours, sorted[(9 * n + 9) // 10] AS p90_hours
FROM (
    SELECT complaint, count(*) AS requests, count(*) FILTER (took >= 0) AS n,
           list(took ORDER BY took) FILTER (took >= 0) AS sorted
    FROM (SELECT *, (epoch_us(close_date) - epoch_us(created_date)) / 3.6e9 AS took FROM requests)
    GROUP BY complaint
)
"""

DAILY_BACKLOG = f"""{WITH_REQUESTS}, sound AS (
    SELECT * FROM requests WHERE created_date <= coalesce(close_date, created_date)
)
SELECT council_district, report_day, sum(o)::BIGINT AS opened, sum(c)::BIGINT AS closed,
       sum(sum(o - c)) OVER (PARTITION BY council_district ORDER BY report_day)::BIGINT AS backlog
FROM (
    SELECT council_district, created_day AS report_day, 1 AS o, 0 AS c FROM sound
    UNION ALL SELECT council_district, close_day, 0, 1 FROM sound WHERE close_day IS NOT NULL
)
GROUP BY council_district, report_day
"""

HOTSPOTS = f"""{WITH_REQUESTS}, kinds AS (
    SELECT date_trunc('month', created_day)::DATE AS created_month, map_tile, complaint,
           count(*) AS n
    FROM requests WHERE created_day IS NOT NULL AND map_tile IS NOT NULL GROUP BY ALL
)
SELECT created_month,
       row_number() OVER (PARTITION BY created_month ORDER BY sum(n) DESC, map_tile)::INT
       AS tile_rank,
       map_tile, sum(n)::BIGINT AS requests,
       first(complaint ORDER BY n DESC, complaint) FILTER (complaint IS NOT NULL) AS top_complaint
FROM kinds GROUP BY created_month, map_tile QUALIFY tile_rank <= 10
"""

NEARBY_REQUEST_PAIRS = f"""{WITH_REQUESTS}, points AS (
    SELECT unique_key, complaint, x_coords AS x, y_coords AS y, epoch_us(created_date) AS t
    FROM requests WHERE isfinite(x) AND isfinite(y) AND (x <> 0 OR y <> 0)
)
SELECT a.unique_key AS first_key, b.unique_key AS second_key,
       sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS metres, abs(a.t - b.t) / 3.6e9 AS hours_apart
FROM points a JOIN points b ON a.complaint = b.complaint AND a.unique_key < b.unique_key
WHERE hours_apart <= 24 AND metres <= 100
"""
