"""Reference DuckDB SQL for the name queries, run against the tables in a data folder."""

# Shared WITH clause whose CTEs include ``file_lines`` (the files' data lines) and ``tagged_lines``.
WITH_NAME_LINES = r"""
WITH file_lines AS (
    SELECT file_id, path, line_no, line
    FROM (
        SELECT file_id, path, has_header, unnest(lines) AS line,
               generate_subscripts(lines, 1)::BIGINT AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM name_files)
    )
    WHERE NOT (has_header AND line_no = 1) AND trim(line, ' ' || chr(9)) <> ''
), split_lines AS (
    SELECT *, f[1] AS name, f[2] AS gender,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(f[3], ' ') AS BIGINT) END AS count
    FROM (SELECT *, string_split(line, ',') AS f FROM file_lines)
), tagged_lines AS (
    SELECT *, CASE WHEN len(f) < 3 THEN 'missing_field' WHEN name = '' THEN 'empty_name'
                   WHEN gender = '' THEN 'empty_gender' WHEN count IS NULL THEN 'bad_count'
              END AS reason
    FROM split_lines
), valid_lines AS (
    SELECT * FROM tagged_lines WHERE reason IS NULL
), file_counts AS (
    SELECT n.path AS filename, count(line) - count(reason) AS inserts, count(reason) AS rejects,
           count(line) AS total
    FROM name_files n LEFT JOIN tagged_lines USING (file_id)
    GROUP BY n.path
)
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Extends the WITH clause with ``csv_rows``, the same lines parsed as quoted CSV.
WITH_CSV_ROWS = f"""{WITH_NAME_LINES}, csv_fields AS (
    SELECT file_id, path, line_no,
           regexp_full_match(line, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}') AS well_formed,
           [nullif(if(starts_with(v, '"'), replace(v[2:-2], '""', '"'), v), '')
            FOR v IN [m.a, m.b, m.c]] AS f
    FROM (
        SELECT *, regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['a', 'b', 'c']) AS m
        FROM file_lines
    )
), csv_rows AS (
    SELECT *, f[1] AS name, f[2] AS gender,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(f[3], ' ') AS BIGINT) END AS count
    FROM csv_fields
)
"""

RECOVERED_NAMES = f"""{WITH_CSV_ROWS}
SELECT path AS filename, name, gender, count
FROM csv_rows ANTI JOIN valid_lines USING (file_id, line_no)
WHERE well_formed AND name IS NOT NULL AND gender IS NOT NULL AND count IS NOT NULL
"""

NAMES_AND_AUDIT_AFTER_WITHDRAWALS = f"""{WITH_NAME_LINES}
SELECT 'names' AS target, path AS filename, name, gender, count,
       NULL::BIGINT AS inserts, NULL::BIGINT AS rejects, NULL::BIGINT AS total
FROM valid_lines ANTI JOIN name_withdrawals w ON w.filename = path
UNION ALL
SELECT 'audit', filename, NULL, NULL, NULL, inserts, rejects, total FROM file_counts
UNION ALL
SELECT 'audit', filename, NULL, NULL, NULL, -inserts, -rejects, -total
FROM file_counts SEMI JOIN name_withdrawals USING (filename)
"""

GENDER_TOTALS_AND_ROWS = """
SELECT gender, sum(count)::BIGINT AS total_count, count(*) AS copied_rows
FROM name_counts GROUP BY gender
"""

ALL_NAMES = "SELECT name, gender, count FROM name_counts"

COMPLETE_NAMES = (
    f"{ALL_NAMES} WHERE name IS NOT NULL AND gender IS NOT NULL AND count IS NOT NULL"
)

TAGGED_LINES = f"""{WITH_NAME_LINES}
SELECT file_id, line_no, line, if(reason IS NULL, 'inserted', 'rejected') AS tag, reason
FROM tagged_lines
"""

COMBINED_NAME_TOTALS = f"""{WITH_NAME_LINES}
SELECT name, gender, count(*) AS row_count, sum(count)::BIGINT AS total_count
FROM ({ALL_NAMES} UNION ALL SELECT name, gender, count FROM valid_lines)
GROUP BY name, gender
"""

NAMES_FROM_LATEST_FILES = rf"""{WITH_NAME_LINES}, last_files AS (
    SELECT file_id, split_part(path, '/', 2) AS registry, path[-8:-5]::INT AS birth_year
    FROM name_files
    WHERE regexp_full_match(path, 'names/[^/]+/[^/]+/births_[0-9]{{4}}\.(csv|txt)')
    QUALIFY row_number() OVER (
        PARTITION BY registry, birth_year ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT registry, birth_year, name, gender, count FROM last_files JOIN valid_lines USING (file_id)
"""

COUNT_LISTS = """
SELECT name, gender, list(count ORDER BY count NULLS FIRST) AS counts, count(*) AS value_count
FROM name_counts GROUP BY name, gender
"""

_NAME_TOTALS = """
SELECT gender, name, sum(count) AS total, sum(sum(count)) OVER (PARTITION BY gender) AS overall
FROM name_counts WHERE count > 0 GROUP BY gender, name
"""

TOP_NAMES = f"""
SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY total DESC, name)::INT AS name_rank,
       name, total::BIGINT AS total_count, total / overall AS share
FROM ({_NAME_TOTALS}) QUALIFY name_rank <= 100
"""

FREQUENT_NAMES = f"""
SELECT gender, name, total::BIGINT AS approx_count, overall::BIGINT AS gender_total
FROM ({_NAME_TOTALS}) WHERE gender IN ('F', 'M') AND total * 200 >= overall
"""

GENDER_SPLIT = """
SELECT *, female_count / (female_count::DOUBLE + male_count) AS female_share
FROM (
    SELECT lower(trim(name, ' ')) AS name,
           sum(if(gender IN ('F', 'f'), count, 0))::BIGINT AS female_count,
           sum(if(gender IN ('M', 'm'), count, 0))::BIGINT AS male_count
    FROM name_counts WHERE count > 0 AND gender IN ('F', 'f', 'M', 'm') GROUP BY 1
)
"""

YEARLY_RANKS = rf"""{WITH_NAME_LINES}, ranks AS (
    SELECT *, rank() OVER (PARTITION BY birth_year, gender ORDER BY total_count DESC) AS name_rank
    FROM (
        SELECT path[-8:-5]::INT AS birth_year, gender, name, sum(count)::BIGINT AS total_count
        FROM valid_lines WHERE regexp_matches(path, 'births_[0-9]{{4}}\.(csv|txt)$') GROUP BY ALL
    )
)
SELECT r.*, p.name_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p
  ON p.name = r.name AND p.gender = r.gender AND p.birth_year = r.birth_year - 1
"""

AUDIT_RECONCILIATION = f"""{WITH_NAME_LINES}, records AS (
    SELECT filename, count(*) AS n, min(inserts) AS i, min(rejects) AS r, min(total) AS t
    FROM load_audit WHERE filename IS NOT NULL GROUP BY filename
)
SELECT filename, coalesce(n, 0) AS audit_rows, inserts AS actual_inserts,
       rejects AS actual_rejects,
       CASE WHEN total IS NULL THEN 'file_gone' WHEN n IS NULL THEN 'unaudited'
            WHEN n > 1 THEN 'repeated'
            WHEN i = inserts AND r = rejects AND t = total THEN 'match' ELSE 'mismatch'
       END AS verdict
FROM file_counts FULL JOIN records USING (filename)
"""

DAILY_LOADS = """
SELECT load_day, loads, files, i AS inserts, r AS rejects, r / nullif(i + r, 0) AS reject_rate,
       unbalanced
FROM (
    SELECT make_timestamp(epoch_us(date_inserted))::DATE AS load_day, count(*) AS loads,
           count(DISTINCT filename) AS files, coalesce(sum(inserts), 0)::BIGINT AS i,
           coalesce(sum(rejects), 0)::BIGINT AS r,
           count(*) FILTER ((total = inserts + rejects) IS NOT TRUE) AS unbalanced
    FROM load_audit GROUP BY 1
)
"""

DUPLICATE_FILES = """
SELECT path, first(path) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_path,
       strlen(content) AS bytes
FROM name_files WHERE content <> '' QUALIFY path <> original_path
"""
