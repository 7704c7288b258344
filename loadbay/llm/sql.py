"""DuckDB reference SQL for the parts of the corpus queries that SQL can express."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

PAGE_RECORDS = """
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

# Brute-force all-pairs comparison, which the projection forest approximates.
EXACT_EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

HOSTS_PATHS_AND_RULES = """
SELECT page_id, host, path, (
    SELECT arg_max(h || p, length(h || p))
    FROM (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
         AS rules (h, p)
    WHERE ends_with('.' || host, '.' || h) AND starts_with(path, p)
) AS rule
FROM (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
"""

# Lowercase only A-Z. With (?i), the Kelvin sign and the long s would match k and s.
STRONG_SECRET_COUNTS = r"""
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(
           translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
       ) IF length(v) >= 6]) AS n_assign,
       len([v FOR v IN regexp_extract_all(t, 'AKIA[A-Z0-9]+') IF length(v) >= 20]) AS n_access,
       len([v FOR v IN regexp_extract_all(t, '[0-9a-f]+') IF length(v) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
"""

QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS held
    FROM placed
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows WHERE len(held) = 8
              QUALIFY count(*) OVER (PARTITION BY doc_id, held) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

# Iteratively redistributes the excess budget until no more sources reach their cap.
SIZES_AND_SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels (level) AS (
    SELECT 0::DOUBLE
    UNION SELECT (
        SELECT (sum(source_size) - sum(if(is_full, 3 * source_size, 0)))
               / sum(weight) FILTER (NOT is_full)
        FROM (SELECT *, level * weight > 3 * source_size AS is_full FROM sources)
    ) FROM levels
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
