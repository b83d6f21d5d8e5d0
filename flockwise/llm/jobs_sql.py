"""DuckDB reference queries for the SQL-expressible job outputs. Deliberately unoptimised; one view per input table."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[place:place + 4], ' ')
                       FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM (SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, {_WORD_PATTERN}) AS words FROM documents)
        WHERE len(words) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one)
    SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""

QUALITY_BASE_COUNTS = f"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
               [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered
              FROM (FROM (SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
                                 unnest([words[start:start + 4] FOR start IN range(1, len(words) - 3)]) AS run
                          FROM texts)
                    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)"""

URL_PARTS_AND_RULES = f"""
    SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
                 {_ASCII_LOWER_SQL.format("parts['host']")} AS host, parts['path'] AS path
          FROM pages)
    LEFT JOIN (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
        AS rules (rule_host, rule_path)
        ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY ALL"""
