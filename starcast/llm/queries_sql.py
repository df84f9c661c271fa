"""Brute-force DuckDB reference queries for the results in `queries` that plain SQL can express."""

from starcast.llm.urls import UNWANTED_WORDS

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER run, lead(word, 2) OVER run) AS shingle
    FROM places WINDOW run AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reachable (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

URL_VERDICTS_SQL = f"""
WITH rules (action, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['host', 'path', 'rest']) AS part
    FROM pages
), urls AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("part.host")} AS host, part.path AS path, part.rest AS rest FROM parts
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(action, if(regexp_matches(
    host || path || rest, '(^|[^A-Za-z0-9])({"|".join(UNWANTED_WORDS)})([^A-Za-z0-9]|$)'
), 'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""
