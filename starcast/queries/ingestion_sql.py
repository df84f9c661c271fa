"""DuckDB reference SQL for the queries in `ingestion`."""

from starcast.queries import inputs_sql as sql

LOAD_RATINGS = f"{sql.accepted_lines('tsv')} UNION ALL {sql.accepted_lines('csv')}"

CHECK_RATING_FILES = f"""
WITH lines AS (
    SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AS good
    FROM ({sql.parsed_lines("tsv")} UNION ALL {sql.parsed_lines("csv")})
),
counts AS (
    SELECT file_format, dataset, count(*) AS line_count, count(*) FILTER (good) AS accepted,
           count(*) FILTER (user_id IS NULL) AS skipped, line_count - accepted - skipped AS malformed,
           count(*) FILTER (good AND rating NOT BETWEEN 1 AND 5) AS out_of_range,
           accepted - count(DISTINCT (user_id, item_id)) FILTER (good) AS repeated
    FROM lines GROUP BY file_format, dataset
)
SELECT *, sum(accepted) OVER (PARTITION BY file_format) = 100000 AS has_expected_count FROM counts"""

LOAD_PERSONAL_RATINGS = sql.SHEET_RATINGS

LOAD_TITLES = sql.TITLES

AUGMENT_RATINGS = f"""
SELECT user_id, item_id, rating, 'train' AS origin FROM ({sql.VALID_TRAIN})
UNION ALL SELECT user_id, item_id, rating, 'personal' FROM ({sql.SHEET_RATINGS})"""

DEDUPE_RATINGS = f"""
SELECT * FROM ({sql.CURRENT_TRAIN}) JOIN (
    SELECT user_id, item_id, count(*) AS row_count, count(DISTINCT rating) AS distinct_ratings
    FROM ({sql.VALID_TRAIN}) GROUP BY ALL
) USING (user_id, item_id)"""

AUDIT_TRAIN_TEST = f"""
WITH train AS ({sql.VALID_TRAIN}),
test AS (
    SELECT *, CASE
        WHEN EXISTS (FROM train WHERE train.user_id = t.user_id AND train.item_id = t.item_id) THEN 'pair_in_train'
        WHEN user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train) THEN 'both_known'
        WHEN user_id IN (SELECT user_id FROM train) THEN 'new_item'
        WHEN item_id IN (SELECT item_id FROM train) THEN 'new_user'
        ELSE 'both_new' END AS situation
    FROM ({sql.VALID_TEST}) t
)
SELECT situation, count(*) AS test_rows, count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count,
       avg(rating) AS avg_rating, count(*) / (SELECT count(*) FROM test) AS row_share
FROM test GROUP BY situation"""
