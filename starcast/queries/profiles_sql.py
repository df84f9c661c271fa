"""DuckDB reference SQL for the queries in `profiles`."""

from starcast.queries import inputs_sql as sql

DATASET_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, (SELECT count(*) FROM {name}_ratings) AS row_count, count(*) AS rating_count,
           count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count,
           count(DISTINCT (user_id, item_id)) AS pair_count, min(user_id) AS min_user_id, max(user_id) AS max_user_id,
           min(item_id) AS min_item_id, max(item_id) AS max_item_id, avg(rating) AS global_avg,
           coalesce(stddev_pop(rating), 0) AS rating_std
    FROM {name}_ratings WHERE rating BETWEEN 1 AND 5""" for name in ("train", "test"))

USER_AVERAGES = f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT item_id) AS item_count, avg(rating) AS user_avg,
       round(stddev_pop(rating), 9) AS rating_std
FROM ({sql.VALID_TRAIN}) GROUP BY ALL"""

ITEM_AVERAGES = f"""
SELECT item_id, title, count(*) AS rating_count, count(DISTINCT user_id) AS user_count, avg(rating) AS item_avg,
       round(stddev_pop(rating), 9) AS rating_std
FROM ({sql.VALID_TRAIN}) LEFT JOIN ({sql.TITLES}) USING (item_id) GROUP BY ALL"""

ITEM_AVERAGE_DEVIATIONS = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT item_id, raters AS rating_count, round(item_dev, 9) AS item_dev FROM items"""

NORMALIZE_RATINGS = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT user_id, item_id, rating, m AS user_avg, round(d, 9) AS deviation FROM devs"""

NORMALIZE_HALF_STAR_RATINGS = f"""
SELECT line_id, user_id, item_id, rating, m AS user_avg, round({sql.deviation(0.5)}, 9) AS deviation,
       round({sql.deviation(1)}, 9) AS fixed_scale_deviation
FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS m FROM ({sql.accepted_lines("csv", "dataset = 'train'")}))"""

UNIT_DEVIATIONS = f"""{sql.model_ctes(sql.CURRENT_TRAIN)}
SELECT user_id, item_id, round(norm, 9) AS user_norm, round(w, 9) AS weight FROM units"""

RATINGS_BY_USER = f"""{sql.model_ctes(sql.CURRENT_TRAIN)}
SELECT user_id, n AS item_count, m AS user_avg,
       list(struct_pack(item_id, rating, deviation := round(d, 9)) ORDER BY item_id) AS ratings
FROM devs GROUP BY user_id, n, m"""

RATINGS_BY_ITEM = f"""{sql.model_ctes(sql.CURRENT_TRAIN)}
SELECT item_id, count(*) AS user_count,
       list(struct_pack(user_id, rating, deviation := round(d, 9)) ORDER BY user_id) AS raters
FROM devs GROUP BY item_id"""
