"""DuckDB reference queries that fully recompute the results in `updates`."""

from starcast.queries import inputs_sql as sql

MERGE_RATING_EVENTS = f"""
WITH stored AS ({sql.CURRENT_TRAIN}), decided AS ({sql.LATEST_EVENTS})
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN decided USING (user_id, item_id)
UNION ALL
SELECT user_id, item_id, decided.rating, decided.rated_at, if(stored.rating IS NULL, 'inserted', 'updated')
FROM decided LEFT JOIN stored USING (user_id, item_id) WHERE kind = 'rate'"""

REFRESH_BASELINE_MODEL = f"""{sql.model_ctes(MERGE_RATING_EVENTS)}
SELECT 'user' AS entity, user_id AS entity_id, n AS rating_count, round(m, 9) AS model_value FROM users
UNION ALL SELECT 'item', item_id, raters, round(item_dev, 9) FROM items
UNION ALL SELECT 'global', 0, count(*), round(avg(rating), 9) FROM kept HAVING count(*) > 0"""

_ALL_RATINGS = sql.latest_per_pair(
    "FROM (FROM train_ratings UNION ALL FROM test_ratings) WHERE rating BETWEEN 1 AND 5"
)

_OLD_INDEX, _NEW_INDEX = (
    f"""{sql.model_ctes(source)}
    SELECT u AS user_id, v AS neighbor_id, place AS {prefix}_place, s AS {prefix}_similarity
    FROM ({sql.top_k_neighbors(10)}) WHERE s != 0"""
    for prefix, source in (("old", sql.CURRENT_TRAIN), ("new", _ALL_RATINGS))
)

REFRESH_NEIGHBOR_INDEX = f"SELECT * FROM ({_OLD_INDEX}) FULL JOIN ({_NEW_INDEX}) USING (user_id, neighbor_id)"

_OLD_LISTS, _NEW_LISTS = (
    f"""{sql.model_ctes(source)}
    SELECT user_id, place, item_id AS {prefix}_item_id, score AS {prefix}_score
    FROM ({sql.top_n_per_user(sql.unrated_scores(), 3)})"""
    for prefix, source in (("old", sql.CURRENT_TRAIN), ("new", MERGE_RATING_EVENTS))
)

REFRESH_RECOMMENDATIONS = f"""
WITH old_lists AS ({_OLD_LISTS}), new_lists AS ({_NEW_LISTS})
SELECT *, CASE WHEN old_item_id = new_item_id THEN 'same' WHEN old_item_id != new_item_id THEN 'replaced'
               WHEN old_item_id IS NULL THEN 'added' ELSE 'removed' END AS outcome
FROM old_lists FULL JOIN new_lists USING (user_id, place)"""
