"""DuckDB reference queries for the final results of the jobs in `streams`."""

from starcast.queries import inputs_sql as sql

_REQUESTS = "SELECT DISTINCT * FROM prediction_requests"

STREAM_LOAD_RATINGS = (
    f"SELECT dataset, user_id, item_id, rating FROM ({sql.accepted_lines('csv')})"
)

STREAM_CURRENT_RATINGS = f"""
SELECT user_id, item_id, rating, rated_at, event_id FROM ({sql.LATEST_EVENTS}) WHERE kind = 'rate'"""

STREAM_RUNNING_AVERAGES = f"""{sql.model_ctes(STREAM_CURRENT_RATINGS)}
SELECT 'user' AS entity, user_id AS entity_id, n AS rating_count, m AS avg_rating FROM users
UNION ALL SELECT 'item', item_id, raters, item_avg FROM items
UNION ALL SELECT 'global', 0, count(*), avg(rating) FROM kept HAVING count(*) > 0"""

STREAM_ITEM_DEVIATIONS = f"""{sql.model_ctes(STREAM_CURRENT_RATINGS)}
SELECT item_id, raters AS rating_count, round(item_dev, 9) AS item_dev FROM items"""

STREAM_KNN_PREDICTIONS = f"""{sql.model_ctes(sql.CURRENT_TRAIN)}
SELECT request_id, user_id, item_id, prediction FROM ({sql.weighted_predictions(_REQUESTS, sql.top_k_neighbors(300))})"""

STREAM_DAILY_MAE = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT rated_at::DATE AS rating_day, count(*) AS event_count, count(*) - count(m) AS new_user_events,
       avg(abs(prediction - rating)) AS mae, round(avg(prediction - rating), 9) AS bias
FROM ({sql.baseline_predictions(sql.RATE_EVENTS)}) GROUP BY ALL"""

_FIRST_FEEDBACK = f"""
SELECT request_id, user_id, item_id, event_id, rating
FROM ({_REQUESTS}) JOIN ({sql.RATE_EVENTS}) USING (user_id, item_id)
WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, event_id) = 1"""

STREAM_PREDICTION_FEEDBACK = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT request_id, event_id, prediction, rating, round(abs(prediction - rating), 9) AS abs_error
FROM ({sql.baseline_predictions(_FIRST_FEEDBACK)})"""

STREAM_ONLINE_USER_MAE = f"""
SELECT user_id, count(*) AS event_count, avg(rating) AS user_avg, round(avg(abs(prediction - rating)), 9) AS mae
FROM (
    SELECT *, avg(rating) OVER (
        PARTITION BY user_id ORDER BY rated_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prediction
    FROM ({sql.RATE_EVENTS})
) GROUP BY user_id"""

STREAM_TRENDING_ITEMS = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id)::INT AS place,
       item_id, count(*) AS event_count, avg(rating) AS avg_rating
FROM (SELECT *, rated_at::DATE - back::INT AS window_start FROM ({sql.RATE_EVENTS}), range(7) AS days(back))
GROUP BY window_start, item_id QUALIFY place <= 10"""
