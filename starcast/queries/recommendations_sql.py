"""DuckDB reference SQL for the queries in `recommendations`."""

from starcast.queries import inputs_sql as sql

_MODEL_CTES = sql.model_ctes(sql.CURRENT_TRAIN)
_UNRATED_PAIRS = "SELECT user_id, item_id FROM (FROM users, items) ANTI JOIN kept USING (user_id, item_id)"

SCORE_UNRATED_ITEMS = f"""{sql.model_ctes(sql.with_personal_ratings(sql.CURRENT_TRAIN))}
SELECT item_id, prediction AS score, neighbor_count FROM ({sql.unrated_scores("SELECT 944 AS user_id")})"""

RECOMMEND_ALL_USERS = _MODEL_CTES + sql.top_n_per_user(sql.unrated_scores(), 3)

_RESPONSE_CTES = f"""{_MODEL_CTES},
requests AS (SELECT DISTINCT request_id, user_id, coalesce(top_n, 3) AS top_n FROM recommendation_requests),
scores AS ({sql.unrated_scores("SELECT DISTINCT user_id FROM requests")}),
lists AS ({sql.top_n_per_user("FROM scores", "(SELECT max(top_n) FROM requests)")}),
answers AS (
    SELECT request_id, place, requests.user_id, item_id, score
    FROM requests JOIN lists ON requests.user_id IS NOT DISTINCT FROM lists.user_id AND place <= top_n
)"""

RECOMMEND_FOR_REQUESTS = f"""{_RESPONSE_CTES}
SELECT request_id, place, user_id, item_id, title, score FROM answers LEFT JOIN ({sql.TITLES}) USING (item_id)"""

SERVE_NEIGHBOR_MODEL = f"""{_RESPONSE_CTES}
SELECT answers.*, CASE WHEN m IS NULL THEN 'global_avg' WHEN shift IS NULL THEN 'user_avg' ELSE 'neighbors' END AS basis
FROM answers JOIN scores ON answers.user_id IS NOT DISTINCT FROM scores.user_id AND answers.item_id = scores.item_id
LEFT JOIN users ON answers.user_id = users.user_id"""

RECOMMEND_BASELINE = sql.model_ctes(sql.VALID_TRAIN) + sql.top_n_per_user(
    sql.baseline_predictions(_UNRATED_PAIRS), 3
)

RECOMMEND_NEW_USERS = f"""{_MODEL_CTES},
arrived AS (
    SELECT user_id, item_id, rating, avg(rating) OVER (PARTITION BY user_id) AS m
    FROM ({sql.LATEST_EVENTS}) ANTI JOIN users USING (user_id) WHERE kind = 'rate'
),
newcomers AS (SELECT DISTINCT user_id, m FROM arrived),
arrived_units AS (
    SELECT *, coalesce(d / nullif(sqrt(sum(d * d) OVER (PARTITION BY user_id)), 0), 0) AS w
    FROM (SELECT *, {sql.deviation()} AS d FROM arrived)
),
cosines AS (
    SELECT a.user_id AS u, b.user_id AS v, round(sum(a.w * b.w), 9) + 0.0 AS cosine
    FROM arrived_units a JOIN units b USING (item_id) GROUP BY ALL
),
nearest AS (
    SELECT u, v, coalesce(cosine, 0) AS s
    FROM (SELECT a.user_id AS u, b.user_id AS v FROM newcomers a, users b) LEFT JOIN cosines USING (u, v)
    QUALIFY row_number() OVER (PARTITION BY u ORDER BY s DESC, v) <= 300
),
shifts AS (
    SELECT u AS user_id, item_id, sum(s * d) / sum(abs(s)) AS shift
    FROM nearest JOIN devs ON v = devs.user_id WHERE s != 0 GROUP BY u, item_id
),
scores AS (
    SELECT user_id, item_id, {sql.prediction("shift")} AS prediction
    FROM (FROM newcomers, items) ANTI JOIN arrived USING (user_id, item_id) LEFT JOIN shifts USING (user_id, item_id)
)
{sql.top_n_per_user("FROM scores", 3)}"""

ITEM_AUDIENCES = f"""{_MODEL_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(prediction, 9) DESC, user_id)::INT AS place,
       user_id, round(prediction, 9) AS score
FROM ({sql.unrated_scores()}) WHERE round(shift, 9) > 0 QUALIFY place <= 10"""

RECOMMENDATION_EXPOSURE = f"""{_MODEL_CTES}
SELECT item_id, raters AS rater_count, count(place) AS times_recommended, count(*) FILTER (place = 1) AS times_first,
       avg(score) AS avg_score
FROM items LEFT JOIN ({sql.top_n_per_user(sql.unrated_scores(), 3)}) USING (item_id) GROUP BY ALL"""
