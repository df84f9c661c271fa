"""DuckDB reference SQL for the queries in `evaluation`."""

from starcast.queries import inputs_sql as sql

_MODEL_CTES = sql.model_ctes(sql.CURRENT_TRAIN)
_MAE = "avg(abs(prediction - rating))"
_FOLD = "((user_id::HUGEINT + item_id) % 5 + 5) % 5"
_KNN_PREDICTIONS = sql.weighted_predictions(sql.VALID_TEST, sql.top_k_neighbors(300))
_BASELINE_PREDICTIONS = sql.baseline_predictions(sql.VALID_TEST)

_PREDICTORS = {
    **{
        name: f"SELECT rating, {name}_prediction AS prediction FROM ({_BASELINE_PREDICTIONS})"
        for name in ("global", "user", "item")
    },
    "baseline": _BASELINE_PREDICTIONS,
    **{
        name: sql.weighted_predictions(sql.VALID_TEST, sql.weighted_by(name))
        for name in ("uniform", "cosine", "jaccard")
    },
    "knn": _KNN_PREDICTIONS,
}

COMPARE_PREDICTORS = _MODEL_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predictor, count(*) AS test_rows, avg(error) AS mae, stddev_pop(error) AS error_std,
           avg((round(error, 9) <= 0.5)::INT) AS close_share
    FROM (SELECT abs(prediction - rating) AS error FROM ({predictions}))"""
    for name, predictions in _PREDICTORS.items()
)

MIN_K_BELOW_BASELINE = f"""{_MODEL_CTES},
errors AS (
    SELECT k, {_MAE} AS mae, (SELECT {_MAE} FROM ({_BASELINE_PREDICTIONS})) AS baseline_mae
    FROM {sql.K_SWEEP} LEFT JOIN ({sql.k_sweep_predictions(sql.VALID_TEST)}) USING (k) GROUP BY k
),
compared AS (SELECT *, coalesce(round(mae, 9) < round(baseline_mae, 9), false) AS beats_baseline FROM errors)
SELECT *, coalesce(k = (SELECT min(k) FROM compared WHERE beats_baseline), false) AS is_min_k FROM compared"""

JACCARD_KNN_SWEEP = f"""{_MODEL_CTES}
SELECT k, {_MAE} AS mae, count(*) FILTER (covered) AS covered_rows
FROM {sql.K_SWEEP} LEFT JOIN ({sql.k_sweep_predictions(sql.VALID_TEST, similarity="jaccard")}) USING (k) GROUP BY k"""

CUSTOM_PREDICTOR_MAE = sql.model_ctes(sql.VALID_TRAIN) + " UNION ALL ".join(
    f"""
    SELECT '{name}_median' AS predictor, count(*) AS test_rows, count(*) - count(middle) AS unanswered_rows,
           avg(abs(coalesce(middle, (FROM overall)) - rating)) AS mae
    FROM (SELECT rating, {key} AS key FROM ({sql.VALID_TEST}))
    LEFT JOIN (SELECT {key} AS key, median(rating) AS middle FROM kept GROUP BY ALL) USING (key)"""
    for name, key in (("global", "0"), ("user", "user_id"), ("item", "item_id"))
)

MAE_BY_ACTIVITY = f"""{_MODEL_CTES}
SELECT CASE WHEN n >= 100 THEN 'many' WHEN n >= 10 THEN 'some' WHEN n >= 1 THEN 'few' ELSE 'none' END AS user_band,
       CASE WHEN raters >= 100 THEN 'many' WHEN raters >= 10 THEN 'some' WHEN raters >= 1 THEN 'few' ELSE 'none' END
           AS item_band,
       count(*) AS test_rows, {_MAE} AS baseline_mae, avg(abs(knn - rating)) AS knn_mae
FROM ({sql.baseline_predictions(f"SELECT user_id, item_id, rating, prediction AS knn FROM ({_KNN_PREDICTIONS})")}) GROUP BY ALL"""

_BASELINE_FOLDS = " UNION ALL ".join(
    f"""({sql.model_ctes(f"{sql.VALID_TRAIN} AND {_FOLD} != {fold}")}
    SELECT {fold} AS fold, count(*) AS test_rows, {_MAE} AS mae
    FROM ({sql.baseline_predictions(f"{sql.VALID_TRAIN} AND {_FOLD} = {fold}")}))"""
    for fold in range(5)
)

CROSS_VALIDATE_BASELINE = f"""
SELECT *, avg(mae) OVER () AS mean_mae, stddev_pop(mae) OVER () AS std_mae
FROM ({_BASELINE_FOLDS}) WHERE test_rows > 0"""

_CV_K_VALUES = "(SELECT unnest([10, 100, 300]) AS k)"

CROSS_VALIDATE_KNN = " UNION ALL ".join(
    f"""({sql.model_ctes(f"FROM ({sql.CURRENT_TRAIN}) WHERE {_FOLD} != {fold}")}
    SELECT {fold} AS fold, k, count(*) AS test_rows, {_MAE} AS mae
    FROM ({sql.k_sweep_predictions(f"FROM ({sql.CURRENT_TRAIN}) WHERE {_FOLD} = {fold}", _CV_K_VALUES)}) GROUP BY k)"""
    for fold in range(5)
)

BACKTEST_BASELINE = f"""
WITH dated AS (SELECT *, year(rated_at)::INT AS year FROM ({sql.VALID_TRAIN}) WHERE rated_at IS NOT NULL),
history AS (FROM dated JOIN (SELECT DISTINCT year AS test_year FROM dated) ON year < test_year),
overall AS (SELECT test_year, count(*) AS train_rows, avg(rating) AS g FROM history GROUP BY ALL),
users AS (SELECT test_year, user_id, avg(rating) AS m FROM history GROUP BY ALL),
items AS (
    SELECT test_year, item_id, avg({sql.deviation()}) AS d
    FROM history JOIN users USING (test_year, user_id) GROUP BY ALL
)
SELECT test_year, train_rows, count(*) AS test_rows, count(*) - count(m) AS new_user_rows,
       avg(abs(coalesce(m + d * CASE WHEN d > 0 THEN 5 - m ELSE m - 1 END, m, g) - rating)) AS mae
FROM (SELECT *, year AS test_year FROM dated) JOIN overall USING (test_year)
LEFT JOIN users USING (test_year, user_id) LEFT JOIN items USING (test_year, item_id)
GROUP BY ALL"""

RECOMMENDATION_HIT_RATES = f"""{_MODEL_CTES},
liked AS (
    SELECT DISTINCT user_id, item_id
    FROM test_ratings SEMI JOIN users USING (user_id) ANTI JOIN kept USING (user_id, item_id)
    WHERE rating BETWEEN 4 AND 5
),
lengths AS (SELECT unnest([3, 10, 50]) AS top_n),
compared AS (
    SELECT top_n, user_id, count(*) AS likes, count(*) FILTER (place <= top_n) AS found
    FROM liked LEFT JOIN ({sql.top_n_per_user(sql.unrated_scores(), 50)}) USING (user_id, item_id), lengths GROUP BY ALL
)
SELECT top_n, count(user_id) AS user_count, coalesce(sum(found), 0)::BIGINT AS hits,
       count(*) FILTER (found > 0) AS users_with_hit, avg(found / top_n) AS mean_precision,
       avg(found / likes) AS mean_recall
FROM lengths LEFT JOIN compared USING (top_n) GROUP BY top_n"""
