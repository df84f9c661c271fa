"""DuckDB reference SQL for the queries in `predictions`."""

from starcast.queries import inputs_sql as sql

_REQUESTS = "SELECT DISTINCT request_id, user_id, item_id FROM prediction_requests"


def _weighted_prediction_query(weights: str) -> str:
    return f"""{sql.model_ctes(sql.CURRENT_TRAIN)}
    SELECT * REPLACE (round(item_dev, 9) AS item_dev) FROM ({sql.weighted_predictions(sql.TEST_PAIRS, weights)})"""


PREDICT_AVERAGES = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT user_id, item_id, global_prediction, user_prediction, item_prediction
FROM ({sql.baseline_predictions(sql.TEST_PAIRS)})"""

PREDICT_BASELINE = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT user_id, item_id, prediction,
       CASE WHEN n IS NULL THEN 'global_avg' WHEN raters IS NULL THEN 'user_avg' ELSE 'baseline' END AS basis
FROM ({sql.baseline_predictions(sql.TEST_PAIRS)})"""

PREDICT_UNIFORM = _weighted_prediction_query(sql.weighted_by("uniform"))

PREDICT_COSINE = _weighted_prediction_query(sql.weighted_by("cosine"))

PREDICT_JACCARD = _weighted_prediction_query(sql.weighted_by("jaccard"))

PREDICT_KNN = _weighted_prediction_query(sql.top_k_neighbors(300))

EXPLAIN_KNN_PREDICTIONS = f"""{sql.model_ctes(sql.CURRENT_TRAIN)}
SELECT p.user_id, p.item_id, row_number() OVER (pair ORDER BY abs(s) DESC, v)::INT AS place, v AS neighbor_id,
       s AS similarity, rating AS neighbor_rating, abs(s) / sum(abs(s)) OVER pair AS weight_share
FROM ({sql.TEST_PAIRS}) p
JOIN kept ON kept.item_id = p.item_id
JOIN (SELECT u, v, s FROM ({sql.top_k_neighbors(300)})) ON u = p.user_id AND v = kept.user_id AND s != 0
WINDOW pair AS (PARTITION BY p.user_id, p.item_id)
QUALIFY place <= 3"""

SERVE_BASELINE_MODEL = f"""{sql.model_ctes(sql.VALID_TRAIN)}
SELECT request_id, user_id, item_id, prediction FROM ({sql.baseline_predictions(_REQUESTS)})"""
