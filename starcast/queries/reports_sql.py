"""DuckDB reference SQL for the queries in `reports`."""

from starcast.jobs.acceptance import EXPECTED_ANSWERS
from starcast.queries import inputs_sql as sql

_SAMPLE_PAIR = "SELECT 1::BIGINT AS user_id, 1::BIGINT AS item_id"
_MAE = "avg(abs(prediction - rating))"
_TSV_TEST = sql.accepted_lines("tsv", "dataset = 'test'")
_TSV_MODEL_CTES = sql.model_ctes(
    sql.latest_per_pair(sql.accepted_lines("tsv", "dataset = 'train'"), "line_id DESC")
)
_SHEET_MODEL_CTES = sql.model_ctes(
    sql.with_personal_ratings(
        sql.latest_per_pair(sql.accepted_lines("tsv"), "line_id DESC")
    )
)
_SHEET_SAMPLE_PREDICTION = f"SELECT prediction FROM ({sql.weighted_predictions(_SAMPLE_PAIR, sql.top_k_neighbors(300))})"


def _baseline_report(file_format: str) -> str:
    return f"""{sql.model_ctes(sql.accepted_lines(file_format, "dataset = 'train'"))}
    SELECT (SELECT count(*) FROM kept) AS train_size, *
    FROM (
        SELECT global_prediction AS global_avg, user_prediction AS user1_avg, item_prediction AS item1_avg,
               coalesce(item_dev, 0) AS item1_avg_dev, prediction AS pred_user1_item1
        FROM ({sql.baseline_predictions(_SAMPLE_PAIR)})
    ), (
        SELECT avg(abs(global_prediction - rating)) AS global_mae, avg(abs(user_prediction - rating)) AS user_mae,
               avg(abs(item_prediction - rating)) AS item_mae, {_MAE} AS baseline_mae
        FROM ({sql.baseline_predictions(sql.accepted_lines(file_format, "dataset = 'test'"))})
    )"""


def _sample_similarity(other_user_id: int) -> str:
    return f"(SELECT coalesce(max(s), 0) FROM listed WHERE v = {other_user_id} AND place <= k) AS sim_1_{other_user_id}"


BASELINE_REPORT = _baseline_report("tsv")

DISTRIBUTED_BASELINE_REPORT = f"""
SELECT global_avg, user1_avg, item1_avg, item1_avg_dev, pred_user1_item1, baseline_mae AS mae
FROM ({_baseline_report("csv")})"""

PERSONALIZED_REPORT = _TSV_MODEL_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS similarity,
           (SELECT coalesce(max({name}), {default_similarity}) FROM everyone WHERE u = 1 AND v = 2) AS sim_user1_user2,
           (SELECT prediction FROM ({sql.weighted_predictions(_SAMPLE_PAIR, sql.weighted_by(name))})) AS pred_user1_item1,
           (SELECT {_MAE} FROM ({sql.weighted_predictions(_TSV_TEST, sql.weighted_by(name))})) AS mae"""
    for name, default_similarity in (("uniform", 1), ("cosine", 0), ("jaccard", 0))
)

KNN_REPORT = f"""{_TSV_MODEL_CTES}, listed AS (FROM ({sql.top_k_neighbors(943)}) WHERE u = 1)
SELECT k, {_sample_similarity(1)}, {_sample_similarity(864)}, {_sample_similarity(886)}, prediction AS pred_user1_item1, mae
FROM ({sql.k_sweep_predictions(_SAMPLE_PAIR)})
LEFT JOIN (SELECT k, {_MAE} AS mae FROM ({sql.k_sweep_predictions(_TSV_TEST)}) GROUP BY k) USING (k)"""

RECOMMENDER_REPORT = f"""{_SHEET_MODEL_CTES},
best AS ({sql.top_n_per_user(sql.unrated_scores("SELECT 944 AS user_id"), 3)}),
example AS ({_SHEET_SAMPLE_PREDICTION})
SELECT place, item_id, title, score, prediction AS pred_user1_item1
FROM best LEFT JOIN ({sql.TITLES}) USING (item_id), example"""

RUN_ALL_REPORTS = f"""
SELECT 'baseline_tsv' AS report, pred_user1_item1, baseline_mae AS mae FROM ({BASELINE_REPORT})
UNION ALL SELECT 'baseline_csv', pred_user1_item1, baseline_mae FROM ({_baseline_report("csv")})
UNION ALL SELECT 'distributed_csv', pred_user1_item1, mae FROM ({DISTRIBUTED_BASELINE_REPORT})
UNION ALL SELECT 'personalized', pred_user1_item1, mae FROM ({PERSONALIZED_REPORT}) WHERE similarity = 'cosine'
UNION ALL SELECT 'knn', pred_user1_item1, mae FROM ({KNN_REPORT}) WHERE k = 10
UNION ALL SELECT 'recommender', prediction, NULL FROM ({_SHEET_MODEL_CTES} {_SHEET_SAMPLE_PREDICTION})"""

_PUBLISHED_VALUES = ", ".join(
    f"('{report}', '{answer}', '{value}'::DOUBLE)"
    for report, answers in EXPECTED_ANSWERS.items()
    for answer, value in answers.items()
)

REPLAY_PUBLISHED_ANSWERS = f"""
WITH movies AS MATERIALIZED ({RECOMMENDER_REPORT}),
found (report, answer, actual) AS (
    SELECT 'baseline', * FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({BASELINE_REPORT})) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT ({PERSONALIZED_REPORT}) ON COLUMNS(* EXCLUDE (similarity)))
    UNION ALL SELECT 'knn', name, value FROM (UNPIVOT ({KNN_REPORT}) ON COLUMNS(* EXCLUDE (k))) WHERE k = 10
    UNION ALL SELECT 'recommender', 'pred_user1_item1', pred_user1_item1 FROM movies WHERE place = 1
    UNION ALL SELECT 'recommender', 'item_id_' || place, item_id FROM movies
    UNION ALL SELECT 'recommender', 'score_' || place, score FROM movies
)
SELECT report, answer, expected, actual, coalesce(abs(actual - expected) <= 0.0001, false) AS passed
FROM (VALUES {_PUBLISHED_VALUES}) AS published (report, answer, expected) LEFT JOIN found USING (report, answer)"""
