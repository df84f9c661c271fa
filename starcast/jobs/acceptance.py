"""Acceptance checks that recompute report results and compare them with the published reference values."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import reports
from starcast.jobs.inputs import RatingInput, SheetInput
from starcast.jobs.suite import RunFolder
from starcast.plans.parallel import run_concurrently

TOLERANCE = 0.0001
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Published reference values for the second train/test split of the standard 100,000-rating dataset.
# The recommender values use the full dataset and the sample personal ratings sheet.
EXPECTED_ANSWERS = {
    "baseline": {
        "global_avg": 3.5264625,
        "user1_avg": 3.63302752293578,
        "item1_avg": 3.888268156424581,
        "item1_avg_dev": 0.3027072341444875,
        "pred_user1_item1": 4.046819980619529,
        "global_mae": 0.9489109899999697,
        "user_mae": 0.8383401457987351,
        "item_mae": 0.8206951490543668,
        "baseline_mae": 0.7604467914538644,
    },
    "uniform": {"pred_user1_item1": 4.046819980619529, "mae": 0.7604467914538644},
    "cosine": {
        "sim_user1_user2": 0.07303711860794568,
        "pred_user1_item1": 4.08702725876936,
        "mae": 0.7372314455896456,
    },
    "jaccard": {
        "sim_user1_user2": 0.03187250996015936,
        "pred_user1_item1": 4.098236648361599,
        "mae": 0.7556138848602905,
    },
    "knn": {
        "sim_1_1": 0,
        "sim_1_864": 0.24232304952129624,
        "sim_1_886": 0,
        "pred_user1_item1": 4.319093503763853,
        "mae": 0.8287277961963556,
    },
    "recommender": {
        "pred_user1_item1": 4.132180229734752,
        "item_id_1": 119,
        "item_id_2": 814,
        "item_id_3": 1189,
        "score_1": 5,
        "score_2": 5,
        "score_3": 5,
    },
}
# The k used for the reference values, the largest k that underperforms the baseline, and the first that outperforms it.
_ANSWERED_K, _LOSING_K, _WINNING_K = 10, 50, 100

_RESULT_SCHEMA = "report string, answer string, expected double, actual double, passed boolean, outcome string"

Answers = dict[str, dict[str, float | None]]


class AcceptanceError(RuntimeError):
    """Raised when any acceptance check fails in strict mode."""


def run_acceptance_checks(
    spark: SparkSession,
    split_data: RatingInput | None,
    full_data: RatingInput | None,
    sheet: SheetInput | None,
    root: str,
    strict: bool = False,
) -> DataFrame:
    """Return one row per reference value and log each check's outcome in a timestamped directory under `root`.

    Checks whose input is None are skipped and do not count as passed. The log also records whether k-NN
    underperforms the baseline at k=50 and outperforms it at k=100. In strict mode, any failure raises
    AcceptanceError after all checks have run.
    """
    run = RunFolder.open(
        spark,
        root,
        {
            "inputs": [data and data.options for data in (split_data, full_data)],
            "strict": strict,
        },
    )

    def run_job(
        job: Callable[..., Answers], data: RatingInput, *args: SheetInput
    ) -> Answers:
        with run.turn(data):
            return job(data, *args)

    jobs = [
        partial(run_job, job, split_data)
        for job in (
            _compute_baseline_answers,
            _compute_personalized_answers,
            _compute_knn_answers,
        )
        if split_data
    ]
    jobs += (
        [partial(run_job, _compute_recommender_answers, full_data, sheet)]
        if full_data and sheet
        else []
    )
    actual_answers = {
        report: values
        for answers in run_concurrently(spark, *jobs)
        for report, values in answers.items()
    }

    def get_outcome(report: str, check_passed: bool) -> str:
        return (
            SKIPPED
            if report not in actual_answers
            else PASSED if check_passed else FAILED
        )

    rows, outcomes = [], {}
    for report, expected_values in EXPECTED_ANSWERS.items():
        for metric, expected in expected_values.items():
            actual = actual_answers.get(report, {}).get(metric)
            passed = actual is not None and abs(actual - expected) <= TOLERANCE
            outcomes[f"{report} {metric} (expected {expected}, found {actual})"] = (
                get_outcome(report, passed)
            )
            rows.append(
                (
                    report,
                    metric,
                    float(expected),
                    actual,
                    passed,
                    get_outcome(report, passed),
                )
            )

    baseline_mae = actual_answers.get("baseline", {}).get("baseline_mae")
    for k, direction, sign in ((_LOSING_K, "above", 1), (_WINNING_K, "below", -1)):
        knn_mae = actual_answers.get("knn", {}).get(f"mae_{k}")
        check_passed = (
            None not in (knn_mae, baseline_mae) and sign * (knn_mae - baseline_mae) > 0
        )
        outcomes[f"knn error at k={k} {direction} the baseline's"] = get_outcome(
            "knn", check_passed
        )

    for check, outcome in outcomes.items():
        run.log(check, outcome)
    run.finish()
    if strict and (failure_count := list(outcomes.values()).count(FAILED)):
        raise AcceptanceError(
            f"{failure_count} of {len(outcomes)} checks failed; see {run.path}/run.log"
        )
    return spark.createDataFrame(rows, _RESULT_SCHEMA)


def _compute_baseline_answers(data: RatingInput) -> Answers:
    return {"baseline": reports.baseline_report(data).first().asDict()}


def _compute_personalized_answers(data: RatingInput) -> Answers:
    return {
        row.similarity: row.asDict()
        for row in reports.personalized_report(data).collect()
    }


def _compute_knn_answers(data: RatingInput) -> Answers:
    rows_by_k = {
        row.k: row
        for row in reports.knn_report(
            data, ks=(_ANSWERED_K, _LOSING_K, _WINNING_K)
        ).collect()
    }
    return {
        "knn": rows_by_k[_ANSWERED_K].asDict()
        | {f"mae_{k}": row.mae for k, row in rows_by_k.items()}
    }


def _compute_recommender_answers(data: RatingInput, sheet: SheetInput) -> Answers:
    answers = {}
    for row in reports.recommender_report(data, sheet).collect():
        answers["pred_user1_item1"] = row.pred_user1_item1
        answers |= {
            f"item_id_{row.place}": float(row.item_id),
            f"score_{row.place}": row.score,
        }
    return {"recommender": answers}
