"""Run all reports as a single resumable job."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from starcast.functions.numeric import within_tolerance
from starcast.jobs import reports
from starcast.jobs.inputs import RatingInput, SheetInput
from starcast.plans.parallel import SIDE_BY_SIDE_ROWS, run_concurrently
from starcast.sources.lines import read_datasets, read_lines
from starcast.sources.rating_files import COMMA, TAB
from starcast.storage import files
from starcast.storage.scratch import scratch_scope

# Maximum allowed difference between the two reports on the CSV ratings.
AGREEMENT_TOLERANCE = 0.0001

_SUMMARY_SCHEMA = "report string, pred_user1_item1 double, mae double"

ReportBuilder = Callable[[RatingInput, str], DataFrame]


@dataclass(frozen=True)
class SuiteInput:
    """Raw input lines: two train/test splits, the recommender's ratings and a personal ratings sheet.

    `paths` maps each of the four field names to its source location.
    """

    tsv: DataFrame
    csv: DataFrame
    ratings: DataFrame
    personal: DataFrame
    paths: dict[str, Any]

    @classmethod
    def of_files(cls, spark: SparkSession, paths: dict[str, Any]) -> "SuiteInput":
        """Read the inputs from text files; `tsv` and `csv` each map 'train' and 'test' to a path."""
        return cls(
            read_datasets(spark, paths["tsv"]),
            read_datasets(spark, paths["csv"]),
            read_lines(spark, paths["ratings"]),
            read_lines(spark, paths["personal"]),
            paths,
        )


def run_all_reports(
    spark: SparkSession, inputs: SuiteInput, root: str, runs: int = 0
) -> DataFrame:
    """Write all reports to a timestamped directory under `root` and return one summary row per report.

    If the latest run is unfinished and has the same settings, it is resumed: only reports without
    a complete JSON document are computed.
    """
    run = RunFolder.open(spark, root, {"paths": inputs.paths, "runs": runs})

    def run_jobs(*jobs: Callable[[], None]) -> None:
        # Run sequentially when benchmarking, so that timed reports do not compete for cores.
        run_concurrently(spark, *jobs, at_once=1 if runs else len(jobs))

    def run_pending_reports(
        source: str, separator: str, builders: dict[str, ReportBuilder]
    ) -> None:
        pending = [name for name in builders if not run.skip_if_finished(name)]
        if pending:
            path = inputs.paths[source]
            paths = path if isinstance(path, dict) else {source: path}
            data = RatingInput.of_lines(
                getattr(inputs, source), paths, separator, run.quarantine(source)
            )
            run_jobs(
                *(
                    partial(run.write_report, name, builders[name], data)
                    for name in pending
                )
            )

    def build_recommender_report(data: RatingInput, json_path: str) -> DataFrame:
        sheet = SheetInput.of_lines(
            inputs.personal,
            inputs.paths["personal"],
            quarantine=run.quarantine("personal"),
        )
        return reports.recommender_report(data, sheet, json_path)

    baseline = partial(reports.baseline_report, runs=runs)
    knn = partial(reports.knn_report, runs=runs)
    tsv_reports = {
        "baseline_tsv": baseline,
        "personalized": reports.personalized_report,
        "knn": knn,
    }
    csv_reports = {
        "baseline_csv": baseline,
        "distributed_csv": partial(reports.distributed_baseline_report, runs=runs),
    }
    run_jobs(
        partial(run_pending_reports, "tsv", TAB, tsv_reports),
        partial(run_pending_reports, "csv", COMMA, csv_reports),
        partial(
            run_pending_reports,
            "ratings",
            TAB,
            {"recommender": build_recommender_report},
        ),
    )

    rows = [
        (name, *_extract_summary_metrics(name, run.document(name)))
        for name in [*tsv_reports, *csv_reports, "recommender"]
    ]
    summary_df = spark.createDataFrame(rows, _SUMMARY_SCHEMA)
    reports_agree = summary_df.agg(
        _csv_reports_agree("pred_user1_item1") & _csv_reports_agree("mae")
    ).first()[0]
    run.log("csv reports", "agree" if reports_agree else "disagree")
    run.finish()
    if not reports_agree:
        raise RuntimeError(
            f"the two csv reports in {run.path} differ by more than {AGREEMENT_TOLERANCE}"
        )
    return summary_df


class RunFolder:
    """A run's output directory, containing its settings, one JSON document per report, quarantined lines and a log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log_lock = threading.Lock()
        self._turn = threading.Lock()

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, settings: dict[str, Any]
    ) -> "RunFolder":
        """Resume the latest run under `root` if it is unfinished and its settings match; otherwise create a new one."""
        previous_runs = [
            name for name in files.list_names(spark, root) if name.startswith("run-")
        ]
        if previous_runs:
            latest_run = cls(spark, f"{root}/{previous_runs[-1]}")
            if latest_run.document("settings") == settings and not files.exists(
                spark, f"{latest_run.path}/_FINISHED"
            ):
                return latest_run
        run = cls(spark, f"{root}/run-{datetime.now(UTC):%Y-%m-%d-%H%M%S-%f}")
        files.write_json(spark, f"{run.path}/settings.json", settings)
        return run

    def quarantine(self, source: str) -> str:
        """Return the quarantine path for a source's malformed lines."""
        return f"{self.path}/quarantine/{source}"

    def document(self, name: str) -> dict[str, Any] | None:
        """Read one of the run's JSON documents; return None if it is missing or truncated by an interrupted write."""
        path = f"{self.path}/{name}.json"
        try:
            return (
                files.read_json(self.spark, path)
                if files.exists(self.spark, path)
                else None
            )
        except ValueError:
            return None

    def skip_if_finished(self, name: str) -> bool:
        """Return whether a previous attempt completed the report, and log the skip if so."""
        finished = self.document(name) is not None
        if finished:
            self.log(name, "finished earlier")
        return finished

    @contextmanager
    def turn(self, data: RatingInput) -> Iterator[None]:
        """Scope intermediate tables to one report. Reports on large inputs hold a lock and run one at a time."""
        is_large = data.ratings.count() > SIDE_BY_SIDE_ROWS
        with self._turn if is_large else nullcontext(), scratch_scope(self.spark):
            yield

    def write_report(
        self, name: str, build_report: ReportBuilder, data: RatingInput
    ) -> None:
        """Run one report and log its outcome."""
        try:
            with self.turn(data):
                build_report(data, f"{self.path}/{name}.json")
        except Exception as error:
            self.log(name, f"failed with {type(error).__name__}")
            raise
        self.log(name, "finished")

    def log(self, subject: str, outcome: str) -> None:
        """Add a line to run.log. The whole file is rewritten because object stores do not support appends."""
        path = f"{self.path}/run.log"
        with self._log_lock:
            existing_log = (
                files.read_text(self.spark, path)
                if files.exists(self.spark, path)
                else ""
            )
            entry = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ} {subject}: {outcome}\n"
            files.write_text(self.spark, path, existing_log + entry)

    def finish(self) -> None:
        """Write the _FINISHED marker so that this run is not resumed."""
        files.write_text(self.spark, f"{self.path}/_FINISHED", "")


def _extract_summary_metrics(
    name: str, document: dict[str, Any]
) -> tuple[float | None, float | None]:
    if name == "personalized":
        return document["cosine"]["pred_user1_item1"], document["cosine"]["mae"]
    if name == "knn":
        return document["sample"]["pred_user1_item1"], document["errors"][0]["mae"]
    if name == "recommender":
        return document["pred_user1_item1"], None
    return document["averages"]["pred_user1_item1"], document["errors"]["baseline_mae"]


def _csv_reports_agree(column: str) -> Column:
    values = (
        expr(f"max({column}) FILTER (WHERE report = '{name}')")
        for name in ("baseline_csv", "distributed_csv")
    )
    return within_tolerance(*values, AGREEMENT_TOLERANCE)
