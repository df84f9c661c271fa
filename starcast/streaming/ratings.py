"""Streaming jobs that incrementally maintain ratings and their derived means."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.numeric import round_stable
from starcast.incremental.means import IncrementalAverages, IncrementalBaseline
from starcast.incremental.ratings import RatingStore
from starcast.plans.parallel import run_concurrently
from starcast.sources.lines import accepted_lines, malformed_lines
from starcast.sources.rating_files import COMMA, parse_rating_lines
from starcast.storage.tables import BatchTable
from starcast.streaming.job import StreamJob


class RatingFileLoader(StreamJob):
    """Parse rating file lines into a typed table and quarantine malformed lines."""

    def __init__(self, spark: SparkSession, path: str, separator: str = COMMA):
        super().__init__(spark, path)
        self.separator = separator
        self.ratings = BatchTable(
            spark,
            f"{path}/ratings",
            "dataset string, user_id bigint, item_id bigint, rating double",
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", "dataset string, line string, reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_rating_lines(stream, self.separator)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.ratings.write(batch_id, accepted_lines(batch_df)),
            lambda: self.quarantine.write(batch_id, malformed_lines(batch_df)),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()


class CurrentRatings(StreamJob):
    """Maintain the current rating of each user-item pair, along with the event that set it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = RatingStore(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.current().drop("outcome")


class RunningAverages(StreamJob):
    """Maintain the global, per-user and per-item means of current ratings from rating events."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.averages = IncrementalAverages(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.averages.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.averages.means().withColumnRenamed("mean", "avg_rating")


class ItemDeviations(StreamJob):
    """Maintain each item's mean deviation from its raters' current means from rating events."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.model = IncrementalBaseline(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.model.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        items = (
            self.model.means()
            .filter("entity = 'item'")
            .withColumnRenamed("entity_id", "item_id")
        )
        return items.select(
            "item_id", "rating_count", round_stable("mean").alias("item_dev")
        )
