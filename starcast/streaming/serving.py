"""Streaming jobs that serve user-facing results: predictions and trending items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, window

from starcast.operators.events import rate_events
from starcast.plans.ranking import top_n_per_group
from starcast.storage.models import Model
from starcast.storage.tables import BatchTable
from starcast.streaming.job import StreamJob


class PredictionService(StreamJob):
    """Score prediction requests with a stored model, producing one prediction per request_id."""

    def __init__(self, spark: SparkSession, path: str, model: Model):
        super().__init__(spark, path)
        self.model = model
        self.answers = BatchTable(
            spark,
            f"{path}/answers",
            "request_id bigint, user_id bigint, item_id bigint, prediction double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "user_id", "item_id").dropDuplicates(
            ["request_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.answers.write(batch_id, self.model.predict(batch_df))

    def result(self) -> DataFrame:
        return self.answers.read()


class TrendingItems(StreamJob):
    """Rank the most frequently rated items in each sliding window of `days` calendar days."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, days: int = 7, size: int = 10):
        super().__init__(spark, path)
        self.days = days
        self.size = size
        self.chart = BatchTable(
            spark,
            f"{path}/chart",
            "window_start date, place int, item_id bigint, event_count bigint, avg_rating double",
            ["window_start", "place"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            rate_events(stream)
            .dropDuplicates(["event_id"])
            .groupBy(window("rated_at", f"{self.days} days", "1 day"), "item_id")
            .agg(count("*").alias("event_count"), avg("rating").alias("avg_rating"))
            .selectExpr("date(window.start) AS window_start", "* EXCEPT (window)")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rerank the previous top N with the updated items, which suffices because counts never decrease."""
        previous_top = self.chart.read(
            before=batch_id, matching=batch_df.select("window_start").distinct()
        )
        candidates = batch_df.unionByName(
            previous_top.drop("place").join(
                batch_df, ["window_start", "item_id"], "left_anti"
            )
        )
        order_by = [desc("event_count"), "item_id"]
        self.chart.write(
            batch_id, top_n_per_group(candidates, ["window_start"], order_by, self.size)
        )

    def result(self) -> DataFrame:
        return self.chart.read()
