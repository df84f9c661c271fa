"""Base class that handles checkpointing, batch numbering and restarts for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.session import apply_defaults, stream_settings
from starcast.storage.scratch import materialize, scratch_scope


class StreamJob(ABC):
    """Incrementally updates the tables in `folder` from one or more streams.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and the tables skip
    batches they have already committed, which gives exactly-once semantics. No watermarks are used:
    late rows are never dropped, at the cost of keeping every seen ID in state.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan and can use Spark's state store."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch of prepared rows to the job's tables. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` if given, or else processing the available data and stopping."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Use the job's session, because the streaming session disables adaptive query execution.
            with scratch_scope(self.spark):
                self.apply(materialize(batch_df, self.spark), batch_id + 1)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        apply_defaults(self.spark, stream_settings(self.spark))
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
