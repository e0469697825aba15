"""Read incoming files as a stream and process each micro-batch with exactly-once semantics.

Pages and records can arrive days late and must not be dropped, so no watermark can safely evict
state from a state store. The jobs keep their state in partitioned, versioned tables instead, and
each batch reads only the partitions it affects.

Spark retries interrupted batches. Writes are idempotent: each carries the batch's
``WriteTransaction``, and a table skips transactions it has already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.sources.schemas import INPUT_SCHEMAS
from shelfspark.sources.stored import WriteTransaction
from shelfspark.sources.tables import table_path
from shelfspark.sources.versions import VersionLog


@dataclass(frozen=True)
class StreamConfig:
    """Input directory, checkpoint location and trigger settings for a streaming job.

    Files arrive in ``<input_dir>/<table>.parquet/``. Without an ``interval``, such as
    ``"5 minutes"``, the job processes the available files and stops. Without
    ``files_per_batch``, each batch includes all new files.
    """

    spark: SparkSession
    input_dir: str
    checkpoint: str
    files_per_batch: int = 0
    interval: str = ""

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        path = table_path(self.input_dir, table)
        if VersionLog(self.spark, path).numbers():
            raise ValueError(
                f"{path} is a stored table, whose rewrites a stream would count twice"
            )
        # By default Spark skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, WriteTransaction], object],
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_batch(
                batch_df, WriteTransaction(query_id or self.checkpoint, batch_id)
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
