"""The base class for streaming jobs and a helper that replays a table as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from genotally.runtime import storage
from genotally.runtime.scratch import scratch_folder
from genotally.streaming.tables import BatchTable


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint in one folder.

    When restarted on that folder, it resumes with exactly-once semantics. Late rows are never
    dropped, and results do not depend on batch boundaries or arrival order.
    """

    output_mode = "append"
    batches_per_snapshot = 16

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.qualify(folder)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`; if unset, stop after the available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .foreachBatch(self._store_and_apply)
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with a prepared batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the published table as of the last committed batch."""

    def _table(self, name: str, schema: str, keys: Sequence[str] = ()) -> BatchTable:
        """Create a table. Keyed tables get snapshots for batch lookups; others are append-only."""
        snapshot_every = self.batches_per_snapshot if keys else None
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, keys, snapshot_every
        )

    def _store_and_apply(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch as Parquet, then apply it.

        This computes the batch only once and gives its readers column pruning and adaptive plans.
        """
        staging = storage.WorkFolder(self.folder, "_batch")
        path = f"{staging.path}/rows"
        batch.write.parquet(path)
        self.apply(
            self.spark.read.schema(batch.schema).parquet(storage.escape_glob(path)),
            batch_id,
        )
        staging.discard()


def replay(job: StreamJob, df: DataFrame, n_deliveries: int = 3) -> DataFrame:
    """Stream all rows of a DataFrame through a job in several deliveries and return the result.

    Rows are hash-partitioned on the first column, so they arrive in arbitrary order. The job stops
    after each delivery and resumes for the next.
    """
    folder = scratch_folder(job.spark, "replay")
    staging = f"{folder}/waiting"
    watched = f"{folder}/watched"
    delivery = pmod(xxhash64(df.columns[0]), lit(n_deliveries))
    df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(staging)
    for name, path in storage.list_children(staging).items():
        if name.startswith("delivery="):
            storage.move(path, f"{watched}/{name}")
            reader = job.spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            job.start(reader.parquet(storage.escape_glob(watched))).awaitTermination()
    return job.result()
