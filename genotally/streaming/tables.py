"""A Parquet table with exactly-once micro-batch updates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from genotally.operators.ordering import first_row_per_group
from genotally.operators.records import filter_by_keys
from genotally.runtime import storage
from genotally.sinks.publishing import OutputFolder, publish

_BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table in which each batch writes only its changed rows to its own folder.

    With `keys`, rows are upserted; without, they are appended. Every `snapshot_every` batches a
    full, sorted snapshot is written, so that reads can skip older folders and unrelated shards.
    Retries are idempotent: a rerun batch reads the table as it was `before` that batch, computes
    the same result, and does not rewrite folders that are already committed.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    snapshot_every: int | None = None

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the key values in `matching`."""
        versions = self._versions(before)
        if matching is not None:
            versions = filter_by_keys(versions, matching)
        if self.keys:
            versions = first_row_per_group(versions, self.keys, [desc(_BATCH_COLUMN)])
        return versions.drop(_BATCH_COLUMN)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows committed by the given batch."""
        return self._scan([self._folder("changes", batch_id)]).drop(_BATCH_COLUMN)

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Publish a batch's rows, at most one per key. Batch -1 is the initial load."""
        self._write("changes", batch_id, changes)
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._write(
                "snapshot", batch_id, self.read(batch_id + 1).orderBy(*self.keys)
            )

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        if OutputFolder(folder := self._folder(kind, batch_id)).record() is None:
            publish(
                folder, rows=df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))
            )

    def _versions(self, before: int | None) -> DataFrame:
        """Read all row versions from the latest committed snapshot onwards."""
        entries = [name.split("_") for name in storage.list_children(self.path)]
        folders = []
        for batch_id, kind in sorted(
            ((int(num), kind) for kind, num in entries), reverse=True
        ):
            folder = self._folder(kind, batch_id)
            if (before is None or batch_id < before) and OutputFolder(
                folder
            ).record() is not None:
                folders.append(folder)
                if kind == "snapshot":
                    break
        return self._scan(folders)

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [storage.escape_glob(f"{folder}/rows.parquet") for folder in folders]
        return self.spark.read.schema(f"{self.schema}, {_BATCH_COLUMN} bigint").parquet(
            *paths
        )

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}_{batch_id}"
