"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from genotally.runtime import storage
from genotally.runtime.scratch import scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be megabytes, so keep row groups small and check their size from the first row.
_WRITER_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to Parquet and read it back. The table is kept until the program exits."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, "table"))


class Workspace:
    """A context manager for temporary tables, all of which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._root = storage.WorkFolder(scratch_folder(spark, "workspace"), "tables")
        self._folders: dict[DataFrame, storage.WorkFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._root.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back."""
        folder = storage.WorkFolder(self._root.path, "table")
        table = _write_and_reload(df, f"{folder.path}/rows")
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).discard()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_WRITER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(storage.escape_glob(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
