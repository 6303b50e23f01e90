"""Bulk folder moves, including on object stores where every file must be copied."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import SparkSession

from genotally.runtime import storage
from genotally.runtime.jobs import task_count
from genotally.runtime.scratch import checkpoint


def move_all(source_to_target: Mapping[str, str]) -> None:
    """Move files and folders to their targets. Paths must be qualified and on one file system.

    If the file system supports folder renames, each move is a single operation. On an object
    store, Spark tasks list and copy the files.
    """
    if all(map(storage.renames_folders, source_to_target)):
        for source, target in source_to_target.items():
            storage.move(source, target)
        return
    spark = SparkSession.active()
    moves = spark.createDataFrame(
        pa.table(
            {"source": [*source_to_target], "target": [*source_to_target.values()]}
        )
    )
    # Checkpoint the listing, because a retried task would not find files that were already moved.
    files = checkpoint(
        moves.mapInArrow(_list_files, moves.schema).repartition(task_count(spark))
    )
    files.mapInArrow(_move_files, moves.schema).write.format("noop").mode(
        "append"
    ).save()


def _iter_path_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return (pair for batch in batches for pair in zip(*batch.to_pydict().values()))


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for source, target in _iter_path_pairs(batches):
        suffixes = [""]
        if storage.is_folder(source):
            suffixes = [f"/{name}" for name in storage.list_files_recursive(source)]
        paths = [
            [prefix + suffix for suffix in suffixes] for prefix in (source, target)
        ]
        yield pa.record_batch(
            paths, pa.schema({"source": pa.string(), "target": pa.string()})
        )


def _move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for source, target in _iter_path_pairs(batches):
        already_moved = storage.exists(target) and not storage.exists(source)
        if not already_moved:
            storage.move(source, target)
    yield from ()
