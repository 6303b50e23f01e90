"""Writer that produces multiple named, sorted files in one job.

Spark's built-in writers generate their own file names and use a single task to write a large file.
Here the rows of all files are range-partitioned evenly across the cluster, then sorted and
formatted in parallel. The only serial step is the unavoidable concatenation of each file's parts,
which is done as a byte stream.
"""

import itertools
import shutil
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, lit

from genotally.functions.file_names import escape_name
from genotally.functions.text import format_tsv_line
from genotally.runtime import storage
from genotally.runtime.batches import iter_slices, iter_sorted_groups
from genotally.runtime.cells import flat_bytes
from genotally.runtime.jobs import task_count

_COPY_BYTES = 2**20


@dataclass(frozen=True)
class FileWriteSpec:
    """Specification of output files. Names are relative paths; `.gz` files are compressed.

    Each row of `rows` appends its `content` (text or bytes) to the file `name`, sorted by `order`,
    which must be unique. `heads` has the columns `file` and `head`, listing the files to create
    even if they have no rows, and their headers. If `render` is set, the content may be of any
    type: the writing task renders it to text in small slices, so text that is much larger than its
    source is never held in memory or transferred in full.
    """

    rows: DataFrame
    name: Column
    order: Sequence[Column | str]
    content: Column
    heads: DataFrame | None = None
    render: Callable[[pa.Array], pa.Array] | None = None


def file_headers(
    files: DataFrame, name: Column, header: Column | None = None
) -> DataFrame:
    """Build `FileWriteSpec.heads` from one row per file. `header` defaults to an empty string."""
    header = lit("") if header is None else header
    return files.select(name.alias("file"), header.cast("binary").alias("head"))


def tsv_files(
    rows: DataFrame,
    name: Column,
    order: Sequence[Column | str],
    fields: Sequence[Column | str],
    files: DataFrame | None = None,
    header: Sequence[str] = (),
) -> FileWriteSpec:
    """Build a TSV write spec. Files in `files` start with `header` and exist even without rows."""
    header_line = format_tsv_line(*map(lit, header)) if header else None
    headers_df = None if files is None else file_headers(files, name, header_line)
    return FileWriteSpec(rows, name, order, format_tsv_line(*fields), headers_df)


def write_files(folder: str, *files: FileWriteSpec) -> None:
    """Write all files under `folder`. Task retries are safe: each attempt writes its own parts."""
    if not files:
        return
    folder = storage.qualify(folder)
    staging = storage.WorkFolder(folder, "_parts")
    part_dfs = [_write_partitions(spec, staging.path) for spec in files]
    header_dfs = [spec.heads for spec in files if spec.heads is not None]
    parts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), part_dfs + header_dfs
    )
    concatenated = (
        parts.repartition(task_count(parts.sparkSession), "file")
        .sortWithinPartitions("file", asc_nulls_first("place"))
        .mapInArrow(partial(_concatenate_parts, staging.path, folder), "file string")
    )
    concatenated.write.format("noop").mode("append").save()
    staging.discard()


def _write_partitions(files: FileWriteSpec, work_folder: str) -> DataFrame:
    content = files.content if files.render else files.content.cast("binary")
    write_partition = partial(_write_parts, work_folder, files.render)
    return (
        files.rows.withColumn("_file", files.name)
        .repartitionByRange("_file", *files.order)
        .sortWithinPartitions("_file", *files.order)
        .select(col("_file").alias("file"), content.alias("content"))
        .mapInArrow(write_partition, "file string, place long, part string")
    )


def _write_parts(
    work_folder: str,
    render: Callable[[pa.Array], pa.Array] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    written_parts = []
    for (name,), file_batches in iter_sorted_groups(batches, ["file"]):
        part_path = f"{work_folder}/{storage.unique_name('part')}"
        with storage.create_file(
            part_path, "gzip" if name.endswith(".gz") else None
        ) as out:
            for batch in file_batches:
                content = batch["content"]
                for text in map(render, iter_slices(content)) if render else [content]:
                    out.write(flat_bytes(text, "uint8").values)
        written_parts.append({"file": name, "place": partition_id, "part": part_path})
    if written_parts:
        yield pa.RecordBatch.from_pylist(written_parts)


def _concatenate_parts(
    work_folder: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in itertools.groupby(entries, key=itemgetter("file")):
        temp_path = f"{work_folder}/{storage.unique_name('file')}"
        with storage.create_file(temp_path) as out:
            for entry in file_entries:
                if entry["part"] is not None:
                    with storage.open_file(entry["part"]) as part_file:
                        shutil.copyfileobj(part_file, out, _COPY_BYTES)
                elif name.endswith(".gz"):
                    out.write(pa.compress(entry["head"], "gzip"))
                else:
                    out.write(entry["head"])
        storage.move(temp_path, f"{folder}/{escape_name(name)}")
    yield from ()
