"""Read text files as numbered lines, in parallel within each file.

Line order matters in these formats: it maps samples to matrix columns and determines which
duplicate is kept. Files may be gzip-compressed. A trailing carriage return is treated as part of
the line ending.
"""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    struct,
    substr,
    url_decode,
    when,
    zeroifnull,
)

from genotally.errors import InputError
from genotally.functions.file_names import unescape_name
from genotally.parameters import Names, require_parameters, split_names
from genotally.runtime import storage
from genotally.runtime.broadcasts import broadcast_if_small
from genotally.runtime.scratch import checkpoint

logger = logging.getLogger(__name__)

_SERIAL_RUN_BITS = 8
_HIDDEN = re.compile(r"(\A|/)[._]")
# Metadata and temporary files that Spark and this library write next to their output.
_METADATA_PATH = re.compile(
    r"(\A|/)((_SUCCESS|_published\.json|_draft-\w+|\.[^/]*\.crc)\Z|_superseded/|_staging-|_parts-)"
)


class TextFiles(NamedTuple):
    """`lines(file_path, line_no, line_text)` and `files(file_path, header_no, header_text)`.

    `files` includes empty files. The header columns are null for a file without a header.
    """

    lines: DataFrame
    files: DataFrame

    def after_header(self, **header_cols: Column) -> DataFrame:
        """Return the lines after each file's header, with `header_no` and `header_cols` added.

        `header_cols` are named expressions over `header_text`.
        """
        headers = self.files.where(F.col("header_no").isNotNull()).select(
            "file_path",
            "header_no",
            *(col.alias(name) for name, col in header_cols.items()),
        )
        joined = self.lines.join(broadcast_if_small(headers), "file_path")
        return joined.where(F.col("line_no") > F.col("header_no"))

    def without_header(self) -> DataFrame:
        """Return the files that have no header, as `(file_path, reason)`."""
        headerless = self.files.where(F.col("header_no").isNull())
        return headerless.select("file_path", lit("no_header").alias("reason"))


def read_text(
    spark: SparkSession,
    paths: Names,
    base: str | None = None,
    header_starts: Sequence[str] = (),
    suffixes: Sequence[str] = ("",),
    line_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> TextFiles:
    """Read the files found by `scan_text` as numbered lines.

    `file_path` is relative to the folder `base`, if one is given. A file's header is its first line
    that starts with one of `header_starts`. `line_filter` receives the lines in the `value` column
    and adds an `is_wanted` flag. Unflagged lines, other than headers, still count towards line
    numbers but are neither stored nor returned.
    """
    scan = scan_text(spark, paths, suffixes)
    text = F.col("value")
    is_header = lit(False)
    for prefix in header_starts:
        is_header |= text.startswith(prefix)
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    scanned = scan.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        without_cr.alias("value"),
    )
    if line_filter:
        text_or_null = when(F.col("is_wanted") | is_header, text).alias("value")
        scanned = line_filter(scanned).select("uri", "split", "serial", text_or_null)
    uris = scan.inputFiles()
    if any(uri.endswith(".gz") for uri in uris):
        # Gzip is not splittable, so one task decompresses a file. Rebalance to parse in parallel.
        chunked = scanned.withColumn("run", shiftright("serial", _SERIAL_RUN_BITS))
        scanned = chunked.hint("rebalance", "run").drop("run")
    # File splits depend on the available executors, so checkpoint to keep the numbering stable.
    scanned = checkpoint(scanned)
    splits = checkpoint(_number_splits(scanned, is_header, base))

    offsets = broadcast_if_small(splits.select("uri", "split", "file_path", "shift"))
    filtered = scanned.where(text.isNotNull())
    lines = filtered.join(offsets, ["uri", "split"]).select(
        "file_path",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        text.alias("line_text"),
    )
    listing = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    headers = splits.where("has_header").select("file_path", "header_no", "header_text")
    files = listing.select(file_label(F.col("uri"), base).alias("file_path"))
    return TextFiles(lines, files.join(headers, "file_path", "left"))


def scan_text(
    spark: SparkSession, paths: Names, suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Read lines into the `value` column, without line numbers.

    Explicit file paths are read regardless of suffix. Folders are searched for files that end in
    one of `suffixes`, with or without `.gz`. Raises an error if a path is missing or if Spark would
    skip an input as hidden.
    """
    require_parameters(paths=paths)
    paths = list(dict.fromkeys(map(storage.qualify, split_names(paths))))
    storage.require_paths(paths, "input")
    extensions = tuple(
        suffix + compression for suffix in suffixes for compression in ("", ".gz")
    )
    patterns = {f"*{extension}" for extension in extensions}
    hidden = []
    for path in paths:
        if storage.is_folder(path):
            folder, names = path, _list_input_files(path, extensions)
        else:
            folder, *names = path.rsplit("/", 1)
        hidden += [f"{folder}/{name}" for name in names if _HIDDEN.search(name)]
        unmatched_names = (name for name in names if not name.endswith(extensions))
        patterns.update(
            storage.escape_glob(name).replace(",", r"\,") for name in unmatched_names
        )
    if hidden:
        raise InputError(
            f"Spark skips names that start with _ or .; rename {', '.join(hidden)}"
        )
    return spark.read.text(
        [storage.escape_glob(path) for path in paths],
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="{" + ",".join(sorted(patterns)) + "}",
    )


def file_label(uri: Column, base: str | None) -> Column:
    """Convert a file URI reported by Spark to a plain path, relative to `base`."""
    return path_label(url_decode(replace(uri, lit("+"), lit("%2B"))), base)


def path_label(qualified_path: Column, base: str | None = None) -> Column:
    """Convert a qualified path to the `file_path` value used by the readers."""
    path = regexp_replace(qualified_path, r"\Afile:/+", "/")
    if base is not None:
        prefix = storage.qualify(base).removeprefix("file://") + "/"
        relative_path = substr(path, lit(len(prefix) + 1))
        path = when(path.startswith(prefix), relative_path).otherwise(path)
    return unescape_name(path)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a rejection `reason`, in the quarantine schema shared by all readers."""
    return lines.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "line_text"
    )


def _list_input_files(folder: str, suffixes: tuple[str, ...]) -> list[str]:
    names = [
        name
        for name in storage.list_files_recursive(folder)
        if not _METADATA_PATH.search(name)
    ]
    inputs = [name for name in names if name.endswith(suffixes)]
    if len(inputs) < len(names):
        logger.info(
            "%d of the %d files in %s end in %s",
            len(inputs),
            len(names),
            folder,
            suffixes,
        )
    return inputs


def _number_splits(
    scanned: DataFrame, is_header: Column, base: str | None
) -> DataFrame:
    """Compute each split's serial-to-line-number offset (`shift`) and locate each file's header."""
    previous = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("n_lines").over(previous)) + 1 - F.col("first_serial")
    has_header = F.col("header").isNotNull() & (count("header").over(previous) == 0)
    header = when(is_header, struct("serial", "value"))
    return (
        scanned.select("uri", "split", "serial", header.alias("header"))
        .groupBy("uri", "split")
        .agg(
            count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            F.min("header").alias("header"),
        )
        .select(
            "uri",
            "split",
            file_label(F.col("uri"), base).alias("file_path"),
            offset.alias("shift"),
            has_header.alias("has_header"),
            (F.col("header.serial") + offset).alias("header_no"),
            F.col("header.value").alias("header_text"),
        )
    )
