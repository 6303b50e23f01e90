"""Write specs for headerless list files: score files, region files and ID lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from genotally.operators.ordering import with_sort_keys
from genotally.operators.regions import BOUNDS, genomic_order
from genotally.sinks.files import FileWriteSpec, tsv_files


def score_files(
    weights: DataFrame,
    folder: Column | None = None,
    order: Sequence[Column | str] = ("line_id",),
) -> FileWriteSpec:
    """Define one `<list_name>.score` per score set, with ID, effect allele and beta per line."""
    name = concat("list_name", lit(".score"))
    name = name if folder is None else concat_ws("/", folder, name)
    return tsv_files(weights, name, order, ["variant_id", "effect_allele", "beta"])


def region_file(regions: DataFrame, name: str) -> FileWriteSpec:
    """Define a single file of chromosome, start and end in genomic order, written even if empty."""
    single_row_df = regions.sparkSession.range(1, numPartitions=1)
    regions, order = with_sort_keys(regions, genomic_order())
    return tsv_files(regions, lit(name), order, BOUNDS, single_row_df)


def id_list_files(ids: DataFrame, name: Column, lists: DataFrame) -> FileWriteSpec:
    """Define one file of IDs in code point order per row of `lists`, written even if empty."""
    return tsv_files(ids, name, ["variant_id"], ["variant_id"], lists)
