"""Merge a cohort's per-chromosome shards into one dataset with a single sample list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    unhex,
    when,
    zeroifnull,
)

from genotally.functions.aggregates import collect_in_order
from genotally.functions.calls import n_calls
from genotally.functions.chromosomes import chrom_sort_keys
from genotally.functions.packed import (
    pack_genotypes,
    reordered_calls,
    reordered_dosages,
)
from genotally.operators.cohorts import merge_sample_lists, sample_arrays
from genotally.operators.ordering import with_rank
from genotally.operators.records import RECORD_SITE
from genotally.runtime.broadcasts import lookup_table
from genotally.schemas import PERSON, RECORD, SHARD

# Sentinel join key for chromosomes without a sample list, whose rows have no calls.
_NO_SAMPLE_LIST = ""


def variant_order() -> list[Column | str]:
    """Return sort keys that order a cohort's rows by chromosome, position and `record_id`."""
    return [*chrom_sort_keys(), "pos", "record_id"]


def merge_shards(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """Range-partition rows by cohort and `variant_order`, and align to `merge_sample_lists`."""
    return align_calls(
        genotypes.repartitionByRange("cohort", *variant_order()), samples
    )


def with_variant_rank(genotypes: DataFrame) -> DataFrame:
    """Add `variant_rank`, each row's 1-based rank within its cohort in `variant_order`."""
    ranks = with_rank(
        genotypes.select(*RECORD_SITE), ["cohort"], variant_order(), "variant_rank"
    )
    return genotypes.join(lookup_table(ranks.drop("chrom", "pos")), list(RECORD))


def align_calls(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """Pack the calls and dosages of each row in the order of `merge_sample_lists(samples)`.

    Shards may list samples in any order. A sample absent from a shard gets missing values in all
    of that shard's rows.
    """
    if "chrom" not in samples.columns:
        return pack_genotypes(genotypes)
    reorder_fns = {"gt": reordered_calls, "ds": reordered_dosages}
    present_columns = [name for name in reorder_fns if name in genotypes.columns]
    # The index mapping is four times the size of the calls, so omit it for rows already in order.
    is_aligned = col("_in_order") & (octet_length("_places") == 4 * n_calls(genotypes))
    source_indices = when(is_aligned, lit(b"")).otherwise(col("_places"))
    aligned = {
        name: reorder_fns[name](name, source_indices) for name in present_columns
    }
    has_calls = n_calls(genotypes) > 0
    return (
        genotypes.withColumn(
            "_chrom", when(has_calls, col("chrom")).otherwise(_NO_SAMPLE_LIST)
        )
        .join(
            lookup_table(_sample_index_mappings(samples)), ["cohort", "_chrom"], "left"
        )
        .withColumns(aligned)
        .select(*genotypes.columns)
    )


def slice_summary(genotypes: DataFrame) -> DataFrame:
    """Return each non-empty shard's merge order (`shard_rank`), row count and position range."""
    merge_order = Window.partitionBy("cohort").orderBy(*chrom_sort_keys())
    return genotypes.groupBy(*SHARD).agg(
        row_number().over(merge_order).alias("shard_rank"),
        count("*").alias("n_variants"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )


def merge_manifest(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """Return `slice_summary` with `n_samples` and `same_samples` added.

    `same_samples` is true if the shard's sample list equals that of the cohort's first shard.
    """
    sample_lists = sample_arrays(samples, persons=struct("fid", "iid"))
    first_list = first("persons").over(
        Window.partitionBy("cohort").orderBy("shard_rank")
    )
    return (
        slice_summary(genotypes)
        .join(sample_lists, list(SHARD), "left")
        .withColumn("n_samples", zeroifnull(array_size("persons")).cast("long"))
        .withColumn("same_samples", col("persons").eqNullSafe(first_list))
        .drop("persons")
    )


def _sample_index_mappings(samples: DataFrame) -> DataFrame:
    """Build each shard's mapping (`_places`) from merged sample index to shard sample index.

    `_in_order` is true if the shard contains every sample of its cohort at its merged index.
    """
    chroms = array_append(collect_set("chrom"), _NO_SAMPLE_LIST)
    shards = samples.groupBy("cohort").agg(explode(chroms).alias("chrom"))
    shard_samples = samples.select(*PERSON, "chrom", col("sample_idx").alias("place"))
    index_hex = coalesce(lpad(F.hex("place"), 8, "0"), lit("FFFFFFFF"))
    source_indices = unhex(array_join(collect_in_order(index_hex, "sample_idx"), ""))
    in_order = bool_and(col("place").eqNullSafe(col("sample_idx")))
    return (
        merge_sample_lists(samples)
        .join(shards, "cohort")
        .join(shard_samples, [*PERSON, "chrom"], "left")
        .groupBy("cohort", col("chrom").alias("_chrom"))
        .agg(source_indices.alias("_places"), in_order.alias("_in_order"))
    )
