"""Filter genotype rows by their variant fields before reading the calls.

Calls and dosages make up nearly all of a row's size. These operators select rows in a scan that
prunes those columns, then apply the selection in a second scan, which needs no shuffle as long as
the selection is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, xxhash64

from genotally.functions.chromosomes import AUTOSOMES, is_autosome
from genotally.functions.variants import passes_filter
from genotally.runtime.broadcasts import Weighed, lookup_table
from genotally.schemas import RECORD, SHARD

RECORD_SITE = (*RECORD, "chrom", "pos")
"""The join keys that `with_calls` uses to look up a row."""


def select_shards(
    rows: DataFrame, cohorts: Sequence[str], chroms: Sequence[str] = AUTOSOMES
) -> DataFrame:
    """Filter rows to the given cohorts and chromosomes."""
    return rows.where(col("cohort").isin(*cohorts) & col("chrom").isin(*chroms))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`.

    The few distinct cohorts and chromosomes in `keys` are also applied as a pushdown predicate,
    so a Parquet scan can skip the other shards.
    """
    for name in (name for name in SHARD if name in keys.columns):
        rows = rows.where(col(name).isin(keys.agg(collect_set(name)).collect()[0][0]))
    return rows.join(keys.distinct(), keys.columns, "left_semi").select(rows.columns)


def filter_passing_autosomes(genotypes: DataFrame) -> DataFrame:
    """Return the rows on chromosomes 1 to 22 that pass their filters."""
    return genotypes.where(is_autosome() & passes_filter())


def find_duplicate_keys(genotypes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its lowest `record_id`, for `drop_duplicate_records`."""
    duplicate_keys = (
        genotypes.groupBy(*(col(key).alias(f"repeated_{key}") for key in keys))
        .agg(F.min("record_id").alias("first_record_id"), count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
    return lookup_table(duplicate_keys.drop("n_rows"))


def drop_duplicate_records(
    genotypes: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Deduplicate the rows matching `duplicate_keys`, keeping the lowest `record_id` per key."""
    keys = duplicate_keys.drop("first_record_id").columns
    same_key = [col(key.removeprefix("repeated_")) == col(key) for key in keys]
    is_later = col("record_id") > col("first_record_id")
    return genotypes.join(duplicate_keys, [*same_key, is_later], "left_anti")


def with_calls(selected: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Add `gt` to the selected rows by joining to `genotypes` on `RECORD_SITE`."""
    calls = genotypes.select(*RECORD_SITE, "gt")
    return join_to_genotypes(
        calls, Weighed.of(selected), RECORD_SITE, sieve=["chrom", "pos"]
    )


def join_to_genotypes(
    genotypes: DataFrame, table: Weighed, keys: Sequence[str], sieve: Sequence[str]
) -> DataFrame:
    """Join a materialized table to genotype rows, shuffling as few calls as its size allows.

    A small table is broadcast. Otherwise the hashes of its `sieve` columns, a subset of the join
    keys, may be small enough for a broadcast semi-join that drops most rows before the shuffle.
    Either way a shard's rows end up co-located, so the next step can aggregate within each task.
    """
    if table.is_small:
        return genotypes.join(broadcast(table.rows), list(keys))
    hashes = Weighed.of(table.rows.select(xxhash64(*sieve).alias("_hash")).distinct())
    if hashes.is_small:
        hash_matches = xxhash64(*sieve) == col("_hash")
        genotypes = genotypes.join(broadcast(hashes.rows), hash_matches, "left_semi")
    return genotypes.join(table.rows.hint("merge"), list(keys)).hint(
        "rebalance", *SHARD
    )
