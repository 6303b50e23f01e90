"""Operations on cohorts and the sample lists that map persons to call array indices.

A sample table has the columns `(cohort, sample_idx, fid, iid)`. With a `chrom` column, each shard
has its own list; without one (e.g. after merging), a single list applies to the whole cohort.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from genotally.functions.aggregates import collect_in_order
from genotally.functions.chromosomes import chrom_sort_keys
from genotally.functions.packed import unpack_genotypes
from genotally.functions.samples import UNKNOWN_ID
from genotally.operators.ordering import first_row_per_group
from genotally.parameters import VerbatimName
from genotally.runtime.broadcasts import broadcast_if_small
from genotally.schemas import PERSON, SHARD, TRAITS


def sample_list_keys(samples: DataFrame) -> list[str]:
    """Return the key columns that identify each sample list in the table."""
    return [key for key in SHARD if key in samples.columns]


def distinct_persons(samples: DataFrame) -> DataFrame:
    """Return one row per person. Cohort-wide lists have one per index, even if IDs repeat."""
    if "chrom" in samples.columns:
        return samples.select(*PERSON).distinct()
    return samples.select("cohort", "sample_idx", "fid", "iid")


def merge_sample_lists(samples: DataFrame) -> DataFrame:
    """Merge per-shard sample lists into one list per cohort, ordered by `fid`, then `iid`."""
    if "chrom" not in samples.columns:
        return samples
    return distinct_persons(samples).select(
        "cohort", _merged_sample_index(), "fid", "iid"
    )


def join_subjects(
    persons: DataFrame, subjects: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join persons to `subjects`, deduplicated to the lowest `subject_id` per person."""
    return persons.join(
        first_row_per_group(subjects, PERSON, ["subject_id"]), list(PERSON), how
    )


def with_traits(samples: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Add normalized `TRAITS` columns, from `subjects` if given and otherwise from `samples`.

    Parent IDs that are missing, empty or contain whitespace become `0`. Sex and phenotype values
    other than 1 or 2 become null.
    """
    base = samples.drop(*TRAITS)
    df = samples if subjects is None else join_subjects(base, subjects, "left")
    pat, mat, *raw_codes = (
        F.col(name) if name in df.columns else lit(None) for name in TRAITS
    )
    parents = [
        when(iid.rlike(r"(?U)\A\S+\z"), iid).otherwise(UNKNOWN_ID) for iid in (pat, mat)
    ]
    codes = [when(code.isin(1, 2), code).cast("int") for code in raw_codes]
    return df.withColumns(dict(zip(TRAITS, parents + codes))).select(
        *base.columns, *TRAITS
    )


def merge_sample_lists_with_traits(samples: DataFrame) -> DataFrame:
    """Merge as in `merge_sample_lists`, taking each person's `TRAITS` from their first shard."""
    samples = with_traits(samples)
    if "chrom" not in samples.columns:
        return samples
    traits = min_by(struct(*TRAITS), struct(*chrom_sort_keys())).alias("traits")
    persons = samples.groupBy(*PERSON).agg(traits)
    return persons.select("cohort", _merged_sample_index(), "fid", "iid", "traits.*")


def sample_arrays(samples: DataFrame, **columns: Column | str) -> DataFrame:
    """Collect each column into an array aligned with the calls, with one row per sample list."""
    arrays = [
        collect_in_order(col, "sample_idx").alias(name) for name, col in columns.items()
    ]
    return samples.groupBy(*sample_list_keys(samples)).agg(*arrays)


def carrier_calls(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """Explode genotypes to sparse long format: one row per call whose `alt_count` is not 0.

    Missing calls are kept, with a null `alt_count`.
    """
    return (
        unpack_genotypes(genotypes)
        .select("*", posexplode("gt").alias("sample_idx", "alt_count"))
        .drop("gt", "ds")
        .withColumn("alt_count", F.col("alt_count").cast("int"))
        .where(~F.col("alt_count").eqNullSafe(0))
        .join(broadcast_if_small(samples), [*sample_list_keys(samples), "sample_idx"])
    )


def count_aligned_cells(
    df: DataFrame, samples: DataFrame, per_row: Column | None = None
) -> int:
    """Count the calls in `df` after alignment, or sum `per_row`, an expression over `n_persons`."""
    sizes = (
        distinct_persons(samples).groupBy("cohort").agg(count("*").alias("n_persons"))
    )
    n_cells = F.col("count") * (F.col("n_persons") if per_row is None else per_row)
    ((total,),) = (
        df.groupBy("cohort").count().join(sizes, "cohort").agg(F.sum(n_cells)).collect()
    )
    return int(total or 0)


def cohort_names(*tables: DataFrame) -> list[str]:
    """Return the sorted, distinct cohort names across all the tables."""
    cohorts = tables[0].select("cohort")
    for table in tables[1:]:
        cohorts = cohorts.union(table.select("cohort"))
    return sorted(VerbatimName(row.cohort) for row in cohorts.distinct().collect())


def cohort_table(spark: SparkSession, cohorts: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from cohort names."""
    return spark.createDataFrame(pa.table({"cohort": pa.array(cohorts, pa.string())}))


def cross_join_cohorts(
    df: DataFrame, samples: DataFrame, name: str = "cohort"
) -> DataFrame:
    """Cross join `df` with the cohorts in `samples`, so reports can show missing combinations."""
    cohorts = samples.agg(collect_set("cohort")).scalar()
    return df.withColumn(name, cohorts).withColumn(name, explode(name))


def keys_in_all_cohorts(
    df: DataFrame, keys: Sequence[str], samples: DataFrame
) -> DataFrame:
    """Return the keys present in every cohort of `samples`. Keys must be unique per cohort."""
    cohorts = samples.select("cohort").distinct()
    key_counts = df.join(cohorts, "cohort", "left_semi").groupBy(*keys).count()
    return key_counts.where(F.col("count") == cohorts.agg(count("*")).scalar()).drop(
        "count"
    )


def _merged_sample_index() -> Column:
    # A cohort has only as many persons as one genotype row has calls, so one task can sort them.
    window = Window.partitionBy("cohort").orderBy("fid", "iid")
    return (row_number().over(window) - 1).alias("sample_idx")
