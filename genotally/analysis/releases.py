"""Profile a release: shard inventory, distinct variant counts and differences between cohorts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    min_by,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from genotally.errors import raise_on_invalid_rows
from genotally.functions.aggregates import with_subtotals
from genotally.functions.calls import with_call_counts
from genotally.functions.chromosomes import AUTOSOMES, is_autosome
from genotally.functions.text import ascii_upper
from genotally.functions.variants import passes_filter
from genotally.operators.cohorts import distinct_persons
from genotally.operators.genome import Genome
from genotally.operators.ordering import name_pairs
from genotally.operators.records import filter_passing_autosomes
from genotally.runtime.scratch import checkpoint
from genotally.schemas import SHARD, VARIANT

# A HyperLogLog sketch with 2**15 registers has a relative standard error of 0.6 percent.
_HLL_PRECISION = 15


def build_shard_inventory(
    cohorts: DataFrame,
    genotypes: DataFrame,
    samples: DataFrame,
    genome: Genome,
    strict: bool = False,
) -> DataFrame:
    """Build an inventory with one row per cohort and autosome, for review before a run.

    `status` is `missing` if the shard has no sample list, `empty` if it has no records, and `ok`
    otherwise. `n_absent` counts the cohort's persons missing from the shard, and `n_off_contig`
    counts records beyond the end of their contig. With `strict`, missing shards raise an error;
    empty shards never do.
    """
    is_off_contig = col("n_bases").isNull() | (col("pos") > col("n_bases"))
    variant_counts = (
        genotypes.where(is_autosome())
        .join(genome.contigs, genome.contig_of() == col("contig"), "left")
        .groupBy(*SHARD)
        .agg(
            count("*").alias("n_variants"),
            count_if(is_off_contig).alias("n_off_contig"),
        )
    )
    sample_counts = samples.groupBy(*SHARD).agg(count("*").alias("n_samples"))
    person_counts = (
        distinct_persons(samples).groupBy("cohort").agg(count("*").alias("n_persons"))
    )
    status = (
        when(col("n_samples") == 0, "missing")
        .when(col("n_variants") == 0, "empty")
        .otherwise("ok")
    )
    n_absent = (col("n_persons") - col("n_samples")).alias("n_absent")
    inventory = (
        cohorts.select("cohort")
        .distinct()
        .withColumn("chrom", explode(lit(list(AUTOSOMES))))
        .join(sample_counts, list(SHARD), "left")
        .join(variant_counts, list(SHARD), "left")
        .join(person_counts, "cohort", "left")
        .fillna(0)
        .select(
            *SHARD,
            "n_samples",
            "n_variants",
            n_absent,
            "n_off_contig",
            status.alias("status")
        )
    )
    if strict:
        inventory = checkpoint(inventory)
        raise_on_invalid_rows(
            inventory.where(col("status") == "missing").select(*SHARD), "Missing shards"
        )
    return inventory


def estimate_distinct_variants(genotypes: DataFrame) -> DataFrame:
    """Return exact `n_rows` and estimated distinct `n_variants` per shard; `*` marks subtotals."""
    shard_stats = genotypes.groupBy(*SHARD).agg(
        count("*").alias("n"), _variant_sketch().alias("sketch")
    )
    n_variants = hll_sketch_estimate(hll_union_agg("sketch"))
    return with_subtotals(
        checkpoint(shard_stats),
        SHARD,
        n_rows=zeroifnull(F.sum("n")),
        n_variants=n_variants,
    )


def estimate_cohort_overlap(genotypes: DataFrame) -> DataFrame:
    """Estimate `n_union` and `jaccard` over the passing variants of each pair of cohorts."""
    passing = genotypes.where(passes_filter())
    sketches = checkpoint(passing.groupBy("cohort").agg(_variant_sketch()))
    n_union = hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    n_shared = (
        hll_sketch_estimate("sketch_a") + hll_sketch_estimate("sketch_b") - n_union
    )
    jaccard = least(greatest(n_shared / n_union, lit(0.0)), lit(1.0))
    return (
        name_pairs(sketches, "cohort")
        .join(sketches.toDF("cohort_a", "sketch_a"), "cohort_a")
        .join(sketches.toDF("cohort_b", "sketch_b"), "cohort_b")
        .select(
            "cohort_a", "cohort_b", n_union.alias("n_union"), jaccard.alias("jaccard")
        )
    )


def compute_frequency_divergence(genotypes: DataFrame) -> DataFrame:
    """Compute the ALT frequency range and Wright's `fst` for variants found in multiple cohorts.

    Each cohort contributes its first passing record that has a call, weighted by its call count.
    """
    n = col("n_called")
    freq = col("freq")
    pooled_freq = col("pooled_freq")
    called_record_id = when(n > 0, col("record_id"))
    variance = greatest(col("mean_square") - pooled_freq**2, lit(0.0))
    return (
        with_call_counts(filter_passing_autosomes(genotypes))
        .groupBy("cohort", *VARIANT)
        .agg(
            *(
                min_by(name, called_record_id).alias(name)
                for name in ("n_called", "alt_count")
            )
        )
        .where(n > 0)
        .withColumn("freq", col("alt_count") / (2 * n))
        .groupBy(*VARIANT)
        .agg(
            count("*").alias("n_cohorts"),
            F.min(freq).alias("min_freq"),
            F.max(freq).alias("max_freq"),
            (F.sum("alt_count") / (2 * F.sum(n))).alias("pooled_freq"),
            (F.sum(n * freq**2) / F.sum(n)).alias("mean_square"),
        )
        .where(col("n_cohorts") > 1)
        .withColumn("fst", try_divide(variance, pooled_freq * (1 - pooled_freq)))
        .drop("mean_square")
    )


def _variant_sketch() -> Column:
    variant_hash = xxhash64(
        "chrom", "pos", ascii_upper("ref_allele"), ascii_upper("alt_allele")
    )
    return hll_sketch_agg(variant_hash, _HLL_PRECISION)
