"""Reports on which pipeline stages drop variants. Neither report reads genotype calls."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    zeroifnull,
)

from genotally.functions.chromosomes import is_autosome
from genotally.functions.variants import passes_filter
from genotally.operators.cohorts import cross_join_cohorts
from genotally.operators.conflicts import exclude_variants, exclusion_list
from genotally.operators.genome import Genome
from genotally.operators.normalization import (
    is_rewritten,
    normalize_variants,
    with_normal_form,
)
from genotally.operators.records import filter_passing_autosomes
from genotally.operators.regions import extract_regions
from genotally.operators.slicing import first_per_id
from genotally.operators.weights import loci_to_regions, lines_with_locus
from genotally.runtime.scratch import checkpoint
from genotally.schemas import RECORD, VARIANT

VARIANT_OUTCOMES = (
    "failed_filter",
    "outside_regions",
    "repeated_id",
    "excluded",
    "available",
)
"""Possible outcomes for a row, ordered from dropped at the first stage to retained."""


class _FilterStages:
    """Variant metadata for the rows remaining after each filter stage before normalization."""

    def __init__(self, genotypes: DataFrame, regions: DataFrame):
        variants = filter_passing_autosomes(genotypes).select(
            *RECORD, *VARIANT, "variant_id", "info"
        )
        self.in_regions = checkpoint(extract_regions(variants, regions))
        self.sliced = first_per_id(self.in_regions)
        self.excluded_ids = checkpoint(exclusion_list(self.sliced))
        self.cleaned = exclude_variants(self.sliced, self.excluded_ids)


def compute_attrition_counts(
    genotypes: DataFrame, samples: DataFrame, regions: DataFrame, genome: Genome
) -> DataFrame:
    """Count the rows remaining after each stage, excluded IDs and rewritten rows per cohort."""
    stages = _FilterStages(genotypes, regions)
    always_true = lit(True)

    def count_by_cohort(df: DataFrame, **conditions: Column) -> DataFrame:
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return df.groupBy("cohort").agg(*counts)

    stage_counts = [
        samples.select("cohort").distinct(),
        count_by_cohort(
            genotypes,
            n_input=always_true,
            n_autosomal=is_autosome(),
            n_pass=is_autosome() & passes_filter(),
        ),
        count_by_cohort(stages.in_regions, n_in_regions=always_true),
        count_by_cohort(stages.sliced, n_sliced=always_true),
        count_by_cohort(
            with_normal_form(stages.cleaned, genome),
            n_cleaned=always_true,
            n_normalized=col("ref_status") == "ok",
            n_rewritten=is_rewritten(),
        ),
        count_by_cohort(stages.excluded_ids, n_excluded_ids=always_true),
    ]
    counts = reduce(
        lambda left, right: left.join(right, "cohort", "left"), stage_counts
    ).fillna(0)
    return counts.select(*counts.drop("n_rewritten").columns, "n_rewritten")


def trace_variant_outcomes(
    genotypes: DataFrame, samples: DataFrame, weights: DataFrame, genome: Genome
) -> DataFrame:
    """Report each listed variant's outcome per cohort in a run restricted to the weights' loci.

    A variant's candidates are the rows that normalize to its ID. `outcome` is the last entry of
    `VARIANT_OUTCOMES` that any candidate reaches, or `no_variant` if there are no candidates.
    `record_id` identifies the first row with that outcome.
    """
    listed_variants = checkpoint(
        lines_with_locus(weights.select("variant_id").distinct())
    )
    stages = _FilterStages(genotypes, loci_to_regions(listed_variants))
    stage_outputs = (stages.in_regions, stages.sliced, stages.cleaned)
    stages_passed = (
        reduce(DataFrame.union, (df.select(*RECORD) for df in stage_outputs))
        .groupBy(*RECORD)
        .agg(count("*").cast("int").alias("n_steps"))
    )

    variants = genotypes.where(is_autosome()).select(
        *RECORD, *VARIANT, "variant_id", "filter_status"
    )
    outcome_idx = passes_filter().cast("int") + zeroifnull("n_steps")
    best_candidate = F.min(struct((-outcome_idx).alias("shortfall"), "record_id"))
    candidates = (
        normalize_variants(variants, genome)
        .accepted.join(listed_variants, "variant_id", "left_semi")
        .join(stages_passed, list(RECORD), "left")
        .groupBy("cohort", "variant_id")
        .agg(count("*").alias("n_candidates"), best_candidate.alias("best"))
    )
    outcome = coalesce(
        get(lit(list(VARIANT_OUTCOMES)), -col("best.shortfall")), lit("no_variant")
    )
    return (
        cross_join_cohorts(listed_variants.select("variant_id"), samples)
        .join(candidates, ["cohort", "variant_id"], "left")
        .fillna(0, ["n_candidates"])
        .select(
            "cohort",
            "variant_id",
            "n_candidates",
            outcome.alias("outcome"),
            "best.record_id",
        )
    )
