"""Match weights to genotype rows.

In each cohort, a weight matches the first autosomal row with exactly the same variant ID. It is
*used* if its effect allele is that row's ALT or REF; strands are never flipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from genotally.functions.calls import effect_allele_count, mean_call, with_call_counts
from genotally.functions.chromosomes import is_autosome
from genotally.functions.variants import has_id
from genotally.operators.cohorts import cross_join_cohorts, keys_in_all_cohorts
from genotally.operators.records import join_to_genotypes
from genotally.operators.weights import is_valid_weight, usable_weights
from genotally.runtime.broadcasts import Weighed
from genotally.schemas import VARIANT, WEIGHT

REPORT_COLUMNS = (
    "n_alt",
    "n_ref",
    "n_allele_mismatch",
    "n_absent",
    "n_repeated",
    "n_invalid",
    "n_variants_used",
    "beta_share",
)

WEIGHT_STATUS_COLUMNS = (
    "cohort",
    *WEIGHT,
    "beta",
    "chrom",
    "pos",
    "status",
    "n_rows",
    "n_alleles",
)
"""The `join_weights_to_variants` output columns required by `used_variants`, `match_counts` and
`find_ambiguous_matches`."""


def filter_scorable(genotypes: DataFrame) -> DataFrame:
    """Keep the rows eligible for matching: autosomal variants that have an ID."""
    return genotypes.where(is_autosome() & has_id())


def extract_variants(genotypes: DataFrame, target_variants: DataFrame) -> DataFrame:
    """Return the scorable rows whose `variant_id` is in `target_variants`, ignoring alleles."""
    ids = Weighed.of(target_variants.select("variant_id").distinct())
    extracted = join_to_genotypes(
        filter_scorable(genotypes), ids, ["variant_id"], sieve=["variant_id"]
    )
    return extracted.select(genotypes.columns)


def extract_variant_metadata(
    genotypes: DataFrame, target_variants: DataFrame
) -> DataFrame:
    """Return the same rows as `extract_variants`, without calls and dosages.

    These rows are narrow, so the join strategy is left to Spark.
    """
    ids = target_variants.select("variant_id").distinct()
    return (
        filter_scorable(genotypes).drop("gt", "ds").join(ids, "variant_id", "left_semi")
    )


def first_record_per_variant(
    genotypes: DataFrame, target_variants: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Return the first row per cohort and target variant ID, without calls.

    `n_rows` counts the rows with that ID. `extra_cols` are additional columns to take from the
    first row.
    """
    row = struct(
        "record_id", *VARIANT, *(col.alias(name) for name, col in extra_cols.items())
    )
    # Group by ID first so the aggregation and the next join can reuse a sort-merge join's ordering.
    return (
        extract_variant_metadata(genotypes, target_variants)
        .select("cohort", "variant_id", row.alias("row"))
        .groupBy("variant_id", "cohort")
        .agg(F.min("row").alias("row"), count("*").alias("n_rows"))
        .select("cohort", "variant_id", "n_rows", "row.*")
    )


def join_weights_to_variants(
    weights: DataFrame, genotypes: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Join usable weights to `first_record_per_variant` and add the effect allele's `status`.

    `n_alleles` is the number of the variant's alleles with a usable weight in the same list.
    """
    variants = first_record_per_variant(genotypes, weights, **extra_cols)
    n_alleles = count("*").over(Window.partitionBy("variant_id", "list_name"))
    usable = usable_weights(weights).withColumn("n_alleles", n_alleles)
    return variants.join(usable, "variant_id").withColumn("status", allele_status())


def allele_status() -> Column:
    """Classify the effect allele against the row's alleles as `alt`, `ref` or `allele_mismatch`."""
    effect_allele = F.col("effect_allele")
    return (
        when(effect_allele == F.col("alt_allele"), "alt")
        .when(effect_allele == F.col("ref_allele"), "ref")
        .otherwise("allele_mismatch")
    )


def is_used() -> Column:
    """Return whether a matched weight contributes to scores."""
    return F.col("status").isin("alt", "ref")


def used_weights(weights: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Return the rows of `join_weights_to_variants` that contribute to scores."""
    return join_weights_to_variants(weights, genotypes).where(is_used())


def used_variants(matches: DataFrame) -> DataFrame:
    """Return the distinct variants used in scoring, per cohort and weight list."""
    used = matches.where(is_used())
    columns = ["cohort", "list_name", "variant_id", "chrom", "pos"]
    multi_weight_variants = used.where(~_is_only_weight()).select(columns).distinct()
    return used.where(_is_only_weight()).select(columns).union(multi_weight_variants)


def shared_weights(
    weights: DataFrame, genotypes: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the weight lines used by every cohort in `samples`."""
    line_keys = ["list_name", "line_id"]
    shared_keys = keys_in_all_cohorts(
        used_weights(weights, genotypes), line_keys, samples
    )
    return weights.join(shared_keys, line_keys, "left_semi")


def weight_statuses(
    weights: DataFrame, genotypes: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each weight line per cohort, with its `status`, matched `record_id` and `effect_freq`.

    `status` is one of the `allele_status` values, or `invalid`, `repeated` or `absent`.
    """
    call_counts = with_call_counts(extract_variants(genotypes, weights))
    mean_count = effect_allele_count(F.col("mean_call"), F.col("status") == "alt")
    line_keys = ["cohort", "list_name", "line_id"]
    matches = join_weights_to_variants(
        weights, call_counts, mean_call=mean_call()
    ).select(
        *line_keys,
        "status",
        "record_id",
        when(is_used(), mean_count / 2).alias("effect_freq"),
    )
    return (
        cross_join_cohorts(_with_skip_reason(weights), samples)
        .join(matches, line_keys, "left")
        .withColumn("status", coalesce("fault", "status", lit("absent")))
        .drop("fault")
    )


def match_counts(
    weights: DataFrame, matches: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute `REPORT_COLUMNS` per cohort and list from the output of `join_weights_to_variants`.

    Lines are counted by status, as defined in `weight_statuses`. `beta_share` is the fraction of
    the list's total absolute effect size that comes from used weights.
    """
    abs_beta = F.abs("beta")
    list_stats = (
        _line_counts(weights)
        .groupBy("list_name")
        .agg(
            count(abs_beta).alias("n_usable"),
            F.sum(abs_beta).alias("total_effect"),
            F.sum("n_invalid").alias("n_invalid"),
            (F.sum("n_copies") - count(abs_beta)).alias("n_repeated"),
        )
    )
    n_variants = count_if(is_used() & _is_only_weight()) + count_distinct(
        when(is_used() & ~_is_only_weight(), F.col("variant_id"))
    )
    match_stats = matches.groupBy("cohort", "list_name").agg(
        *(
            count_if(F.col("status") == status).alias(f"n_{status}")
            for status in ("alt", "ref", "allele_mismatch")
        ),
        count("*").alias("n_met"),
        n_variants.alias("n_variants_used"),
        F.sum(when(is_used(), abs_beta)).alias("used_effect"),
    )
    derived_cols = {
        "n_absent": F.col("n_usable") - F.col("n_met"),
        "beta_share": try_divide("used_effect", "total_effect"),
    }
    return (
        cross_join_cohorts(list_stats, samples)
        .join(match_stats, ["cohort", "list_name"], "left")
        .fillna(0)
        .withColumns(derived_cols)
        .select("cohort", "list_name", *REPORT_COLUMNS)
    )


def find_ambiguous_matches(
    weights: DataFrame, matches: DataFrame, samples: DataFrame
) -> DataFrame:
    """Report duplicates resolved by row order, per cohort and list, with `problem` and `n_copies`.

    `repeated_weight` means a weight appears on multiple valid lines; `repeated_id` means its
    variant ID appears on multiple genotype rows.
    """
    repeated_weights = _line_counts(weights).select(
        *WEIGHT, lit("repeated_weight").alias("problem"), "n_copies"
    )
    repeated_ids = matches.select(
        "cohort",
        *WEIGHT,
        lit("repeated_id").alias("problem"),
        F.col("n_rows").alias("n_copies"),
    )
    candidates = repeated_ids.unionByName(cross_join_cohorts(repeated_weights, samples))
    return candidates.where(F.col("n_copies") > 1)


def _is_only_weight() -> Column:
    """Return whether the variant has only one weight in its list, and so needs no deduplication."""
    return F.col("n_alleles") == 1


def _line_counts(weights: DataFrame) -> DataFrame:
    """Count valid (`n_copies`) and invalid (`n_invalid`) lines per weight.

    `beta` is taken from the first valid line.
    """
    is_valid = is_valid_weight()
    return weights.groupBy(*WEIGHT).agg(
        count_if(is_valid).alias("n_copies"),
        min_by("beta", when(is_valid, F.col("line_id"))).alias("beta"),
        count_if(~is_valid).alias("n_invalid"),
    )


def _with_skip_reason(weights: DataFrame) -> DataFrame:
    """Add the skip reason as `fault`: `invalid`, `repeated`, or null for a usable line."""
    line_keys = ["list_name", "line_id"]
    usable = usable_weights(weights).select(*line_keys, lit(True).alias("is_usable"))
    reason = when(~is_valid_weight(), "invalid").when(
        F.col("is_usable").isNull(), "repeated"
    )
    return weights.join(usable, line_keys, "left").select(
        *weights.columns, reason.alias("fault")
    )
