"""Resolve conflicts at sites that have both typed and imputed records.

Mixing the two classes at one site would double-count alleles. The class with more records wins,
regardless of alleles, and ties go to typed. Records without INFO are unclassified and never win.
`scope` is the grouping column within which conflicts are resolved: the cohort or a file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from genotally.functions.variants import is_imputed
from genotally.runtime.broadcasts import lookup_table


def class_counts() -> list[Column]:
    """Return the aggregate expressions `n_typed`, `n_imputed` and `n_classless`."""
    return [
        count_if(~is_imputed()).alias("n_typed"),
        count_if(is_imputed()).alias("n_imputed"),
        count_if(col("info").isNull()).alias("n_classless"),
    ]


def imputed_wins(n_typed: Column, n_imputed: Column) -> Column:
    """Return whether imputed records take precedence at a site with these counts."""
    return n_imputed > n_typed


def find_conflicting_sites(variants: DataFrame, scope: str = "cohort") -> DataFrame:
    """Return the sites with both typed and imputed records, with `class_counts` and `winner`."""
    n_typed = col("n_typed")
    n_imputed = col("n_imputed")
    winner = when(imputed_wins(n_typed, n_imputed), "imputed").otherwise("typed")
    return (
        variants.groupBy(scope, "chrom", "pos")
        .agg(*class_counts())
        .where((n_typed > 0) & (n_imputed > 0))
        .withColumn("winner", winner)
    )


def with_winner_flag(variants: DataFrame, scope: str = "cohort") -> DataFrame:
    """Add a boolean `wins` column marking the records in their site's winning class."""
    site_keys = [scope, "chrom", "pos"]
    record_class = when(is_imputed(), "imputed").when(~is_imputed(), "typed")
    is_winner = coalesce(
        col("own_class") == coalesce("winner", "own_class"), lit(False)
    )
    return (
        variants.withColumn("own_class", record_class)
        .join(
            lookup_table(
                find_conflicting_sites(variants, scope).select(*site_keys, "winner")
            ),
            site_keys,
            "left",
        )
        .select(*variants.columns, is_winner.alias("wins"))
    )


def exclusion_list(variants: DataFrame, scope: str = "cohort") -> DataFrame:
    """Return the variant IDs that have no winning record, with their record counts (`n_rows`).

    Exclusion is by ID, so a losing record is kept if any winning record in the scope shares its ID.
    """
    return (
        with_winner_flag(variants, scope)
        .groupBy(scope, "variant_id")
        .agg(count("*").alias("n_rows"), bool_or("wins").alias("is_kept"))
        .where(~col("is_kept"))
        .drop("is_kept")
    )


def exclusion_counts(exclusions: DataFrame, scopes: DataFrame) -> DataFrame:
    """Count excluded IDs (`n_excluded`) for each cohort or file in `scopes`, defaulting to 0."""
    counts = exclusions.groupBy(*scopes.columns).agg(count("*").alias("n_excluded"))
    return scopes.join(counts, scopes.columns, "left").fillna(0, ["n_excluded"])


def exclude_variants(genotypes: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Remove the rows whose variant ID is on their cohort's exclusion list."""
    join_keys = ["cohort", "variant_id"]
    return genotypes.join(
        lookup_table(exclusions.select(*join_keys)), join_keys, "left_anti"
    ).select(*genotypes.columns)
