"""Tests that approximate queries are within tolerance of the exact results."""

from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from genotally.analysis import releases
from genotally.queries import quality, sql
from tests.comparison import duckdb_tables

VARIANT_KEY_SQL = "(chrom, pos, upper(ref_allele), upper(alt_allele))"


def test_distinct_variants(spark, study):
    exact_counts = duckdb_tables(study).sql(
        "SELECT coalesce(cohort, '*'), coalesce(chrom, '*'), count(*), count(DISTINCT variant) "
        f"FROM (SELECT *, {VARIANT_KEY_SQL} AS variant FROM genotypes) GROUP BY CUBE (cohort, chrom)"
    )
    estimates = sorted(quality.approx_distinct_variants(spark, study).collect())
    for estimate, expected in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate.n_variants == pytest.approx(expected[3], rel=0.05, abs=2)


def test_cohort_overlap(spark, study):
    passing_variants = duckdb_tables(study).sql(
        f"SELECT cohort, list({VARIANT_KEY_SQL}) FROM genotypes "
        "WHERE coalesce(filter_status, '.') IN ('PASS', '.') GROUP BY cohort ORDER BY cohort"
    )
    pairs = combinations(passing_variants.fetchall(), 2)
    estimates = sorted(quality.approx_cohort_overlap(spark, study).collect())
    for estimate, ((cohort_a, variants_a), (cohort_b, variants_b)) in zip(
        estimates, pairs, strict=True
    ):
        n_union = len({*variants_a, *variants_b})
        assert estimate[:2] == (cohort_a, cohort_b)
        assert estimate.n_union == pytest.approx(n_union, rel=0.03, abs=2)
        assert estimate.jaccard == pytest.approx(
            len({*variants_a} & {*variants_b}) / n_union, abs=0.05
        )


def test_cohort_overlap_with_saturated_sketches(spark):
    genotypes = spark.range(600_000).select(
        when(col("id") < 300_000, "A").otherwise("B").alias("cohort"),
        (col("id") % 400_000).alias("pos"),
        lit("PASS").alias("filter_status"),
        *(lit(".").alias(name) for name in ("chrom", "ref_allele", "alt_allele")),
    )
    (overlap,) = releases.estimate_cohort_overlap(genotypes).collect()
    assert overlap.n_union == pytest.approx(400_000, rel=0.03)
    assert overlap.jaccard == pytest.approx(0.5, abs=0.05)


def test_imputation_quantiles(spark, study):
    non_null_r2 = (
        duckdb_tables(study)
        .sql(sql.load_statement("info_numbers"))
        .filter("r2 IS NOT NULL")
    )
    r2_by_cohort = dict(
        non_null_r2.aggregate("cohort, list(r2 ORDER BY r2)").fetchall()
    )
    estimates = sorted(quality.approx_imputation_quantiles(spark, study).collect())
    assert [row[:2] for row in estimates] == [
        (cohort, percentile)
        for cohort in sorted(r2_by_cohort)
        for percentile in (1, 5, 25, 50, 75, 95)
    ]
    for cohort, percentile, n_values, r2 in estimates:
        assert n_values == len(r2_by_cohort[cohort])
        ranks = [
            rank
            for rank, value in enumerate(r2_by_cohort[cohort], start=1)
            if value == r2
        ]
        assert (
            min(abs(rank - n_values * percentile / 100) for rank in ranks)
            <= n_values / 200 + 1
        )
