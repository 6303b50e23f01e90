"""Tests for the core operators against hand-computed results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, zeroifnull

from genotally import schemas
from genotally.functions.packed import pack_genotypes, reordered_calls, unpack_genotypes
from genotally.functions.samples import sample_name, split_sample_name
from genotally.operators.conflicts import exclusion_list
from genotally.operators.matching import (
    find_ambiguous_matches,
    match_counts,
    join_weights_to_variants,
    used_variants,
    weight_statuses,
)
from genotally.operators.merging import align_calls
from genotally.operators.ordering import (
    running_max,
    reverse_running_min,
    running_sum,
    with_running_aggregates,
)
from genotally.operators.scoring import SCORE_COLUMNS, polygenic_scores
from tests.comparison import collect_sorted_rows

CONTIG_SEQUENCE = "ACGTGAAAACTCACACAGTT"
VARIANT_COLUMNS = ("pos", "ref_allele", "alt_allele")


def make_genotypes(table, variants):
    rows = [
        (n, "A", "1", pos, ".", ref, alt, None, None, [0, 1, None], [0.25, None, 2.0])
        for n, (pos, ref, alt) in enumerate(variants)
    ]
    return table(schemas.GENOTYPES, rows)


@pytest.fixture(scope="module")
def scoring_case(table):
    genotypes = [
        (1, "A", "1", 2, "chr1:2:C:T", "C", "T", None, None, [0, 1, 2, None]),
        (2, "A", "1", 5, "chr1:5:GA:G", "GA", "G", None, None, [0, 0, 1, 2]),
        (3, "A", "1", 18, "chr1:18:G:A", "G", "A", None, None, [1, 1, 0, None]),
    ]
    weights = [
        (1, "w", "chr1:2:C:T", "T", 0.5),
        (2, "w", "chr1:5:GA:G", "GA", -0.25),
        (3, "w", "chr1:18:G:A", "C", 1.0),
        (4, "w", "chr2:9:A:G", "G", 2.0),
    ]
    return (
        table(schemas.GENOTYPES, genotypes),
        table(
            schemas.SHARD_SAMPLES, [("A", "1", n, "f", f"p{n + 1}") for n in range(4)]
        ),
        table(schemas.WEIGHT_LISTS, weights),
    )


def test_conflict_resolution_keeps_majority_class_and_prefers_typed_on_ties(table):
    sites = [
        (["IMPUTED", "TYPED"], [0]),
        (["IMPUTED", "IMPUTED", "TYPED"], [2]),
        (["IMPUTED", "IMPUTED", "TYPED", "TYPED"], [0, 1]),
        (["TYPED;IMPUTED", "TYPED"], [0]),
        (["IMPUTED", "."], [0]),
        (["IMPUTED", "IMPUTED"], []),
        (["IMPUTED", None], [1]),
    ]
    rows = [
        {
            "cohort": "A",
            "chrom": "1",
            "pos": pos,
            "variant_id": f"{pos}-{n}",
            "info": info,
        }
        for pos, (info_values, _) in enumerate(sites)
        for n, info in enumerate(info_values)
    ]
    expected = [
        (f"{pos}-{n}",) for pos, (_, excluded) in enumerate(sites) for n in excluded
    ]
    assert (
        collect_sorted_rows(
            exclusion_list(table(schemas.GENOTYPES, rows)), "variant_id"
        )
        == expected
    )


def test_aligns_calls_and_dosages_by_sample_id(table):
    samples = [
        ("A", "1", 0, "f", "z"),
        ("A", "1", 1, "f", "a"),
        ("A", "2", 0, "f", "m"),
    ]
    rows = [
        {"record_id": 1, "cohort": "A", "chrom": "1", "gt": [2, 0], "ds": [1.5, None]},
        {"record_id": 2, "cohort": "A", "chrom": "2", "gt": [1]},
    ]
    aligned = align_calls(
        table(schemas.GENOTYPES, rows), table(schemas.SHARD_SAMPLES, samples)
    )
    assert collect_sorted_rows(unpack_genotypes(aligned), "record_id", "gt", "ds") == [
        (1, [0, None, 2], [None, None, 1.5]),
        (2, [None, 1, None], None),
    ]


def test_pack_unpack_round_trip(spark, odd_study):
    genotypes = spark.read.parquet(f"{odd_study}/genotypes.parquet")
    assert collect_sorted_rows(
        unpack_genotypes(pack_genotypes(genotypes).repartition(2))
    ) == collect_sorted_rows(genotypes)


def test_scoring_mean_imputes_missing_calls(scoring_case):
    assert collect_sorted_rows(
        polygenic_scores(*scoring_case), "iid", *SCORE_COLUMNS
    ) == [
        ("p1", 4, 4, 2, -0.125, -0.5),
        ("p2", 4, 4, 3, 0.0, 0.0),
        ("p3", 4, 4, 3, 0.1875, 0.75),
        ("p4", 2, 4, 0, 0.125, 0.5),
    ]


def test_weight_statuses(scoring_case):
    genotypes, samples, weights = scoring_case
    statuses = weight_statuses(weights, genotypes, samples)
    assert collect_sorted_rows(statuses, "line_id", "status", "effect_freq") == [
        (1, "alt", 0.5),
        (2, "ref", 0.625),
        (3, "allele_mismatch", None),
        (4, "absent", None),
    ]


def test_variant_with_multiple_effect_alleles_is_counted_once(table, scoring_case):
    genotypes, samples, _ = scoring_case
    snp, indel = "chr1:2:C:T", "chr1:5:GA:G"
    weight_rows = [
        ("w", snp, "C"),
        ("w", snp, "T"),
        ("w", indel, "G"),
        ("v", snp, "T"),
        ("v", snp, "A"),
    ]
    weights = table(
        schemas.WEIGHT_LISTS, [(n, *row, 1.0) for n, row in enumerate(weight_rows)]
    )
    matches = join_weights_to_variants(weights, genotypes)
    used = collect_sorted_rows(used_variants(matches), "list_name", "variant_id")
    assert used == [("v", snp), ("w", snp), ("w", indel)]
    counts = match_counts(weights, matches, samples).where(col("cohort") == "A")
    assert collect_sorted_rows(counts, "list_name", "n_variants_used") == [
        ("v", 1),
        ("w", 2),
    ]


def test_reports_duplicates_and_scores_only_first_occurrence(table, scoring_case):
    genotypes, samples, weights = scoring_case
    duplicate_row = (9, "A", "1", 5, "chr1:5:GA:G", "GA", "G", None, None, [2, 2, 2, 2])
    genotypes = genotypes.union(table(schemas.GENOTYPES, [duplicate_row]))
    weights = weights.union(
        table(schemas.WEIGHT_LISTS, [(9, "w", "chr1:2:C:T", "T", 7.0)])
    )
    ambiguous_matches = find_ambiguous_matches(
        weights, join_weights_to_variants(weights, genotypes), samples
    )
    assert collect_sorted_rows(
        ambiguous_matches, "variant_id", "problem", "n_copies"
    ) == [
        ("chr1:2:C:T", "repeated_weight", 2),
        ("chr1:5:GA:G", "repeated_id", 2),
    ]
    expected = collect_sorted_rows(polygenic_scores(*scoring_case))
    assert (
        collect_sorted_rows(
            polygenic_scores(pack_genotypes(genotypes), samples, weights)
        )
        == expected
    )


def test_scores_many_weight_lists_on_wide_shard(spark, table):
    """Use enough samples and lists that a task processes several blocks and flushes partial sums."""
    n_samples, n_lists = 60_000, 75
    calls = np.random.default_rng(6).integers(0, 3, (80, n_samples))
    genotype_rows = [
        (n, "A", "1", n, f"v{n}", "A", "C", None, None, "".join(map(str, row)))
        for n, row in enumerate(calls)
    ]
    weight_rows = [
        (n, str(k), f"v{n}", "C", k) for n in range(len(calls)) for k in range(n_lists)
    ]
    samples = spark.range(n_samples).selectExpr(
        "'A' AS cohort", "int(id) AS sample_idx", "'f' AS fid", "string(id) AS iid"
    )
    genotypes = table(schemas.PACKED_GENOTYPES, genotype_rows).coalesce(1)
    scores = polygenic_scores(
        genotypes, samples, table(schemas.WEIGHT_LISTS, weight_rows)
    )
    last_sample_scores = collect_sorted_rows(
        scores.where(col("sample_idx") == n_samples - 1), "score_sum", "denom"
    )
    assert last_sample_scores == [(k * calls[:, -1].sum(), 160) for k in range(n_lists)]


def test_empty_reorder_indices_leave_calls_unchanged(table):
    rows = [
        (0, "012", b""),
        (1, "012", bytes.fromhex("00000002 ffffffff")),
        (2, "2.", b""),
    ]
    df = table("n int, gt string, places binary", rows).coalesce(1)
    df = df.select("n", reordered_calls("gt", "places").alias("gt"))
    assert collect_sorted_rows(df) == [(0, "012"), (1, "2."), (2, "2.")]


def test_splitting_sample_name_requires_exactly_one_delimiter(table):
    samples = table("fid string, iid string", [("F_1", "I_1"), ("a^b", "c")])
    parsed_ids = samples.select(
        split_sample_name(sample_name()).alias("person")
    ).select("person.*")
    assert collect_sorted_rows(parsed_ids) == [("0", "a^b^c"), ("F_1", "I_1")]


def test_running_aggregates_cross_partition_boundaries(table, like_a_cluster):
    rng = random.Random(3)
    groups = {
        key: rng.choices([None] * 9 + [1, 5, 9], k=n)
        for key, n in [("hot", 200), ("a", 3)]
    }
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    result = with_running_aggregates(
        table("key string, n int, value long", rng.sample(rows, len(rows))),
        ["key"],
        ["n"],
        total=running_sum(zeroifnull("value")),
        highest=running_max("value"),
        lowest=reverse_running_min("value"),
    )
    for key, n, _, total, highest, lowest in result.collect():
        assert total == sum(filter(None, groups[key][: n + 1]))
        assert highest == max(filter(None, groups[key][: n + 1]), default=None)
        assert lowest == min(filter(None, groups[key][n:]), default=None)
