"""Tests for reports against hand-computed values, and for the side output files of jobs."""

import math

import pytest

from genotally import cli, schemas
from genotally.analysis import evaluation
from genotally.functions.file_names import escape_name
from genotally.queries import population, scores
from tests import brute_force
from tests.comparison import collect_sorted_rows


def make_subjects(table, phenotypes):
    subjects = [
        (n, "A", "f", f"{n}", None, None, 1, code) for n, code in enumerate(phenotypes)
    ]
    return table(schemas.SUBJECTS, subjects)


def read_score_file(path):
    fields = (line.split("\t") for line in path.read_text().splitlines())
    return sorted(
        (variant_id, allele, float(beta)) for variant_id, allele, beta in fields
    )


def test_quintile_odds_ratios(table):
    # Fifteen persons, three per quintile, except that the sixth and seventh tie and share one.
    score_sums = [0, 1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 11, 12, 13, 14]
    phenotypes = [2, 1, 1, 2, 2, 2, 1, 1, -9, 2, 1, None, 2, 2, 2]
    rows = [
        ("A", "w", "f", f"{n}", 2, 2, 1, total / 2, total)
        for n, total in enumerate(score_sums)
    ]
    odds_ratios = evaluation.compute_quintile_odds_ratios(
        table(schemas.SCORES, rows), make_subjects(table, phenotypes)
    )
    assert collect_sorted_rows(odds_ratios) == [
        ("w", 1, 3, 1, 2, 1.0),
        ("w", 2, 4, 3, 1, 6.0),
        ("w", 3, 2, 0, 1, 0.0),
        ("w", 4, 3, 1, 1, 2.0),
        ("w", 5, 3, 3, 0, None),
    ]


def test_effect_replication_statistics(table):
    samples = table(
        schemas.SHARD_SAMPLES, [("A", "1", n, "f", f"{n}") for n in range(5)]
    )
    row = (1, "A", "1", 5, "v", "A", "C", None, None, [2, 1, None, 0, 0])
    weights = table(
        schemas.WEIGHT_LISTS, [(1, "w", "v", "C", 0.1), (2, "w", "v", "A", 0.1)]
    )
    actual = evaluation.replicate_effects(
        table(schemas.GENOTYPES, [row]),
        samples,
        weights,
        make_subjects(table, [2, 2, 2, 1, 1]),
    )
    # With the 0.5 continuity correction, cases have 3.5 C and 1.5 A, and controls 0.5 C and 4.5 A.
    log_odds = math.log(21)
    std_error = math.sqrt(1 / 3.5 + 1 / 1.5 + 1 / 0.5 + 1 / 4.5)
    assert collect_sorted_rows(
        actual, "line_id", "n_cohorts", "log_odds", "std_error", "z_score"
    ) == [
        pytest.approx((1, 1, log_odds, std_error, log_odds / std_error)),
        pytest.approx((2, 1, -log_odds, std_error, -log_odds / std_error)),
    ]


def test_learned_score_file_is_written_alongside_result(spark, odd_study, tmp_path):
    cli.main(
        [
            "job",
            "learn_effect_weights",
            "--tables",
            odd_study,
            "--output",
            str(tmp_path),
        ]
    )
    result = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result.parquet"))
    assert read_score_file(tmp_path / "weights/learned.score") == result != []


def test_shrunk_weights_are_written_per_cohort(spark, test_data, tmp_path):
    shrunk_weights = population.shrink_weights_for_linkage(
        spark, str(test_data / "sf0.001"), tmp_path
    )
    files = sorted(tmp_path.glob("weights/*.score"))
    written_rows = [
        (path.stem, *row) for path in files for row in read_score_file(path)
    ]
    nonzero_rows = collect_sorted_rows(
        shrunk_weights.where("beta != 0"),
        "cohort",
        "variant_id",
        "effect_allele",
        "beta",
    )
    assert (
        written_rows == nonzero_rows and 0 < len(nonzero_rows) < shrunk_weights.count()
    )


def test_shared_ids_are_written_per_list(spark, odd_study, tmp_path):
    scores.shared_variant_scores(spark, odd_study, tmp_path)
    written_ids = {
        (path.name.removesuffix(".shared.txt"), variant_id)
        for path in tmp_path.glob("shared/*.txt")
        for variant_id in path.read_text().split()
    }
    shared_weights = brute_force.Study(odd_study).select("shared_weights")
    assert (
        written_ids
        == {(escape_name(w["list_name"]), w["variant_id"]) for w in shared_weights}
        != set()
    )
