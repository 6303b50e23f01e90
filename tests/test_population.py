"""Tests for linkage, kinship, ancestry and trained models against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from genotally import schemas
from genotally.analysis import ancestry, graphs, kinship, linkage
from genotally.analysis.shrinkage import shrink_effects
from genotally.queries import evaluation, population
from genotally.sources.tables import read_tables
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def known(study):
    return brute_force.Study(study)


@pytest.fixture(scope="module")
def linked_calls():
    """Return calls for 60 variants 700 bp apart, with correlated neighbors and one constant row."""
    rng = np.random.default_rng(3)
    calls = rng.integers(0, 3, (60, 40))
    for row in range(1, len(calls)):
        calls[row] = np.where(rng.random(40) < 0.85, calls[row - 1], calls[row])
    calls[7] = 1
    return np.ma.masked_where(rng.random(calls.shape) < 0.05, calls)


@pytest.fixture(scope="module")
def linked_genotypes(table, linked_calls):
    rows = [
        (n, "A", "1", 700 * n + 1, f"v{n}", "A", "C", None, None, calls)
        for n, calls in enumerate(linked_calls.tolist())
    ]
    return table(schemas.GENOTYPES, rows)


def test_kinship_pairs_and_groups_match_brute_force(spark, known):
    pairs = brute_force.kinship_pairs(known)
    labelled_pairs = [
        (*pair, "duplicate" if pair[-1] >= 0.354 else "first_degree") for pair in pairs
    ]
    assert (
        collect_sorted_rows(population.kinship_pairs(spark, known.folder))
        == sorted(labelled_pairs)
        != []
    )

    groups = brute_force.connected_components(
        known.persons, [(p[:3], (p[0], *p[3:5])) for p in pairs]
    )
    missing_counts = dict(
        zip(known.persons, sum(map(np.isnan, known.calls(("chrom", "pos")).values())))
    )
    expected = []
    for person, group in groups.items():
        representative = min(group, key=lambda member: (missing_counts[member], member))
        expected.append(
            (*person, *representative[1:], len(group), person == representative)
        )
    assert collect_sorted_rows(
        population.related_person_groups(spark, known.folder)
    ) == sorted(expected)


@pytest.mark.parametrize("width", [2, 5])
def test_kinship_is_independent_of_tile_size(spark, odd_study, like_a_cluster, width):
    tables = read_tables(spark, odd_study, "genotypes", "shard_samples")
    pairs = kinship.find_related_pairs(*tables, persons_per_tile=width).drop("relation")
    assert collect_sorted_rows(pairs) == sorted(
        brute_force.kinship_pairs(brute_force.Study(odd_study))
    )


def test_finds_linked_pairs_across_tile_and_bin_boundaries(
    linked_genotypes, linked_calls
):
    expected = [
        (a, b)
        for a in range(60)
        for b in range(a + 1, min(60, a + 3))
        if np.ma.corrcoef(linked_calls[a], linked_calls[b]).filled(0)[0, 1] ** 2 >= 0.5
    ]
    pairs = linkage.find_linked_pairs(
        linked_genotypes, linked_genotypes, window=1400, rows_per_tile=4
    )
    assert collect_sorted_rows(pairs, "record_a", "record_b") == expected != []


def test_r_squared_threshold_is_inclusive(table):
    calls = [[0, 0, 1, 1], [0, 1, 1, 2]]
    rows = [
        {"record_id": n, "cohort": "A", "chrom": "1", "pos": 5, "gt": calls[n]}
        for n in (0, 1)
    ]
    genotypes = table(schemas.GENOTYPES, rows)
    assert collect_sorted_rows(
        linkage.find_linked_pairs(genotypes, genotypes), "r_squared"
    ) == [(0.5,)]


def test_clumping_matches_brute_force(spark, known):
    p_values = {}
    for weight in read_tables(spark, known.folder, "wide_weights")[0].collect():
        if weight.p_value is not None and np.isfinite(weight.p_value):
            p_values[weight.snp] = min(weight.p_value, p_values.get(weight.snp, np.inf))
    rows = [row for row in known.select("study_rows") if row["variant_id"] in p_values]
    ranked_ids = [
        n
        for _, n in sorted(
            (p_values[row["variant_id"]], row["record_id"]) for row in rows
        )
    ]
    pairs = [
        (pair["record_a"], pair["record_b"])
        for pair in known.select("linked_weight_pairs")
    ]
    representatives = brute_force.greedy_representatives(
        ranked_ids, [pair for pair in pairs if set(pair) <= set(ranked_ids)]
    )

    clumps = population.clump_weights(spark, known.folder)
    expected = sorted(
        (record_id, index_id, record_id == index_id)
        for record_id, index_id in representatives.items()
    )
    assert (
        collect_sorted_rows(clumps, "record_id", "index_record_id", "is_index")
        == expected
    )


def test_connected_components_of_shuffled_chains_and_star_graph(table, like_a_cluster):
    nodes = random.Random(1).sample(range(10**6), 400)
    edges = [(a, b) for n, (a, b) in enumerate(zip(nodes, nodes[1:250])) if n != 100]
    edges += [(nodes[-1], leaf) for leaf in nodes[250:-1]]
    roots = graphs.connected_components(
        table("a long, b long", edges).withColumn("cohort", lit("A"))
    )
    groups = brute_force.connected_components(nodes, edges)
    assert collect_sorted_rows(roots, "node", "root") == sorted(
        (n, min(group)) for n, group in groups.items()
    )


def test_greedy_cover_propagates_along_chain_across_partitions(table, like_a_cluster):
    chain = [("A", node - 1, node, node, node) for node in range(1, 300)]
    edges = table(
        "cohort string, earlier long, node long, turn long, place long", chain
    )
    assert collect_sorted_rows(graphs.find_greedily_covered_nodes(edges), "node") == [
        (n,) for n in range(1, 300, 2)
    ]


@pytest.mark.parametrize("links_per_block", [10**6, 240])
def test_shrunk_effects_match_lasso_solution(
    table, linked_genotypes, linked_calls, links_per_block
):
    betas = np.random.default_rng(4).normal(0, 0.1, 60)
    signs = np.resize([1, 1, -1], 60)
    weight_rows = [
        (n, "w", f"v{n}", "C" if signs[n] > 0 else "A", betas[n]) for n in range(60)
    ]
    weights = table(schemas.WEIGHT_LISTS, [*weight_rows, (99, "w", "absent", "C", 1.0)])
    shrunk_weights = shrink_effects(
        linked_genotypes,
        weights,
        penalty=0.03,
        window=3000,
        links_per_block=links_per_block,
    )

    centered = (linked_calls - linked_calls.mean(axis=1)[:, None]).filled(0)
    normalized = centered / np.maximum(
        np.linalg.norm(centered, axis=1, keepdims=True), 1e-30
    )
    taper = np.maximum(1 - 700 * abs(np.subtract.outer(range(60), range(60))) / 3001, 0)
    scale = signs * linked_calls.std(axis=1).filled(0)
    effects = brute_force.lasso(
        (taper * (normalized @ normalized.T) + np.eye(60)) / 2, betas * scale, 0.03
    )
    expected = np.divide(effects, scale, out=np.zeros(60), where=scale != 0)

    actual = np.array(
        [beta for _, beta in collect_sorted_rows(shrunk_weights, "line_id", "beta")]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    assert 0 < np.sum(actual == 0) == np.sum(expected == 0) < 60


def test_pca_and_adjusted_scores_match_brute_force(spark, known):
    relationship_matrix = brute_force.relationship_matrix(known)
    eigenvalues, eigenvectors = (
        part[..., :-5:-1] for part in np.linalg.eigh(relationship_matrix)
    )
    components = collect_sorted_rows(
        population.genotype_principal_components(spark, known.folder)
    )
    assert [row[:4] for row in components] == [
        (*p, n) for p in known.persons for n in (1, 2, 3, 4)
    ]
    assert [row[4] for row in components[:4]] == pytest.approx(eigenvalues)
    coordinates = np.reshape([row[5] for row in components], (-1, 4))
    np.testing.assert_allclose(abs(coordinates.T @ eigenvectors), np.eye(4), atol=1e-5)

    adjusted = population.ancestry_adjusted_scores(spark, known.folder)
    actual = collect_sorted_rows(
        adjusted, "list_name", "cohort", "fid", "iid", "score_sum", "adjusted_score"
    )
    assert len(actual) == len(known.select("shared_variant_scores")) > 0
    design = np.column_stack([np.ones(len(eigenvectors)), eigenvectors])
    for list_scores in np.reshape(
        [row[4:] for row in actual], (-1, len(eigenvectors), 2)
    ):
        residuals = (
            list_scores[:, 0] - design @ np.linalg.lstsq(design, list_scores[:, 0])[0]
        )
        np.testing.assert_allclose(
            list_scores[:, 1], residuals / residuals.std(ddof=1), atol=1e-4
        )


def test_pca_with_chunked_matrix_products(spark, odd_study):
    known = brute_force.Study(odd_study)
    spark.conf.set("spark.genotally.broadcastBytes", str(8 * 10 * len(known.persons)))
    try:
        components = population.genotype_principal_components(spark, odd_study)
    finally:
        spark.conf.unset("spark.genotally.broadcastBytes")
    expected = np.linalg.eigvalsh(brute_force.relationship_matrix(known))[-4:]
    assert sorted({row.eigenvalue for row in components.collect()}) == pytest.approx(
        expected
    )


def test_too_few_variants_give_no_components_and_intercept_only_fit(
    spark, odd_study, table
):
    genotypes, samples = read_tables(spark, odd_study, "genotypes", "shard_samples")
    components = ancestry.compute_principal_components(
        genotypes.where("pos < 3"), samples
    )
    assert components.isEmpty()
    rows = [("ALD", "w", "F", f"{n}", 2, 2, n, n / 2, n) for n in range(3)]
    adjusted = ancestry.adjust_for_ancestry(table(schemas.SCORES, rows), components)
    assert collect_sorted_rows(adjusted, "adjusted_score") == [(-1.0,), (0.0,), (1.0,)]


@pytest.mark.parametrize(
    "spectrum", [[5, 5, 5, 5, 4.999], [3, 2], np.linspace(1, 0.5, 300)]
)
def test_eigenpairs_of_degenerate_rank_deficient_and_flat_spectra(spectrum):
    basis = np.linalg.qr(
        np.random.default_rng(5).standard_normal((300, len(spectrum)))
    ).Q
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = ancestry.compute_top_eigenpairs(matrix.dot, 300, 4)
    np.testing.assert_allclose(eigenvalues, [*spectrum, 0, 0][:4], atol=1e-9)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(4), atol=1e-9)


def test_learned_weights_match_ridge_solution(spark, known):
    learned_weights = collect_sorted_rows(
        evaluation.learn_effect_weights(spark, known.folder), "variant_id", "beta"
    )
    assert dict(learned_weights) == pytest.approx(
        brute_force.ridge_betas(known), abs=1e-6
    )


def test_held_out_risks_match_brute_force(spark, known):
    risks = evaluation.fit_risk_models(spark, known.folder).collect()
    actual = {(row.list_name, row.subject_id): row.risk for row in risks}
    assert actual == pytest.approx(brute_force.held_out_risks(known), abs=1e-8)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.65), ("sf0.1", 0.95)])
def test_held_out_cohort_predictions_meet_accuracy_threshold(
    spark, test_data, scale, accuracy
):
    known = brute_force.Study(str(test_data / scale))
    predictions = population.predict_cohort(spark, known.folder).collect()
    subject_ids = [
        known.subjects[p]["subject_id"] for p in known.persons if p in known.subjects
    ]
    assert sorted(row.subject_id for row in predictions) == sorted(
        n for n in subject_ids if n % 5 == 0
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    assert (
        np.mean([row.cohort == row.predicted_cohort for row in predictions]) >= accuracy
    )


def test_held_out_calls_do_not_leak_into_cohort_model(table):
    sample_rows = [(cohort, "1", n, "f", f"i{n}") for cohort in "AB" for n in range(3)]
    samples = table(schemas.SHARD_SAMPLES, sample_rows)

    def make_genotypes(held_out_calls):
        calls = {"A": [0, 0, held_out_calls[0]], "B": [2, 2, held_out_calls[1]]}
        rows = [
            (n, c, "1", n, ".", "A", "C", None, None, calls[c])
            for c in "AB"
            for n in (1, 2)
        ]
        return table(schemas.GENOTYPES, rows)

    model, other_model = (
        ancestry.fit_cohort_model(
            make_genotypes(calls), samples, samples.where("iid != 'i2'")
        )
        for calls in ([2, None], [0, 1])
    )
    assert collect_sorted_rows(model.frequencies) == collect_sorted_rows(
        other_model.frequencies
    )
    predictions = ancestry.predict_cohorts(make_genotypes([2, None]), samples, model)
    held_out = predictions.where("iid = 'i2'")
    mislabelled, uncalled = collect_sorted_rows(
        held_out, "cohort", "predicted_cohort", "confidence"
    )
    assert mislabelled[:2] == ("A", "B")
    assert uncalled == ("B", "A", 0.5)
