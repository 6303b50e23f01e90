"""Naive in-memory reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from genotally.queries import sql
from tests.comparison import duckdb_tables

VARIANT = ("chrom", "pos", "ref_allele", "alt_allele")


class Study:
    """The individuals, subject records and passing autosomal rows from a folder of tables."""

    def __init__(self, folder: str):
        self.folder = folder
        samples = self._read("shard_samples")
        self.persons = sorted(
            {(row["cohort"], row["fid"], row["iid"]) for row in samples}
        )
        self.cohorts = {cohort for cohort, _, _ in self.persons}
        self.subjects = {
            (s["cohort"], s["fid"], s["iid"]): s for s in self._read("subjects")
        }
        person_indices = {person: index for index, person in enumerate(self.persons)}
        self._columns = defaultdict(list)
        for row in sorted(samples, key=lambda row: row["sample_idx"]):
            index = person_indices[row["cohort"], row["fid"], row["iid"]]
            self._columns[row["cohort"], row["chrom"]].append(index)
        self._rows = [
            row
            for row in sorted(self._read("genotypes"), key=lambda row: row["record_id"])
            if row["chrom"] in map(str, range(1, 23))
            and row["filter_status"] in ("PASS", ".", None)
        ]

    def select(self, name: str) -> list[dict]:
        """Run the named job's SQL in DuckDB and return the rows."""
        return (
            duckdb_tables(self.folder)
            .sql(sql.load_statement(name))
            .to_arrow_table()
            .to_pylist()
        )

    def calls(
        self, keys: tuple[str, ...], in_all_cohorts: bool = False
    ) -> dict[tuple, np.ndarray]:
        """Map each key to all individuals' calls from each cohort's first row; NaN if missing."""
        vectors, seen_cohorts = {}, defaultdict(set)
        for row in self._rows:
            key = tuple(row[name] for name in keys)
            if row["cohort"] not in seen_cohorts[key]:
                seen_cohorts[key].add(row["cohort"])
                vector = vectors.setdefault(key, np.full(len(self.persons), np.nan))
                vector[self._columns[row["cohort"], row["chrom"]]] = np.array(
                    row["gt"], float
                )
        return {
            k: v
            for k, v in vectors.items()
            if seen_cohorts[k] == self.cohorts or not in_all_cohorts
        }

    def _read(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()


def kinship_pairs(study: Study) -> list[tuple]:
    """Return the closely related pairs within each cohort.

    Rows are `(cohort, fid_a, iid_a, fid_b, iid_b, n_compared, n_both_het, n_opposite, kinship)`.
    """
    calls = np.column_stack(list(study.calls(("chrom", "pos")).values()))
    pairs = []
    for (person_a, a), (person_b, b) in combinations(zip(study.persons, calls), 2):
        if person_a[0] == person_b[0]:
            called = ~np.isnan(a + b)
            both_het = np.sum((a == 1) & (b == 1))
            opposite = np.sum(abs(a - b) == 2)
            hets = np.sum(a[called] == 1) + np.sum(b[called] == 1)
            if hets and (kinship := (both_het - 2 * opposite) / hets) >= 0.177:
                pairs.append(
                    (
                        *person_a,
                        *person_b[1:],
                        called.sum(),
                        both_het,
                        opposite,
                        kinship,
                    )
                )
    return pairs


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def greedy_representatives(ordered_nodes: list, edges) -> dict:
    """Map each node to its representative, chosen greedily in the given order."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    representatives = {}
    for node in ordered_nodes:
        if node not in representatives:
            for member in [node, *neighbours[node]]:
                representatives.setdefault(member, node)
    return representatives


def relationship_matrix(study: Study) -> np.ndarray:
    """Compute the relationship matrix from standardized common variants shared by all cohorts."""
    calls = np.array(list(study.calls(VARIANT, in_all_cohorts=True).values()))
    calls = calls[~np.isnan(calls).all(axis=1)]
    p = np.nanmean(calls, axis=1, keepdims=True) / 2
    is_common = ((p >= 0.05) & (p <= 0.95))[:, 0]
    x = np.nan_to_num((calls - 2 * p)[is_common] / np.sqrt(2 * p * (1 - p))[is_common])
    return x.T @ x / len(x)


def ridge_betas(study: Study) -> dict[str, float]:
    """Solve the ridge regression normal equations and return each variant's beta."""
    vectors = study.calls(VARIANT)
    x = np.column_stack(list(vectors.values()))
    y = np.full(len(study.persons), np.nan)
    for index, person in enumerate(study.persons):
        subject = study.subjects.get(person)
        if subject and subject["phenotype"] in (1, 2) and subject["subject_id"] % 5:
            y[index] = subject["phenotype"]
    train_mask = ~np.isnan(y)
    for cohort in study.cohorts:
        cohort_mask = np.array([person[0] == cohort for person in study.persons])
        for values in (x, y):
            observed = np.ma.masked_invalid(values[cohort_mask])
            values[cohort_mask] = (observed - observed.mean(axis=0)).filled(0)
    x = x[train_mask]
    y = y[train_mask]
    m = len(vectors)
    betas = np.linalg.solve(x.T @ x + m * np.eye(m), x.T @ y)
    return {
        "chr{}:{}:{}:{}".format(*variant): beta for variant, beta in zip(vectors, betas)
    }


def held_out_risks(study: Study) -> dict[tuple[str, int], float]:
    """Fit a logistic model per list by gradient descent and predict held-out subjects' risks."""
    rows_by_list = defaultdict(list)
    for row in study.select("standardize_scores"):
        subject = study.subjects.get((row["cohort"], row["fid"], row["iid"]))
        if subject and row["z_score"] is not None:
            age = 60 if subject["age_years"] is None else subject["age_years"]
            features = [1, row["z_score"], subject["sex"] == 1, (age - 60) / 10]
            rows_by_list[row["list_name"]].append(
                (subject["subject_id"], subject["phenotype"] or 0, features)
            )
    risks = {}
    for name, rows in rows_by_list.items():
        ids, phenotypes, x = map(np.array, zip(*rows))
        train_mask = (ids % 5 != 0) & np.isin(phenotypes, (1, 2))
        coefficients = np.zeros(4)
        step = 1 / (1 + np.linalg.norm(x, 2) ** 2 / 4)
        for _ in range(5000):
            risk = 1 / (1 + np.exp(-x @ coefficients))
            coefficients -= step * (
                x.T @ (train_mask * (risk - (phenotypes == 2))) + coefficients
            )
        risks |= {
            (name, subj_id): value
            for subj_id, value in zip(ids, risk)
            if subj_id % 5 == 0
        }
    return risks


def lasso(matrix: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize u'Mu/2 - target'u + penalty * sum(|u|) by coordinate descent."""
    effects = np.zeros(len(target))
    for _ in range(300):
        for i in range(len(target)):
            residual = target[i] - matrix[i] @ effects + matrix[i, i] * effects[i]
            effects[i] = (
                np.sign(residual) * max(abs(residual) - penalty, 0) / matrix[i, i]
            )
    return effects
