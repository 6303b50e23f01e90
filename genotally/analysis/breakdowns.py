"""Score breakdowns by chromosome, region set, p-value threshold and individual weight."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    flatten,
    lit,
    row_number,
    transform,
)

from genotally.functions.calls import mean_call, with_call_counts
from genotally.functions.packed import flip_genotypes_where
from genotally.operators.cohorts import merge_sample_lists, distinct_persons
from genotally.operators.matching import extract_variant_metadata, used_weights
from genotally.operators.merging import align_calls
from genotally.operators.records import RECORD_SITE, with_calls
from genotally.operators.regions import RegionIndex, clean_regions
from genotally.operators.scoring import used_terms, weighted_sums, with_terms
from genotally.operators.weights import usable_weights
from genotally.runtime.batches import (
    BLOCK_CELLS,
    iter_call_blocks,
    keyed_batch,
    split_by_key,
)
from genotally.runtime.broadcasts import lookup_table
from genotally.runtime.cells import call_matrix, centered_calls
from genotally.schemas import SHARD, WEIGHT

P_VALUE_THRESHOLDS = ("5e-8", "1e-5", "0.001", "0.05", "0.5", "1")

_ZERO_TOLERANCE = 1e-9
_CANDIDATE_DTYPE = np.dtype(
    [
        ("priority", "f8"),
        ("line_id", "i8"),
        ("effect_count", "i4"),
        ("contribution", "f8"),
    ]
)


def compute_scores_by_chromosome(
    genotypes: DataFrame, samples: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute `weighted_sums` per list and `chrom`. Partial scores sum to each person's total."""
    rows = with_terms(genotypes, usable_weights(weights))
    return weighted_sums(rows, samples, ["list_name", "chrom"])


def compute_scores_by_region_set(
    genotypes: DataFrame, samples: DataFrame, weights: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute `weighted_sums` per list and `region_set`. A weight counts once per matching set."""
    sites = (
        extract_variant_metadata(genotypes, weights).select("chrom", "pos").distinct()
    )
    memberships = (
        RegionIndex(clean_regions(regions), labels=["region_set"])
        .label(sites)
        .groupBy("chrom", "pos")
        .agg(collect_set("region_set").alias("region_sets"))
    )
    terms_per_set = transform(
        "region_sets",
        lambda set_name: transform(
            "terms", lambda term: term.withField("region_set", set_name)
        ),
    )
    rows = with_terms(genotypes, usable_weights(weights))
    rows = rows.join(lookup_table(memberships), ["chrom", "pos"])
    rows = rows.withColumn("terms", flatten(terms_per_set))
    return weighted_sums(rows, samples, ["list_name", "region_set"])


def compute_scores_by_threshold(
    genotypes: DataFrame,
    samples: DataFrame,
    weights: DataFrame,
    thresholds: Sequence[str] = P_VALUE_THRESHOLDS,
) -> DataFrame:
    """Compute `n_weights` and `score_sum` per person and `p_value` threshold for a single list."""
    threshold = explode(lit(list(thresholds)))
    significant = (
        usable_weights(weights)
        .withColumn("threshold", threshold)
        .where(col("p_value") <= col("threshold").cast("double"))
    )
    sums = weighted_sums(
        with_terms(genotypes, significant, ["threshold"]), samples, ["threshold"]
    )
    person_thresholds = distinct_persons(samples).withColumn("threshold", threshold)
    scores = person_thresholds.join(sums, person_thresholds.columns, "left").fillna(0)
    return scores.select(*person_thresholds.columns, "n_weights", "score_sum")


def compute_effect_counts(
    genotypes: DataFrame, samples: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return effect allele counts, with one row per cohort and weight used in scoring.

    `counts` has one character per person in `merge_sample_lists`: the effect allele count, or `.`
    for a missing call, which scoring imputes with `filled_count`.
    """
    matched = used_weights(weights, genotypes).select(
        *RECORD_SITE, *WEIGHT, "beta", "status"
    )
    aligned = align_calls(with_calls(matched, genotypes), samples)
    effect_counts = with_call_counts(
        flip_genotypes_where(aligned, col("status") == "ref")
    )
    return effect_counts.select(
        "cohort",
        *WEIGHT,
        "beta",
        col("gt").alias("counts"),
        mean_call().alias("filled_count")
    )


def get_top_contributions(
    genotypes: DataFrame, samples: DataFrame, weights: DataFrame, count: int = 5
) -> DataFrame:
    """Return the `count` weights with the largest positive contributions per person and list.

    `contribution` is beta * (`effect_count` - cohort mean count). Contributions are compared to
    nine decimal places, with ties going to the lowest `line_id`. Each task emits only its top
    candidates per person, so the genotype matrix is never exploded.
    """
    rows = with_terms(genotypes, usable_weights(weights), ["list_name", "line_id"])
    rows = align_calls(
        rows.select(*SHARD, "ref_allele", "alt_allele", "terms", "gt"), samples
    )
    candidates = rows.mapInArrow(
        partial(_top_candidates_in_partition, count),
        "cohort string, list_name string, sample_idx long, priority double, line_id long, "
        "effect_count int, contribution double",
    )
    window = Window.partitionBy("cohort", "list_name", "sample_idx").orderBy(
        "priority", "line_id"
    )
    return (
        candidates.withColumn("contribution_rank", row_number().over(window))
        .where(col("contribution_rank") <= count)
        .join(merge_sample_lists(samples), ["cohort", "sample_idx"])
        .join(
            weights.select("list_name", "line_id", "variant_id"),
            ["list_name", "line_id"],
        )
        .drop("sample_idx", "priority")
    )


def _top_candidates_in_partition(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_by_key: dict[tuple, np.ndarray] = {}
    n_buffered = 0
    for cohort, block in iter_call_blocks(batches, ["cohort"]):
        calls = call_matrix(block["gt"])
        centered = np.ascontiguousarray(centered_calls(calls).T)
        terms = used_terms(block).sort_by(
            [("list_name", "ascending"), ("line_id", "ascending")]
        )
        for list_name, list_terms in split_by_key(terms, ["list_name"]):
            key = cohort + list_name
            candidates = _select_top_candidates(list_terms, calls, centered, count)
            if key in top_by_key:
                merged = np.hstack([top_by_key[key], candidates])
                order = np.lexsort((merged["line_id"], merged["priority"]))
                candidates = np.take_along_axis(merged, order[:, :count], axis=1)
            else:
                n_buffered += candidates.size
            top_by_key[key] = candidates
            if n_buffered > BLOCK_CELLS:
                yield from _candidates_to_batches(top_by_key)
                top_by_key, n_buffered = {}, 0
    yield from _candidates_to_batches(top_by_key)


def _select_top_candidates(
    terms: pa.RecordBatch, calls: np.ndarray, centered: np.ndarray, count: int
) -> np.ndarray:
    """Return a persons-by-`count` candidate array. Lower priority ranks first; 0 means empty."""
    row_idx, sign, beta, line_id = (
        terms[name].to_numpy() for name in ("row", "sign", "beta", "line_id")
    )
    contribution = centered.take(row_idx, axis=1) * (sign * beta)
    priority = -contribution.round(9) * (contribution > _ZERO_TOLERANCE)

    person_idx = np.arange(len(priority))
    candidates = np.zeros((len(person_idx), count), dtype=_CANDIDATE_DTYPE)
    for rank_slot in candidates.T:
        term_idx = priority.argmin(axis=1)
        rank_slot["priority"] = priority[person_idx, term_idx]
        rank_slot["line_id"] = line_id[term_idx]
        rank_slot["effect_count"] = 1 + sign[term_idx] * (
            calls[row_idx[term_idx], person_idx] - 1
        )
        rank_slot["contribution"] = contribution[person_idx, term_idx]
        priority[person_idx, term_idx] = 0
    return candidates


def _candidates_to_batches(
    top_by_key: dict[tuple, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for (cohort, list_name), candidates in top_by_key.items():
        person_idx, rank_idx = np.nonzero(candidates["priority"] < 0)
        cols = {
            name: candidates[name][person_idx, rank_idx]
            for name in _CANDIDATE_DTYPE.names
        }
        yield keyed_batch(
            {"cohort": cohort, "list_name": list_name}, sample_idx=person_idx, **cols
        )
