"""Detect duplicate samples and close relatives with the estimator of Manichaikul et al. (2010).

To avoid missing any pair, all persons in a cohort are compared using tiled matrix multiplication:
a task processes two tiles of persons and a stripe of variants. Only related pairs are materialized
as rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, struct, when

from genotally.analysis.graphs import connected_components
from genotally.analysis.matrix_sums import sum_matrices
from genotally.analysis.quality import person_call_counts
from genotally.operators.cohorts import merge_sample_lists, count_aligned_cells
from genotally.operators.merging import align_calls
from genotally.operators.records import (
    drop_duplicate_records,
    find_duplicate_keys,
    filter_passing_autosomes,
)
from genotally.runtime.batches import (
    BLOCK_CELLS,
    iter_call_blocks,
    keyed_batch,
    iter_sorted_groups,
)
from genotally.runtime.cells import (
    MISSING,
    call_matrix,
    unpack_two_bit_calls,
    to_two_bits,
)
from genotally.runtime.jobs import run_concurrently, task_count
from genotally.runtime.scratch import checkpoint

# Conventional minimum kinship coefficients for each degree of relatedness.
FIRST_DEGREE_THRESHOLD = 0.177
DUPLICATE_THRESHOLD = 0.354

_PERSONS_PER_TILE = 2048
_CELLS_PER_CHUNK = 2**26
_STRIPE_RUN_LENGTH = 1024
_MIN_PARTS_PER_COHORT = 16
_TILE_PAIR_KEYS = ("cohort", "first_a", "width_a", "first_b", "width_b")


def select_kinship_sites(genotypes: DataFrame) -> DataFrame:
    """Select the first passing record at each autosomal site for kinship estimation."""
    passing = filter_passing_autosomes(genotypes)
    return drop_duplicate_records(
        passing, find_duplicate_keys(passing, ["cohort", "chrom", "pos"])
    )


def find_related_pairs(
    genotypes: DataFrame,
    samples: DataFrame,
    min_kinship: float = FIRST_DEGREE_THRESHOLD,
    persons_per_tile: int = _PERSONS_PER_TILE,
) -> DataFrame:
    """Return within-cohort pairs whose `kinship` is at least `min_kinship`, with their `relation`.

    Over the `n_compared` sites where both persons are called, kinship is
    `n_both_het - 2 * n_opposite` divided by their total number of heterozygous calls.
    `n_opposite` counts opposite homozygotes.
    """
    pairs = _find_related_index_pairs(
        select_kinship_sites(genotypes), samples, min_kinship, persons_per_tile
    )
    persons = merge_sample_lists(samples).select("cohort", "sample_idx", "fid", "iid")
    metric_cols = ["n_compared", "n_both_het", "n_opposite", "kinship"]
    relation = (
        when(col("kinship") >= DUPLICATE_THRESHOLD, "duplicate")
        .when(col("kinship") >= FIRST_DEGREE_THRESHOLD, "first_degree")
        .otherwise("distant")
    )
    return (
        pairs.join(persons.toDF("cohort", "a", "fid_a", "iid_a"), ["cohort", "a"])
        .join(persons.toDF("cohort", "b", "fid_b", "iid_b"), ["cohort", "b"])
        .select(
            "cohort",
            "fid_a",
            "iid_a",
            "fid_b",
            "iid_b",
            *metric_cols,
            relation.alias("relation")
        )
    )


def assign_family_groups(
    genotypes: DataFrame,
    samples: DataFrame,
    min_kinship: float = FIRST_DEGREE_THRESHOLD,
) -> DataFrame:
    """Assign each person to a family group, a connected component of the graph of related pairs.

    The member with the most calls is flagged as `kept` and supplies `group_fid` and `group_iid`.
    """
    sites = select_kinship_sites(genotypes)
    pairs, call_counts = run_concurrently(
        sites.sparkSession,
        [
            lambda: checkpoint(
                _find_related_index_pairs(
                    sites, samples, min_kinship, _PERSONS_PER_TILE
                )
            ),
            lambda: person_call_counts(sites, samples).drop("sample_idx"),
        ],
    )
    components = connected_components(pairs).toDF("cohort", "sample_idx", "root")
    members = checkpoint(
        merge_sample_lists(samples)
        .join(call_counts, ["cohort", "fid", "iid"])
        .join(components, ["cohort", "sample_idx"], "left")
        .withColumn("root", coalesce("root", "sample_idx"))
    )
    groups = members.groupBy("cohort", "root").agg(
        F.min(struct(-col("n_called"), "fid", "iid")).alias("best"),
        count("*").alias("group_size"),
    )
    return members.join(groups, ["cohort", "root"]).select(
        "cohort",
        "fid",
        "iid",
        col("best.fid").alias("group_fid"),
        col("best.iid").alias("group_iid"),
        "group_size",
        ((col("fid") == col("best.fid")) & (col("iid") == col("best.iid"))).alias(
            "kept"
        ),
    )


def _find_related_index_pairs(
    sites: DataFrame, samples: DataFrame, min_kinship: float, persons_per_tile: int
) -> DataFrame:
    """Return related pairs as sample indices `a` and `b`, as assigned by `merge_sample_lists`."""
    # Each call takes two bits and is replicated to every tile pair that includes its tile.
    bytes_per_site = (
        col("n_persons") / 4 * (1 + ceil(col("n_persons") / persons_per_tile))
    )
    n_tasks = task_count(
        sites.sparkSession, count_aligned_cells(sites, samples, bytes_per_site)
    )
    partial_counts = (
        align_calls(sites.select("cohort", "chrom", "record_id", "gt"), samples)
        .mapInArrow(
            partial(_split_into_tiles, persons_per_tile),
            "cohort string, first_a long, width_a long, first_b long, width_b long, stripe long, "
            "n_stripes long, n_sites long, calls_a binary, calls_b binary",
        )
        .repartition(n_tasks, *_TILE_PAIR_KEYS, "stripe")
        .sortWithinPartitions(*_TILE_PAIR_KEYS)
        .mapInArrow(
            partial(_count_agreement, min_kinship),
            "cohort string, first_b long, a long, values binary",
        )
    )
    return sum_matrices(partial_counts, ["cohort", "first_b", "a"], "int32").mapInArrow(
        partial(_filter_related_pairs, min_kinship),
        "cohort string, a long, b long, n_compared long, n_both_het long, n_opposite long, "
        "kinship double",
    )


def _split_into_tiles(
    tile_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bit-packed calls for each pair of tiles.

    Only cohorts with at most three tiles are also split into stripes, whose partial counts must be
    summed. This keeps the number of partial counts small regardless of cohort and cluster size.
    """
    for (cohort,), block in iter_call_blocks(batches, ["cohort"], _CELLS_PER_CHUNK):
        calls = call_matrix(block["gt"])
        n_persons = calls.shape[1]
        widths = {
            start: min(tile_width, n_persons - start)
            for start in range(0, n_persons, tile_width)
        }
        n_stripes = max(1, _MIN_PARTS_PER_COHORT // math.comb(len(widths) + 1, 2))
        stripes = block["record_id"].to_numpy() // _STRIPE_RUN_LENGTH % n_stripes
        for stripe in np.unique(stripes).tolist():
            stripe_calls = calls[stripes == stripe]
            packed = {
                start: to_two_bits(stripe_calls[:, start : start + tile_width])
                for start in widths
            }
            for a, b in combinations_with_replacement(widths, 2):
                key = dict(zip(_TILE_PAIR_KEYS, (cohort, a, widths[a], b, widths[b])))
                key |= {
                    "stripe": stripe,
                    "n_stripes": n_stripes,
                    "n_sites": len(stripe_calls),
                }
                yield keyed_batch(
                    key, calls_a=pa.array([packed[a]]), calls_b=pa.array([packed[b]])
                )


def _count_agreement(
    min_kinship: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute genotype agreement counts between each person `a` and a tile of other persons.

    The counts are jointly called sites, shared heterozygotes, the pair's total heterozygous calls
    and opposite homozygotes. With a single stripe they are final, so persons with no relative in
    the tile are filtered out early.
    """
    for key, group_batches in iter_sorted_groups(
        batches, [*_TILE_PAIR_KEYS, "n_stripes"]
    ):
        cohort, first_a, width_a, first_b, width_b, n_stripes = key
        counts = np.zeros((4, width_a, width_b), dtype=np.int32)
        for a, b in _rebatch_tile_calls(group_batches, width_a, width_b):
            (called_a, het_a, sign_a), (called_b, het_b, sign_b) = (
                _build_indicator_matrices(a.T),
                _build_indicator_matrices(b),
            )
            n_compared = called_a @ called_b
            n_both_het = het_a @ het_b
            n_het = het_a @ called_b + called_a @ het_b
            # Where both are homozygous, the sign product is 1 for matching calls and -1 otherwise.
            n_opposite = (n_compared - n_het + n_both_het - sign_a @ sign_b) / 2
            for total, increment in zip(
                counts, (n_compared, n_both_het, n_het, n_opposite)
            ):
                total += increment.astype(np.int32)

        may_be_related = (n_stripes > 1) | (_compute_kinship(counts) >= min_kinship)
        rows = np.flatnonzero(
            np.triu(may_be_related, 1 + first_a - first_b).any(axis=1)
        )
        values = pa.array([counts[:, row].tobytes() for row in rows], pa.binary())
        yield keyed_batch(
            {"cohort": cohort, "first_b": first_b}, a=first_a + rows, values=values
        )


def _rebatch_tile_calls(
    batches: Iterator[pa.RecordBatch], width_a: int, width_b: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack and rebatch both tiles' calls into blocks large enough to multiply efficiently."""
    sites_per_block = BLOCK_CELLS // max(width_a, width_b)
    a = np.zeros((0, width_a), np.int8)
    b = np.zeros((0, width_b), np.int8)
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        n_sites = chunk["n_sites"]
        a = np.vstack(
            [
                a,
                unpack_two_bit_calls(chunk["calls_a"], n_sites * width_a).reshape(
                    n_sites, -1
                ),
            ]
        )
        b = np.vstack(
            [
                b,
                unpack_two_bit_calls(chunk["calls_b"], n_sites * width_b).reshape(
                    n_sites, -1
                ),
            ]
        )
        while len(a) >= sites_per_block:
            yield a[:sites_per_block], b[:sites_per_block]
            a, b = a[sites_per_block:], b[sites_per_block:]
    yield a, b


def _build_indicator_matrices(calls: np.ndarray) -> list[np.ndarray]:
    called = calls != MISSING
    return [
        values.astype(np.float32)
        for values in (called, calls == 1, (calls - 1) * called)
    ]


def _compute_kinship(counts: np.ndarray) -> np.ndarray:
    """Compute kinship coefficients, returning NaN for pairs with no heterozygous calls."""
    _, n_both_het, n_het, n_opposite = counts
    return np.divide(
        n_both_het - 2 * n_opposite,
        n_het,
        out=np.full(n_het.shape, np.nan),
        where=n_het > 0,
    )


def _filter_related_pairs(
    min_kinship: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for person in (person for batch in batches for person in batch.to_pylist()):
        counts = (
            np.frombuffer(person["values"], np.int32).reshape(4, -1).astype(np.int64)
        )
        indices_b = person["first_b"] + np.arange(counts.shape[1])
        kinship = _compute_kinship(counts)
        is_related = (indices_b > person["a"]) & (kinship >= min_kinship)
        if is_related.any():
            n_compared, n_both_het, _, n_opposite = counts[:, is_related]
            yield keyed_batch(
                {"cohort": person["cohort"], "a": person["a"]},
                b=indices_b[is_related],
                n_compared=n_compared,
                n_both_het=n_both_het,
                n_opposite=n_opposite,
                kinship=kinship[is_related],
            )
