"""The genotype matrix of all cohorts, for methods that need cross-cohort linear algebra.

The matrix stays distributed, with one row of two-bit calls per variant. As in Spark's `RowMatrix`,
only vectors with one value per person are held locally; their size is independent of variant count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, zeroifnull

from genotally.analysis.matrix_sums import sum_matrices
from genotally.operators.cohorts import (
    keys_in_all_cohorts,
    merge_sample_lists,
    count_aligned_cells,
)
from genotally.operators.merging import align_calls
from genotally.operators.records import (
    RECORD_SITE,
    filter_passing_autosomes,
    with_calls,
)
from genotally.runtime.batches import BLOCK_CELLS
from genotally.runtime.broadcasts import broadcast_limit
from genotally.runtime.cells import (
    MISSING,
    flat_calls,
    unpack_two_bit_calls,
    to_two_bits,
)
from genotally.runtime.jobs import task_count
from genotally.runtime.scratch import checkpoint
from genotally.schemas import VARIANT

CallEncoder = Callable[[np.ndarray], np.ndarray]
"""Encodes a variants-by-persons block of calls as the numeric values an analysis uses."""

_VALUES_PER_SLICE = 2**16


def deduplicate_variants(genotypes: DataFrame) -> DataFrame:
    """Return the first passing autosomal record per cohort and variant, without its calls."""
    first_record_id = F.min("record_id").alias("record_id")
    return (
        filter_passing_autosomes(genotypes)
        .groupBy("cohort", *VARIANT)
        .agg(first_record_id)
    )


def get_shared_variants(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the `deduplicate_variants` rows whose variant is in every cohort of `samples`."""
    variants = checkpoint(deduplicate_variants(genotypes))
    return variants.join(
        keys_in_all_cohorts(variants, VARIANT, samples), list(VARIANT), "left_semi"
    )


@dataclass(frozen=True)
class StudyMatrix:
    """A distributed variants-by-persons genotype matrix.

    `variants` has `n_called`, `alt_count` and the two-bit `calls` of each variant. `persons` gives
    each person's column index in `place`; `cohort_sizes` follows the same column order.
    """

    variants: DataFrame
    persons: DataFrame
    cohort_sizes: tuple[int, ...]

    @classmethod
    def build(
        cls, records: DataFrame, genotypes: DataFrame, samples: DataFrame
    ) -> "StudyMatrix":
        """Build from `deduplicate_variants` rows. Cohorts that lack a variant get missing calls."""
        spark = genotypes.sparkSession
        persons = checkpoint(merge_sample_lists(samples))
        sizes = persons.groupBy("cohort").count().toArrow().sort_by("cohort")
        counts = sizes["count"].to_numpy()
        offsets = pa.table(
            {"cohort": sizes["cohort"], "start": counts.cumsum() - counts}
        )
        offsets = spark.createDataFrame(offsets)

        selected = records.select(*RECORD_SITE, "ref_allele", "alt_allele")
        cohort_calls = struct(zeroifnull("start").alias("start"), "gt")
        variants = (
            align_calls(with_calls(selected, genotypes), samples)
            .join(offsets, "cohort", "left")
            .repartition(
                task_count(spark, count_aligned_cells(selected, persons)), *VARIANT
            )
            .groupBy(*VARIANT)
            .agg(collect_list(cohort_calls).alias("pieces"))
            .mapInArrow(
                partial(_pack_variants, int(counts.sum())),
                "chrom string, pos long, ref_allele string, alt_allele string, n_called long, "
                "alt_count long, calls binary",
            )
        )
        indexed_persons = persons.join(offsets, "cohort").select(
            "cohort", "fid", "iid", (col("start") + col("sample_idx")).alias("place")
        )
        return cls(checkpoint(variants), indexed_persons, tuple(counts.tolist()))

    @property
    def n_persons(self) -> int:
        """The number of columns."""
        return sum(self.cohort_sizes)

    @cached_property
    def n_variants(self) -> int:
        """The number of rows."""
        return self.variants.count()

    def where(self, condition: Column) -> "StudyMatrix":
        """Return the matrix filtered to the variants that match `condition`."""
        return replace(self, variants=self.variants.where(condition))

    def similarity(self, encoder: CallEncoder) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that multiplies per-person vectors by X'X, for the encoded matrix X.

        X'X is never materialized: each product scans the variants, processing as many column
        vectors per pass as fit within the broadcast limit.
        """
        n = self.n_persons
        columns_per_chunk = max(1, broadcast_limit(self.variants) // (8 * max(1, n)))

        def multiply_chunk(vectors: np.ndarray) -> np.ndarray:
            broadcast_vectors = self.variants.sparkSession.sparkContext.broadcast(
                vectors
            )
            product = self._sum_over_blocks(
                encoder, lambda x: x.T @ (x @ broadcast_vectors.value), vectors.shape
            )
            broadcast_vectors.destroy()
            return product

        def multiply(vectors: np.ndarray) -> np.ndarray:
            chunks = np.split(
                vectors,
                range(columns_per_chunk, vectors.shape[1], columns_per_chunk),
                axis=1,
            )
            return np.hstack([multiply_chunk(chunk) for chunk in chunks])

        return multiply

    def project(self, encoder: CallEncoder, person_values: np.ndarray) -> DataFrame:
        """Compute `value` per variant: the dot product of its encoded calls and `person_values`."""
        n = self.n_persons

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, calls in _unpack_variants(batches, n):
                values = pa.array(encoder(calls) @ person_values)
                yield block.select(VARIANT).append_column("value", values)

        schema = self.variants.select(
            *VARIANT, lit(None).cast("double").alias("value")
        ).schema
        return self.variants.mapInArrow(multiply, schema)

    def _sum_over_blocks(
        self,
        encoder: CallEncoder,
        block_fn: Callable[[np.ndarray], np.ndarray],
        shape: tuple[int, int],
    ) -> np.ndarray:
        n = self.n_persons

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                block_fn(encoder(calls)) for _, calls in _unpack_variants(batches, n)
            )
            if isinstance(total, np.ndarray):
                for start in range(0, total.size, _VALUES_PER_SLICE):
                    values = total.ravel()[start : start + _VALUES_PER_SLICE].tobytes()
                    yield pa.record_batch({"start": [start], "values": [values]})

        partial_sums = self.variants.select("calls").mapInArrow(
            sum_partition, "start long, values binary"
        )
        slices = (
            sum_matrices(partial_sums, ["start"], "float64")
            .toArrow()
            .sort_by("start")["values"]
        )
        if len(slices) == 0:
            return np.zeros(shape)
        return np.frombuffer(b"".join(slices.to_pylist())).reshape(shape)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], n_persons: int
) -> Iterator[pa.RecordBatch]:
    rows_per_block = max(1, BLOCK_CELLS // max(1, n_persons))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            yield batch.slice(start, rows_per_block)


def _pack_variants(
    n_persons: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _slice_batches(batches, n_persons):
        cohort_calls = block["pieces"].flatten()
        cells = flat_calls(cohort_calls.field("gt"))
        row_idx = pc.list_parent_indices(block["pieces"]).to_numpy()
        offsets = (
            row_idx * n_persons
            + cohort_calls.field("start").to_numpy()
            - cells.bounds[:-1]
        )
        calls = np.full((block.num_rows, n_persons), MISSING, dtype=np.int8)
        calls.ravel()[
            np.arange(len(cells.values)) + cells.per_cell(offsets)
        ] = cells.values
        is_called = calls != MISSING
        yield (
            block.select(VARIANT)
            .append_column("n_called", pa.array(is_called.sum(axis=1)))
            .append_column("alt_count", pa.array((calls * is_called).sum(axis=1)))
            .append_column("calls", pa.array(map(to_two_bits, calls), pa.binary()))
        )


def _unpack_variants(
    batches: Iterator[pa.RecordBatch], n_persons: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for block in _slice_batches(batches, n_persons):
        packed = b"".join(block["calls"].to_pylist())
        padded = unpack_two_bit_calls(packed, 4 * len(packed)).reshape(
            block.num_rows, -1
        )
        yield block, padded[:, :n_persons]
