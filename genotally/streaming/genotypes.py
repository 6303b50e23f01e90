"""Streaming jobs that consume genotype rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window, zeroifnull

from genotally import schemas
from genotally.functions.calls import with_call_counts
from genotally.functions.packed import pack_genotypes
from genotally.functions.variants import has_id, is_imputed, passes_filter
from genotally.operators.cohorts import cohort_names
from genotally.operators.conflicts import class_counts, imputed_wins
from genotally.operators.matching import filter_scorable
from genotally.operators.ordering import first_row_per_group
from genotally.operators.records import filter_passing_autosomes
from genotally.operators.regions import RegionIndex, clean_regions
from genotally.operators.scoring import (
    SCORE_COLUMNS,
    SCORE_KEY,
    apply_score_deltas,
    score_deltas,
    terms_by_variant,
)
from genotally.operators.slicing import ID_IN_SHARD
from genotally.operators.weights import usable_weights
from genotally.runtime.broadcasts import lookup_table
from genotally.runtime.jobs import run_concurrently
from genotally.runtime.scratch import checkpoint
from genotally.streaming.jobs import StreamJob
from genotally.streaming.tables import BatchTable

# Subtracting a contribution of this magnitude from a sum leaves a rounding error of about 1e-12.
_MAX_WITHDRAWAL_SIZE = 2**12


class SliceStream(StreamJob):
    """Incrementally maintains the result of `slice_variants` over all rows received so far."""

    def __init__(
        self, spark: SparkSession, folder: str, regions: DataFrame, padding: int = 0
    ):
        super().__init__(spark, folder)
        self._regions = RegionIndex(clean_regions(regions), padding=padding)
        self._slices = self._table(
            "slices", f"{schemas.PACKED_GENOTYPES}, seat bigint", [*ID_IN_SHARD, "seat"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Rows with the same ID are deduplicated; each row without an ID gets a unique key.
        dedup_key = when(has_id(), 0).otherwise(col("record_id"))
        return pack_genotypes(
            self._regions.keep(filter_passing_autosomes(stream))
        ).withColumn("seat", dedup_key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _upsert_first_records(self._slices, batch, batch_id)

    def result(self) -> DataFrame:
        return self._slices.read().drop("seat")


class ExclusionStream(StreamJob):
    """Maintains the result of `exclusion_list`, recomputing only the sites in each batch."""

    _SITE = ("cohort", "chrom", "pos")
    _ID = ("cohort", "variant_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tallies = self._table(
            "site_tallies",
            "cohort string, chrom string, pos bigint, variant_id string, n_typed bigint, "
            "n_imputed bigint, n_winning bigint",
            [*self._SITE, "variant_id"],
        )
        self._ids = self._table(
            "ids",
            "cohort string, variant_id string, n_rows bigint, n_winning bigint",
            self._ID,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._SITE, "variant_id", "info")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = self._tallies.keys
        incoming = batch.groupBy(*keys).agg(*class_counts(), count("*").alias("n_rows"))
        existing = self._tallies.read(batch_id, matching=batch.select(*self._SITE))
        counts = _sum_counts(
            incoming.unionByName(existing, allowMissingColumns=True), keys
        )
        winners = counts.groupBy(*self._SITE).agg(
            imputed_wins(F.sum("n_typed"), F.sum("n_imputed")).alias("imputed_wins")
        )
        n_winning = when(col("imputed_wins"), col("n_imputed")).otherwise(
            col("n_typed")
        )
        resolved = checkpoint(
            counts.join(winners, list(self._SITE)).withColumns(
                {"n_winning": n_winning, "n_gained": n_winning - col("n_winning")}
            )
        )
        updated_counts = resolved.select(*keys, "n_typed", "n_imputed", "n_winning")
        deltas = resolved.select(
            *self._ID, "n_rows", col("n_gained").alias("n_winning")
        )
        existing_ids = self._ids.read(batch_id, matching=deltas.select(*self._ID))
        updated_ids = _sum_counts(deltas.unionByName(existing_ids), self._ID)
        run_concurrently(
            self.spark,
            [
                partial(self._tallies.commit, batch_id, updated_counts),
                partial(self._ids.commit, batch_id, updated_ids),
            ],
        )

    def result(self) -> DataFrame:
        return self._ids.read().where(col("n_winning") == 0).drop("n_winning")


class ScoreStream(StreamJob):
    """Incrementally maintains the result of `polygenic_scores` by applying per-batch deltas.

    The row currently scored for each weighted variant ID is stored. When an earlier record arrives
    for that ID, the stored row's contribution is retracted and the new row's is added. A very large
    contribution causes floating-point precision loss in the sum, so if one is retracted, the
    cohort's scores are recomputed from its stored rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, samples: DataFrame, weights: DataFrame
    ):
        super().__init__(spark, folder)
        self._samples = samples
        self._terms = lookup_table(terms_by_variant(usable_weights(weights)))
        self._holders = self._table(
            "scored_rows", schemas.PACKED_GENOTYPES, ["cohort", "variant_id"]
        )
        self._scores = self._table("scores", schemas.SCORES, SCORE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        matched = filter_scorable(stream).join(self._terms, "variant_id", "left_semi")
        return pack_genotypes(
            matched.select(*schemas.RECORD, *schemas.VARIANT, "variant_id", "gt")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _upsert_first_records(self._holders, batch, batch_id)
        upserted = self._holders.written_by(batch_id)
        replaced = self._holders.read(
            batch_id, matching=upserted.select(*self._holders.keys)
        )
        changes = upserted.withColumn("change", lit("added")).unionByName(
            replaced.withColumn("change", lit("withdrawn"))
        )
        deltas = checkpoint(self._changes(changes))
        previous_scores = self._scores.read(
            batch_id, matching=deltas.select("cohort", "list_name")
        )
        scores = apply_score_deltas(previous_scores, deltas)
        oversized = deltas.where(
            (col("denom") < 0) & (F.abs("score_sum") > _MAX_WITHDRAWAL_SIZE)
        )
        if cohorts_to_recompute := cohort_names(oversized):
            scores = self._summed_anew(scores, cohorts_to_recompute, batch_id)
        self._scores.commit(batch_id, scores)

    def result(self) -> DataFrame:
        return self._scores.read().where(col("denom") > 0)

    def _changes(self, rows: DataFrame) -> DataFrame:
        with_terms = rows.join(self._terms, "variant_id").hint(
            "rebalance", *schemas.SHARD
        )
        return score_deltas(with_terms, self._samples)

    def _summed_anew(
        self, scores: DataFrame, cohorts: list[str], batch_id: int
    ) -> DataFrame:
        needs_recompute = col("cohort").isin(cohorts)
        resets = {
            name: when(needs_recompute, 0).otherwise(col(name))
            for name in SCORE_COLUMNS
        }
        stored_rows = self._holders.read(batch_id + 1).where(needs_recompute)
        deltas = self._changes(stored_rows.withColumn("change", lit("added")))
        return apply_score_deltas(scores.withColumns(resets), deltas)


class DeliveryMonitor(StreamJob):
    """Counts rows, failed filters, imputed rows and missing calls per cohort and hour.

    There is no watermark because rows can arrive days late and must still be counted. The state is
    only one small row per cohort and hour.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = self._table(
            "windows",
            "cohort string, window_start timestamp, n_rows bigint, n_failed bigint, "
            "n_imputed bigint, n_calls bigint, n_missing bigint",
            ["cohort", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_call_counts(stream)
            .groupBy(
                "cohort", window("called_at", "1 hour").start.alias("window_start")
            )
            .agg(
                count("*").alias("n_rows"),
                count_if(~passes_filter()).alias("n_failed"),
                count_if(is_imputed()).alias("n_imputed"),
                F.sum(col("n_called") + col("n_missing")).alias("n_calls"),
                F.sum("n_missing").alias("n_missing"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.commit(batch_id, batch)

    def result(self) -> DataFrame:
        return self._windows.read()


def _upsert_first_records(table: BatchTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert the batch's first row per key, unless the stored `record_id` is lower or equal."""
    keys = list(table.keys)
    existing = table.read(batch_id, matching=batch.select(*keys))
    candidates = first_row_per_group(batch, keys, ["record_id"]).join(
        existing.select(*keys, col("record_id").alias("held_id")), keys, "left"
    )
    is_earliest = col("held_id").isNull() | (col("record_id") < col("held_id"))
    table.commit(batch_id, candidates.where(is_earliest).drop("held_id"))


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name not in keys
    ]
    return counts.groupBy(*keys).agg(*sums)
