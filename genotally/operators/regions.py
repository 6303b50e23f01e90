"""Region set operations and range joins between positions and regions.

A region is `(chrom, start_pos, end_pos)`. Spark would use the chromosome as the only equi-join key,
so these joins use binning or a sweep line along the chromosome instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    try_add,
    try_subtract,
    when,
)

from genotally.functions.chromosomes import AUTOSOMES, strip_chr_prefix, chrom_sort_keys
from genotally.functions.variants import passes_filter
from genotally.operators.ordering import (
    running_max,
    reverse_running_min,
    running_sum,
    with_rank,
    with_running_aggregates,
)
from genotally.runtime.barriers import filter_in_separate_stage
from genotally.runtime.broadcasts import lookup_table
from genotally.runtime.jobs import run_concurrently
from genotally.runtime.scratch import checkpoint

BOUNDS = ("chrom", "start_pos", "end_pos")

_MAX_BIN_BITS = 12
_MAX_FILTER_RANGES = 256
_GRID_CELLS = 2**16
# No human chromosome is this long. Later positions share one bin, so open-ended regions stay cheap.
_LAST_BINNED_POSITION = 2**28


def clean_regions(regions: DataFrame) -> DataFrame:
    """Drop regions with a null coordinate or reversed bounds, and strip the `chr` prefix."""
    is_valid = col("chrom").isNotNull() & (col("start_pos") <= col("end_pos"))
    return regions.where(is_valid).withColumn("chrom", strip_chr_prefix("chrom"))


def genomic_order() -> list[Column | str]:
    """Return sort keys that order regions by chromosome, start and end."""
    return [*chrom_sort_keys(), "start_pos", "end_pos"]


def union_regions(regions: DataFrame) -> DataFrame:
    """Return distinct regions with their set count (`n_sets`) and `region_rank` in genomic order.

    Overlapping or nested regions are not merged.
    """
    n_sets = count_distinct("region_set").alias("n_sets")
    distinct_regions = clean_regions(regions).groupBy(*BOUNDS).agg(n_sets)
    return with_rank(distinct_regions, [], genomic_order(), "region_rank")


class RegionIndex:
    """A binned region index for range joins to rows that have `chrom` and `pos`.

    Bins are about as wide as the average region, so a region spans few bins and a bin contains few
    regions. Of the regions with the same start within a bin only the longest is kept, which bounds
    the work per row however many overlap. `labels` names the columns that distinguish regions and
    that `label` adds to its output. `padding` extends every region on both sides.
    """

    def __init__(
        self, regions: DataFrame, labels: Sequence[str] = (), padding: int = 0
    ):
        start, end = _padded_bounds(padding)
        length = _clamp_to_bin_range(end) - _clamp_to_bin_range(start)
        extent_expr = size(collect_set(_chrom_predicate())) * F.max(
            _clamp_to_bin_range(start)
        ).cast("long")
        ((mean_length, extent),) = regions.agg(avg(length), extent_expr).collect()
        self._bin_bits = min(int(mean_length or 0).bit_length(), _MAX_BIN_BITS)
        self._labels = labels
        padded = regions.withColumns({"start_pos": start, "end_pos": end})
        binned = regions.select(
            *labels,
            col("chrom").alias("_chrom"),
            explode(sequence(self._bin_of(start), self._bin_of(end))).alias("_bin"),
            start.alias("_start"),
            end.alias("_end"),
        )
        start_in_bin = greatest("_start", shiftleft("_bin", self._bin_bits)).alias(
            "_start"
        )
        grouped = binned.groupBy(*labels, "_chrom", "_bin", start_in_bin)
        self._pieces, self._scan_filter = run_concurrently(
            regions.sparkSession,
            [
                partial(lookup_table, grouped.agg(F.max("_end").alias("_end"))),
                partial(_covering_condition, padded, 1 + (extent or 0) // _GRID_CELLS),
            ],
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows within any region, without duplicating them. `rows` may be a stream.

        Ranges covering the regions are also applied as a filter. Unlike the join, the filter is
        pushed down to a Parquet scan, which then skips row groups and pages outside the ranges.
        """
        prefiltered = filter_in_separate_stage(rows, self._scan_filter, "pos")
        return prefiltered.join(self._pieces, self._holds_row(), "left_semi")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether each row is within any region."""
        return rows.withColumn(
            name, self._pieces.where(self._holds_row(outer=True)).exists()
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Join rows to the labels of the regions containing them. Overlaps may duplicate a row."""
        return rows.join(self._pieces, self._holds_row()).select(
            *rows.columns, *self._labels
        )

    def _holds_row(self, outer: bool = False) -> Column:
        chrom, pos = (
            col(name).outer() if outer else col(name) for name in ("chrom", "pos")
        )
        return (
            (chrom == col("_chrom"))
            & (self._bin_of(pos) == col("_bin"))
            & pos.between(col("_start"), col("_end"))
        )

    def _bin_of(self, pos: Column) -> Column:
        return shiftright(_clamp_to_bin_range(pos), self._bin_bits)


def extract_regions(rows: DataFrame, regions: DataFrame, padding: int = 0) -> DataFrame:
    """Return the rows in, or within `padding` bases of, a valid region."""
    return RegionIndex(clean_regions(regions), padding=padding).keep(rows)


def filter_near_regions(rows: DataFrame, regions: DataFrame, padding: int) -> DataFrame:
    """Return rows within `padding` bases of a region, with the minimum `distance` and `n_regions`.

    A sweep line counts the active regions at each position, which avoids a pairwise join of rows
    and regions. Duplicate regions count once.
    """
    padded_start, padded_end = _padded_bounds(padding)
    null = lit(None).cast("long")

    def make_event(
        pos: Column, delta: int, start: Column = null, end: Column = null
    ) -> Column:
        return struct(
            pos.alias("pos"),
            lit(delta).alias("opened"),
            start.alias("start"),
            end.alias("end"),
        )

    region_events = array(
        make_event(padded_start, 1),
        make_event(col("start_pos"), 0, col("start_pos"), col("end_pos")),
        make_event(try_add(padded_end, lit(1)), -1),
    )
    distinct_regions = clean_regions(regions).select(*BOUNDS).distinct()
    sites = rows.select("chrom", "pos", lit(True).alias("is_site"))
    events = (
        distinct_regions.select("chrom", inline(region_events))
        .where(col("pos").isNotNull())
        .unionByName(sites, allowMissingColumns=True)
        .groupBy("chrom", "pos")
        .agg(
            F.sum("opened").alias("opened"),
            *(F.max(name).alias(name) for name in ("start", "end", "is_site")),
        )
    )
    cumulative = with_running_aggregates(
        events,
        ["chrom"],
        ["pos"],
        n_regions=running_sum("opened"),
        furthest_end=running_max("end"),
        next_start=reverse_running_min("start"),
    )
    gap = least(try_subtract("pos", "furthest_end"), try_subtract("next_start", "pos"))
    near_sites = cumulative.where(col("is_site") & (col("n_regions") > 0)).select(
        "chrom", "pos", greatest(gap, lit(0)).alias("distance"), "n_regions"
    )
    return rows.join(near_sites, ["chrom", "pos"])


def merge_overlapping_regions(regions: DataFrame) -> DataFrame:
    """Merge transitively overlapping regions within each set into blocks, counting `n_regions`."""
    group_keys = ["region_set", "chrom"]
    starts = (
        clean_regions(regions)
        .groupBy(*group_keys, "start_pos")
        .agg(F.max("end_pos").alias("end_pos"), count("*").alias("n_regions"))
    )
    # A null-ended marker row sorts before each start, so its running max covers only prior regions.
    with_markers = starts.unionByName(
        starts.select(*group_keys, "start_pos"), allowMissingColumns=True
    )
    order = ["start_pos", "end_pos"]
    with_max_end = with_running_aggregates(
        with_markers, group_keys, order, reach=running_max("end_pos")
    )
    is_block_start = coalesce(col("reach") < col("start_pos"), lit(True))
    block_start = running_max(when(is_block_start, col("start_pos")))
    return (
        with_running_aggregates(
            with_max_end, group_keys, order, block_start=block_start
        )
        .groupBy(*group_keys, col("block_start").alias("start_pos"))
        .agg(F.max("end_pos").alias("end_pos"), F.sum("n_regions").alias("n_regions"))
    )


def block_coverage(regions: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Add counts of passing positions (`n_sites`) and `n_cohorts` to each merged region block."""
    blocks = checkpoint(merge_overlapping_regions(regions))
    block_keys = ["region_set", "chrom", "start_pos"]
    sites = (
        genotypes.where(passes_filter())
        .groupBy("chrom", "pos")
        .agg(collect_set("cohort").alias("cohorts"))
    )
    coverage = (
        RegionIndex(blocks, labels=["region_set", "start_pos"])
        .label(sites)
        .select(*block_keys, posexplode("cohorts").alias("place", "cohort"))
        .groupBy(*block_keys)
        .agg(
            count_if(col("place") == 0).alias("n_sites"),
            count_distinct("cohort").alias("n_cohorts"),
        )
    )
    return blocks.join(coverage, block_keys, "left").fillna(0, ["n_sites", "n_cohorts"])


def _chrom_predicate() -> Column:
    """Return the SQL predicate string for a row's autosome. All other chromosomes share one."""
    autosome_predicate = when(
        col("chrom").isin(*AUTOSOMES), format_string("chrom = '%s'", "chrom")
    )
    return autosome_predicate.otherwise(f"chrom NOT IN {tuple(AUTOSOMES)}")


def _covering_condition(regions: DataFrame, cell_width: int) -> Column:
    """Build a predicate of bounded size that covers all regions and excludes the widest gaps.

    Regions are first merged per grid cell, so the data collected to the driver is bounded
    regardless of the number of regions.
    """
    cell = floor(_clamp_to_bin_range(col("start_pos")) / cell_width)
    cells = (
        regions.groupBy(_chrom_predicate(), cell)
        .agg(F.min("start_pos"), F.max("end_pos"))
        .collect()
    )
    bounds, gaps = {}, []
    for predicate, _, start, end in sorted(cells):
        min_start, max_end = bounds.get(predicate, (start, end))
        if start > max_end + 1:
            gaps.append((start - max_end, predicate, max_end, start))
        bounds[predicate] = [min_start, max(max_end, end)]
    for _, predicate, *endpoints in sorted(gaps, reverse=True)[
        : _MAX_FILTER_RANGES - len(bounds)
    ]:
        bounds[predicate] += endpoints
    clauses = ["false"]
    for predicate, endpoints in bounds.items():
        endpoints.sort()
        ranges = map("pos >= {} AND pos <= {}".format, endpoints[::2], endpoints[1::2])
        clauses.append(f"{predicate} AND ({' OR '.join(ranges)})")
    return expr(" OR ".join(clauses))


def _padded_bounds(padding: int) -> tuple[Column, Column]:
    """Return a region's bounds extended by `padding`, clamped to 0 and the maximum long value."""
    start = greatest(col("start_pos"), lit(padding)) - padding
    end = least(col("end_pos"), lit(2**63 - 1 - padding)) + padding
    return start, end


def _clamp_to_bin_range(pos: Column) -> Column:
    return least(greatest(pos, lit(0)), lit(_LAST_BINNED_POSITION))
