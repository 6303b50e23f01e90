"""Ranks and running aggregates that stay parallel when group sizes are skewed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from genotally.functions.text import column
from genotally.runtime.scratch import checkpoint_with_metric

SortKeys = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current row and all preceding rows (following rows if `backward`)."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False

    def frame(
        self, keys: Sequence[str], order: SortKeys, end_offset: int
    ) -> WindowSpec:
        """Return a window from unbounded preceding to `end_offset`, relative to the current row."""
        sort_columns = [
            column(key).desc() if self.backward else column(key) for key in order
        ]
        window = Window.partitionBy(*keys).orderBy(*sort_columns)
        return window.rowsBetween(Window.unboundedPreceding, end_offset)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the current and all preceding rows."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def reverse_running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the current and all following rows."""
    return RunningAggregate(value, F.sum, _null_safe_add, backward=True)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the current and all preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def reverse_running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the current and all following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, backward=True)


def with_sort_keys(rows: DataFrame, order: SortKeys) -> tuple[DataFrame, list[str]]:
    """Add a column for each expression in an ascending `order`; return the rows and all key names.

    Spark would otherwise re-evaluate the expression for both rows of every comparison.
    """
    names = [
        key if isinstance(key, str) else f"_key_{index}"
        for index, key in enumerate(order)
    ]
    computed = {
        name: key for name, key in zip(names, order) if not isinstance(key, str)
    }
    return rows.withColumns(computed), names


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, **specs: RunningAggregate
) -> DataFrame:
    """Add running aggregates per group. `keys` must be non-null and `order` unique within a group.

    A plain window would sort each group in one task. Instead the table is range-partitioned, and
    each partition is aggregated locally, then combined with totals from the group's other
    partitions.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_span", spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned, max_partition_id = checkpoint_with_metric(partitioned, F.max("_span"))
    partition_keys = [*keys, "_span"]
    results = {
        name: spec.aggregate(spec.value).over(
            spec.frame(partition_keys, order, Window.currentRow)
        )
        for name, spec in specs.items()
    }
    if max_partition_id:
        # Only groups that cross a boundary carry totals over: at most two rows per partition.
        partitioned = partitioned.join(
            broadcast(_partition_carry_totals(partitioned, keys, specs)),
            partition_keys,
            "left",
        )
        results = {
            name: spec.combine(results[name], col(f"_carried_{name}"))
            for name, spec in specs.items()
        }
    return partitioned.select(
        *rows.columns, *(result.alias(name) for name, result in results.items())
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(rows, keys, order, **{name: running_sum(lit(1))})


def first_row_per_group(rows: DataFrame, keys: SortKeys, order: SortKeys) -> DataFrame:
    """Return the first row of each group.

    Spark applies the limit before the shuffle too, so a hot key sends one row per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def name_pairs(rows: DataFrame, name: str) -> DataFrame:
    """Return each pair of distinct cohort or list names once, with `<name>_a` < `<name>_b`."""
    return (
        rows.agg(sort_array(collect_set(name)).alias("names"))
        .select("names", posexplode("names").alias("place", f"{name}_a"))
        .withColumn(
            f"{name}_b", explode(F.slice("names", col("place") + 2, size("names")))
        )
        .drop("names", "place")
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return zeroifnull(own) + zeroifnull(carried)


def _partition_carry_totals(
    partitioned: DataFrame, keys: Sequence[str], specs: dict[str, RunningAggregate]
) -> DataFrame:
    partition_totals = partitioned.groupBy(*keys, "_span").agg(
        *(
            spec.aggregate(spec.value).alias(f"_own_{name}")
            for name, spec in specs.items()
        )
    )
    carry_columns = {
        f"_carried_{name}": spec.aggregate(f"_own_{name}").over(
            spec.frame(keys, ["_span"], -1)
        )
        for name, spec in specs.items()
    }
    with_carry = partition_totals.withColumns(carry_columns).dropna(
        "all", subset=list(carry_columns)
    )
    return with_carry.select(*keys, "_span", *carry_columns)
