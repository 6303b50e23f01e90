"""Aggregations shared across jobs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    covar_pop,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from genotally.functions.text import column

TOTAL_LABEL = "*"
"""Placeholder for a rolled-up key column in a subtotal row."""


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Collect values, including nulls, into an array sorted by `order_by`. Bounded groups only."""
    entry = struct(column(order_by).alias("order"), column(value).alias("value"))
    return sort_array(collect_list(entry))["value"]


def with_subtotals(
    df: DataFrame, keys: tuple[str, str], **metrics: Column
) -> DataFrame:
    """Aggregate `metrics` by both keys, by each key and overall, marking rolled-up keys with `*`.

    Unlike `cube`, this returns a grand total row even for empty input.
    """
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    levels = [
        df.groupBy(*group_keys).agg(*aggregates)
        for group_keys in (keys, keys[:1], keys[1:], ())
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, levels).fillna(TOTAL_LABEL, keys)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
