"""Size-based selection between broadcast and sort-merge joins.

Genotype rows are thousands of times wider than the lookup tables they are joined to, so it is worth
computing a lookup table first to measure its size. A small table is broadcast, which avoids
shuffling the genotypes. A large one uses a sort-merge join, where adaptive execution handles skew.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from genotally.runtime.scratch import checkpoint_with_metric

LIMIT_SETTING = "spark.genotally.broadcastBytes"
_DEFAULT_LIMIT = 128 * 2**20
_WORD = 8


class Weighed(NamedTuple):
    """A checkpointed DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Weighed":
        """Checkpoint `rows` and estimate their size in the same job."""
        checkpointed_df, n_bytes = checkpoint_with_metric(rows, _total_bytes(rows))
        return cls(checkpointed_df, n_bytes <= broadcast_limit(rows))


def broadcast_limit(rows: DataFrame) -> int:
    """Return the broadcast size limit, in bytes, for the DataFrame's session."""
    return int(rows.sparkSession.conf.get(LIMIT_SETTING, str(_DEFAULT_LIMIT)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the estimated size, including strings and arrays, against the limit. Triggers a job."""
    (size_row,) = rows.agg(_total_bytes(rows)).collect()
    return (size_row[0] or 0) <= broadcast_limit(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if `rows` fits the size limit, or a sort-merge join otherwise."""
    return _with_join_hint(rows, fits_broadcast(rows))


def lookup_table(rows: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but checkpoint an expensive DataFrame to avoid recomputing it."""
    return _with_join_hint(*Weighed.of(rows))


def _with_join_hint(rows: DataFrame, is_small: bool) -> DataFrame:
    return broadcast(rows) if is_small else rows.hint("merge")


def _total_bytes(rows: DataFrame) -> Column:
    return F.sum(_estimate_bytes(struct(*rows.columns), rows.schema))


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    base_size = lit(_WORD).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return base_size + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            base_size,
        )
    if isinstance(dtype, ArrayType):
        array_size = aggregate(
            value, base_size, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
        return coalesce(array_size, base_size)
    return base_size
