"""Sum partial matrices that tasks serialize as raw bytes."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genotally.runtime.batches import keyed_batch, iter_sorted_groups


def sum_matrices(partial_sums: DataFrame, keys: Sequence[str], dtype: str) -> DataFrame:
    """Sum the binary `values` column element-wise per key, keeping one sum in memory at a time."""
    partial_sums = partial_sums.select(*keys, "values")
    partitioned = partial_sums.repartition(*keys).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(
        partial(_sum_partition_matrices, keys, dtype), partial_sums.schema
    )


def _sum_partition_matrices(
    keys: Sequence[str], dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, group_batches in iter_sorted_groups(batches, keys):
        total = sum(
            np.frombuffer(value.as_buffer(), dtype)
            for batch in group_batches
            for value in batch["values"]
        )
        yield keyed_batch(dict(zip(keys, key)), values=pa.array([total.tobytes()]))
