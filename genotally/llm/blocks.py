"""DataFrames with one block per row: an ID in `block`, and NumPy arrays in binary columns.

Suffix sorting needs a record for every byte of text. Per-row overhead would be many times the size
of the data, so records are batched into blocks on the order of 100,000.
"""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genotally.runtime.memory import releasing

Block = dict[str, np.ndarray | list[bytes] | int]


def map_blocks(
    blocks: DataFrame, block_fn: Callable[[Block], Block], schema: str
) -> DataFrame:
    """Apply `block_fn` to each block, keeping its ID. `schema` declares the other output columns."""

    @releasing
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield block_to_batch({"block": block["block"], **block_fn(block)})

    return blocks.mapInArrow(map_partition, f"block long, {schema}")


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize and yield the blocks of a partition, one at a time."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield {
                name: _deserialize_value(batch[name][row].as_py())
                for name in batch.column_names
            }


def block_to_batch(block: Block) -> pa.RecordBatch:
    """Serialize a block as a single-row record batch."""
    return pa.record_batch(
        {name: _serialize_value(value) for name, value in block.items()}
    )


def _deserialize_value(
    value: bytes | list[bytes] | int,
) -> np.ndarray | list[bytes] | int:
    return np.load(io.BytesIO(value)) if isinstance(value, bytes) else value


def _serialize_value(value: np.ndarray | list[bytes] | int) -> pa.Array:
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value)
        return pa.array([buffer.getvalue()], pa.binary())
    return pa.array(
        [value], pa.list_(pa.binary()) if isinstance(value, list) else pa.int64()
    )
