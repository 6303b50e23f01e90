"""Helpers that reduce the memory footprint of idle Python workers.

Spark reuses workers across tasks, and their allocators retain freed memory. Unless it is released,
an executor holds the peak memory of all its workers, including idle ones.
"""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a task function to call `release_memory` after it yields its last batch."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper
