"""Ready-made jobs over a folder of the tables in `schemas`.

Each takes a session and that folder and returns a DataFrame. Jobs that publish files do so in a
scratch folder, which lasts until the program ends; the functions in `plans` take a folder to keep.
Jobs that also make a model, a score file or a quarantine keep it below their optional `output`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from genotally.queries import (
    evaluation,
    files,
    population,
    quality,
    regions,
    scores,
    streams,
    weights,
)

_JOB_MODULES = weights, regions, scores, files, quality, evaluation, population, streams


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by its name."""
    return {
        name: job
        for area in _JOB_MODULES
        for name, job in inspect.getmembers(area, inspect.isfunction)
        if job.__module__ == area.__name__ and not name.startswith("_")
    }
