"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import functools
import re
import tempfile
import threading

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from genotally.errors import InputError
from genotally.runtime import storage
from genotally.runtime.jobs import run_concurrently

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on program exit."""
    return f"{_scratch_root(_shared_folder(spark))}/{storage.unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    sc = rows.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_folder(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and compute an integer aggregate (0 if empty) in the same job."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, metric.alias("total")))
    return checkpointed_df, observation.get.get("total") or 0


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    actions = [functools.partial(checkpoint, df) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, actions)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(path))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if _LOCAL_MASTER.fullmatch(sc.master):
        return f"file://{tempfile.gettempdir()}"
    raise InputError(
        f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


@functools.cache
def _scratch_root(shared_folder: str) -> str:
    root = storage.WorkFolder(shared_folder, "genotally")
    atexit.register(root.discard)
    return root.path
