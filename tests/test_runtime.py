"""Tests for scratch directories and broadcast size checks."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from genotally.errors import InputError
from genotally.operators.cohorts import count_aligned_cells
from genotally.runtime.broadcasts import LIMIT_SETTING, fits_broadcast
from genotally.runtime.jobs import task_count
from genotally.runtime.scratch import scratch_folder


def make_stub_session(master, conf):
    """Build a stub SparkSession, since no cluster is available in tests."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_scratch_directory(tmp_path):
    shared_dir = f"file://{tmp_path}"
    cluster_session = make_stub_session("yarn", {"spark.checkpoint.dir": shared_dir})
    assert scratch_folder(cluster_session, "x").startswith(shared_dir)
    with pytest.raises(InputError, match="Set spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn", {}), "x")
    assert scratch_folder(make_stub_session("local[2]", {}), "x").startswith("file://")


def test_broadcast_check_uses_actual_data_size(spark, table):
    schema = "terms array<struct<name: string>>"
    spark.conf.set(LIMIT_SETTING, "1000")
    try:
        assert fits_broadcast(table(schema, [([{"name": "x"}],), (None,)]))
        assert not fits_broadcast(table(schema, [([{"name": "x" * 1000}],)]))
    finally:
        spark.conf.unset(LIMIT_SETTING)


def test_task_count_scales_with_genotype_call_count(spark):
    samples = spark.range(100_000).selectExpr(
        "'A' cohort", "'1' chrom", "'f' fid", "id iid"
    )
    n_tasks_small, n_tasks_large = (
        task_count(
            spark,
            count_aligned_cells(
                spark.range(n).select(lit("A").alias("cohort")), samples
            ),
        )
        for n in (10, 1_000_000)
    )
    assert (
        n_tasks_small == spark.sparkContext.defaultParallelism and n_tasks_large > 300
    )
