"""Spark session configuration tuned for wide genotype rows."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Joins too large to broadcast rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold 100,000 calls and dosages, so use smaller batches and more frequent size checks.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.hadoop.parquet.page.size.row.check.min": "10",
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    # Clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three settings cut planning and codegen overhead across a run's hundreds of small stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("genotally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
