"""Validate a release before starting a run."""

from pyspark.sql import DataFrame, SparkSession

from genotally.analysis.releases import build_shard_inventory
from genotally.operators.cohorts import cohort_table
from genotally.parameters import Names, require_parameters, split_names
from genotally.sources.genome_files import read_genome
from genotally.sources.release import read_release


def check_inputs(
    spark: SparkSession,
    cohorts: Names = None,
    input_pattern: str | None = None,
    genome: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the shard inventory for these `RunSettings` parameters, none of which may be blank.

    Missing shards are included in the inventory, or raise an error if `strict` is set.
    """
    require_parameters(cohorts=cohorts, input_pattern=input_pattern, genome=genome)
    release = read_release(
        spark, input_pattern, cohorts, skip_missing=True, strict=strict
    )
    requested = cohort_table(spark, split_names(cohorts))
    assembly = read_genome(spark, genome)
    return build_shard_inventory(
        requested, release.records, release.samples, assembly, strict
    )
