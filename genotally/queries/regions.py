"""Jobs that combine region sets and join them to variants."""

from pyspark.sql import DataFrame, SparkSession

from genotally.operators.regions import (
    block_coverage,
    filter_near_regions,
    union_regions,
)
from genotally.runtime.scratch import scratch_folder
from genotally.sinks.lists import region_file
from genotally.sinks.publishing import publish
from genotally.sources.tables import read_table, read_tables

INDEL_PADDING = 50


def union_region_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated union of all region sets to one file in genomic order; return it."""
    regions = union_regions(read_table(spark, data_dir, "target_regions"))
    publish(scratch_folder(spark, "regions"), region_file(regions, "combined.bed"))
    return regions


def extract_padded_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records within padded regions, so indels stored at shifted positions are retained."""
    genotypes, regions = read_tables(spark, data_dir, "genotypes", "target_regions")
    return filter_near_regions(genotypes, regions, INDEL_PADDING).select(
        "record_id", "cohort", "chrom", "pos", "variant_id", "distance", "n_regions"
    )


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each set's overlapping regions and report passing sites and cohorts per block."""
    return block_coverage(*read_tables(spark, data_dir, "target_regions", "genotypes"))
