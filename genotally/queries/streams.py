"""Streaming jobs that replay a full table in several batches, stopping the stream after each."""

from pyspark.sql import DataFrame, SparkSession

from genotally.queries.common import read_scoring_tables, variant_listing
from genotally.runtime.scratch import scratch_folder
from genotally.sources.tables import read_table, read_tables
from genotally.streaming.genotypes import (
    DeliveryMonitor,
    ExclusionStream,
    ScoreStream,
    SliceStream,
)
from genotally.streaming.jobs import replay
from genotally.streaming.vcf import VcfImportStream, replay_files
from genotally.streaming.weights import RevisionStream


def stream_slice_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter incoming records to the target regions, keeping the first passing record per ID."""
    genotypes, regions = read_tables(spark, data_dir, "genotypes", "target_regions")
    job = SliceStream(spark, scratch_folder(spark, "slices"), regions)
    return variant_listing(replay(job, genotypes))


def stream_exclusion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exclusion lists, retracting entries when a site's preferred record changes."""
    variants = read_table(spark, data_dir, "genotypes").drop("gt", "ds")
    return replay(ExclusionStream(spark, scratch_folder(spark, "exclusions")), variants)


def stream_running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each person's scores incrementally, without rescoring earlier batches."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    job = ScoreStream(spark, scratch_folder(spark, "scores"), samples, weights)
    return replay(job, genotypes.drop("ds"))


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, failed filters, imputed rows and missing calls by cohort and hour."""
    genotypes = read_table(spark, data_dir, "genotypes").drop("ds")
    return replay(DeliveryMonitor(spark, scratch_folder(spark, "monitor")), genotypes)


def stream_import_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each VCF file once as it arrives in a watched folder; return the import log."""
    job = VcfImportStream(
        spark, scratch_folder(spark, "imports"), scratch_folder(spark, "watched")
    )
    return replay_files(job, read_table(spark, data_dir, "vcf_lines"))


def stream_weight_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming revisions into the score sets, keeping the latest revision of each weight."""
    weights, revisions = read_tables(
        spark, data_dir, "weight_lists", "weight_revisions"
    )
    return replay(
        RevisionStream(spark, scratch_folder(spark, "weights"), weights), revisions
    )
