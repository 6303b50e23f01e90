"""File import and export jobs. Raw files are first unpacked from a table of text lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_extract

from genotally.functions.packed import count_dosages
from genotally.plans.deliveries import import_deliveries
from genotally.plans.detect import detect_conflicts
from genotally.plans.exports import export_filesets, export_vcf_shards
from genotally.queries.common import artifact_folder, variant_listing, with_calls_text
from genotally.runtime.broadcasts import broadcast_if_small
from genotally.runtime.scratch import scratch_folder
from genotally.schemas import SHARD
from genotally.sinks.publishing import publish
from genotally.sinks.store import write_store
from genotally.sources.archives import unpack_archive
from genotally.sources.filesets import describe_filesets, read_filesets
from genotally.sources.genome_files import (
    read_contig_index,
    read_fasta,
    unindexed_assemblies,
)
from genotally.sources.region_files import read_regions
from genotally.sources.release import read_release
from genotally.sources.sample_files import read_sample_tables
from genotally.sources.shards import Release, ShardPaths
from genotally.sources.tables import read_table, read_tables
from genotally.sources.text import read_text
from genotally.sources.variant_files import read_variant_tables
from genotally.sources.vcf import VcfFiles
from genotally.sources.weight_files import read_score_sets, read_weight_tables


def read_score_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all score file lines into named score sets, flagging invalid lines."""
    folder = _unpack_text_files(spark, data_dir, ".score")
    files = read_score_sets(spark, [folder], folder)
    _write_reports(spark, output, failed_files=files.failed_files)
    return files.weights.drop("file_path")


def read_wide_weight_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the study tables, unpivoting each beta column into a separate score set."""
    folder = _unpack_text_files(spark, data_dir, ".tsv")
    files = read_weight_tables(spark, [folder], folder)
    _write_reports(
        spark,
        output,
        rejected_lines=files.rejected_lines,
        failed_files=files.failed_files,
    )
    return files.weights


def read_region_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the BED files as closed intervals, flagging invalid lines."""
    folder = _unpack_text_files(spark, data_dir, ".bed")
    return read_regions(spark, [folder], folder)


def read_variant_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the variant tables, parsing each file according to its own header."""
    folder = _unpack_text_files(spark, data_dir, ".pvar")
    files = read_variant_tables(spark, [folder], folder)
    _write_reports(
        spark,
        output,
        rejected_lines=files.rejected_lines,
        failed_files=files.failed_files,
    )
    return files.variants


def detect_duplicates_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each variant table's typed-versus-imputed exclusion list; return the lists."""
    folder = _unpack_text_files(spark, data_dir, ".pvar")
    return detect_conflicts(
        spark, [folder], scratch_folder(spark, "exclusions")
    ).read_lists()


def read_sample_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the sample tables, including each sample's column index in the genotype matrix."""
    folder = _unpack_text_files(spark, data_dir, ".psam")
    files = read_sample_tables(spark, [folder], folder)
    _write_reports(
        spark,
        output,
        doubtful_samples=files.doubtful_samples,
        failed_files=files.failed_files,
    )
    return files.samples


def read_fasta_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the FASTA assemblies to a table of sequence tiles for base lookups and return it."""
    folder = _unpack_text_files(spark, data_dir, ".fa")
    tiles = read_fasta(spark, [folder], folder)
    return publish(scratch_folder(spark, "genome"), tiles=tiles)["tiles"]


def read_contig_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the FASTA indexes in order, flagging genomes whose contigs need the `chr` prefix."""
    folder = _unpack_text_files(spark, data_dir, ".fai")
    files = read_contig_index(spark, [folder], folder)
    unindexed = unindexed_assemblies(read_table(spark, data_dir, "text_lines"))
    _write_reports(
        spark,
        output,
        rejected_lines=files.rejected_lines,
        unindexed_assemblies=unindexed,
    )
    return files.contigs


def import_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the VCF deliveries as tables of variants and samples; return the variants."""
    folder = unpack_archive(read_table(spark, data_dir, "vcf_lines"))
    tables = import_deliveries(
        spark, [folder], scratch_folder(spark, "imported"), folder
    )
    return with_calls_text(tables["variants"]).drop("info")


def split_multiallelic_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split VCF records into one row per ALT allele, the format all other jobs expect."""
    folder = unpack_archive(read_table(spark, data_dir, "vcf_lines"))
    id_cols = [
        "file_path",
        "line_no",
        "alt_index",
        "chrom",
        "pos",
        "ref_allele",
        "alt_allele",
    ]
    variants = VcfFiles(spark, [folder], folder).split_variants()
    return with_calls_text(variants).select(*id_cols, "calls")


def export_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each shard as a VCF file, then read back its header line and records."""
    folder = scratch_folder(spark, "vcf")
    export_vcf_shards(
        *read_tables(spark, data_dir, "genotypes", "shard_samples"), folder
    )
    text = read_text(
        spark, [folder], folder, header_starts=["#CHROM"], suffixes=[".vcf"]
    )
    cohort, chrom = (
        regexp_extract("file_path", r"(.*)/chr(.*)\.vcf", group) for group in (1, 2)
    )
    files = text.files.select(
        "file_path", "header_no", cohort.alias("cohort"), chrom.alias("chrom")
    )
    line_rank = (col("line_no") - col("header_no")).alias("line_rank")
    lines = text.lines.join(broadcast_if_small(files), "file_path")
    return lines.select(*SHARD, line_rank, "line_text").where(col("line_rank") >= 0)


def scan_genotype_store(
    spark: SparkSession, data_dir: str, cohorts: str = "ALD,KEL"
) -> DataFrame:
    """Write genotypes partitioned by shard, then read autosomes for `cohorts` by path pattern."""
    tables = read_tables(spark, data_dir, "genotypes", "shard_samples")
    release = read_release(
        spark, write_store(*tables, scratch_folder(spark, "store")), cohorts
    )
    return _release_listing(release)


def write_binary_filesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each shard as a binary fileset and return the metadata read from the written files."""
    return describe_filesets(_export_filesets(spark, data_dir))


def read_binary_filesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all shards as binary filesets, then read back their rows."""
    return _release_listing(read_filesets(_export_filesets(spark, data_dir)))


def _unpack_text_files(spark: SparkSession, data_dir: str, suffix: str) -> str:
    return unpack_archive(read_table(spark, data_dir, "text_lines"), suffix)


def _write_reports(
    spark: SparkSession, output: str | None, **reports: DataFrame
) -> None:
    folder = artifact_folder(spark, output, "reports")
    publish(folder, **reports)
    logging.getLogger(__name__).info("Wrote %s to %s", " and ".join(reports), folder)


def _export_filesets(spark: SparkSession, data_dir: str) -> ShardPaths:
    genotypes, samples = read_tables(spark, data_dir, "genotypes", "shard_samples")
    pattern = export_filesets(genotypes, samples, scratch_folder(spark, "filesets"))
    return ShardPaths.of(spark, pattern, samples.select(*SHARD).distinct().collect())


def _release_listing(release: Release) -> DataFrame:
    sample_counts = release.samples.groupBy(*SHARD).agg(
        count("*").cast("int").alias("n_samples")
    )
    n_dosages = count_dosages("ds").alias("n_dosages")
    genotypes = release.genotypes.join(broadcast_if_small(sample_counts), list(SHARD))
    listing = variant_listing(
        genotypes, "filter_status", "info", n_dosages, "n_samples"
    )
    return listing.select(
        *listing.drop("n_dosages", "n_samples").columns, "n_dosages", "n_samples"
    )
