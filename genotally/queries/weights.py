"""Queries that prepare, validate and compare weight lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from genotally.analysis import harmonization
from genotally.functions.chromosomes import chrom_rank
from genotally.functions.text import file_stem, split_on_tabs
from genotally.operators.ordering import with_rank
from genotally.operators.weights import (
    deduplicate_loci,
    parse_ids,
    require_unique_set_names,
)
from genotally.plans.prepare import prepare_weight_files, prepare_weights
from genotally.queries.common import read_all_score_sets, read_scoring_tables
from genotally.runtime.jobs import run_concurrently
from genotally.runtime.scratch import scratch_folder
from genotally.sinks.lists import score_files
from genotally.sinks.publishing import publish
from genotally.sources.archives import unpack_archive
from genotally.sources.tables import read_genome_tables, read_table
from genotally.sources.text import read_text


def prepare_variant_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write score and region files for all score sets and return the combined regions."""
    prepared = prepare_weights(
        read_all_score_sets(spark, data_dir), scratch_folder(spark, "prepared")
    )
    fields = split_on_tabs("line_text")
    return read_text(spark, [prepared.regions]).lines.select(
        fields[0].cast("int").alias("chrom"),
        fields[1].cast("long").alias("start_pos"),
        fields[2].cast("long").alias("end_pos"),
        col("line_no").alias("region_rank"),
    )


def prepare_variant_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw list files and study tables and return line and locus counts per file."""
    archive = read_table(spark, data_dir, "text_lines")
    unpack_actions = [
        partial(unpack_archive, archive, suffix) for suffix in (".score", ".tsv")
    ]
    lists_path, tables_path = run_concurrently(spark, unpack_actions)
    prepared = prepare_weight_files(
        spark, scratch_folder(spark, "prepared"), [lists_path], [tables_path]
    )
    return prepared.summary.withColumnRenamed("source", "file_path")


def write_score_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each score set to a score file, then read back and return the parsed lines."""
    weights = read_all_score_sets(spark, data_dir)
    folder = scratch_folder(spark, "scores")
    require_unique_set_names(weights)
    publish(folder, score_files(weights))
    variant_id, effect_allele, beta = (
        nullif(split_on_tabs("line_text")[index], lit("")) for index in range(3)
    )
    return read_text(spark, [folder]).lines.select(
        file_stem("file_path", ".score").alias("list_name"),
        "line_no",
        variant_id.alias("variant_id"),
        effect_allele.alias("effect_allele"),
        beta.cast("double").alias("beta"),
    )


def parse_variant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse variant IDs into chromosome, position and alleles; `status` explains any failure."""
    return parse_ids(read_table(spark, data_dir, "weight_lists")).select(
        "line_id",
        "list_name",
        "chrom",
        chrom_rank().alias("chrom_rank"),
        "pos",
        "ref_allele",
        "alt_allele",
        col("id_status").alias("status"),
    )


def dedup_list_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line per list and locus, ranked in input order, with its duplicate count."""
    loci = deduplicate_loci(read_table(spark, data_dir, "weight_lists")).withColumn(
        "chrom", chrom_rank()
    )
    return with_rank(loci, ["list_name"], ["first_line_id"], "locus_rank")


def count_duplicate_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct loci and the lines with a duplicate locus in each list."""
    return (
        deduplicate_loci(read_table(spark, data_dir, "weight_lists"))
        .groupBy("list_name")
        .agg(count("*").alias("n_loci"), F.sum("n_duplicates").alias("n_duplicates"))
    )


def normalize_weight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and left-align weight variants the same way as genotypes, so that indels match."""
    weights = read_table(spark, data_dir, "weight_lists")
    genome = read_genome_tables(spark, data_dir)
    return harmonization.normalize_weights(weights, genome).select(
        "line_id", "list_name", "new_variant_id", "new_effect_allele", "beta", "status"
    )


def harmonize_weight_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match SNV weights to genotypes by position, allowing allele swaps and strand flips."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    return harmonization.harmonize_alleles(weights, genotypes, samples).select(
        "cohort", "line_id", "status", "record_id", "counted_allele", "ambiguous"
    )


def nearest_variant_for_absent_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest passing variant as a proxy for each listed variant missing from a cohort."""
    genotypes, samples, weights = read_scoring_tables(spark, data_dir)
    return harmonization.find_nearest_proxies(weights, genotypes, samples)


def weight_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variant overlap and effect concordance for each pair of lists."""
    return harmonization.compute_list_overlap(
        read_table(spark, data_dir, "weight_lists")
    )
