"""Import and scoring jobs for raw VCF deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genotally.functions.variants import canonical_id
from genotally.operators.matching import extract_variants
from genotally.operators.records import filter_passing_autosomes
from genotally.operators.scoring import polygenic_scores
from genotally.parameters import Names, split_names
from genotally.runtime import storage
from genotally.runtime.scratch import checkpoint, scratch_table
from genotally.sinks.publishing import publish
from genotally.sinks.results import person_score_files
from genotally.sources.vcf import VcfFiles
from genotally.sources.vcf_samples import parse_calls


def import_deliveries(
    spark: SparkSession,
    paths: Names,
    folder: str,
    base: str | None = None,
    with_dosages: bool = False,
) -> dict[str, DataFrame]:
    """Publish and return the tables `variants`, `samples`, `rejected_lines` and `failed_files`."""
    vcf = VcfFiles(spark, paths, base)
    variants = vcf.variants(with_dosages)
    return publish(
        folder, variants=variants, samples=vcf.samples(), **_error_reports(vcf)
    )


def score_deliveries(
    spark: SparkSession,
    paths: Names,
    weights: DataFrame,
    folder: str,
    use_dosages: bool = False,
) -> DataFrame:
    """Score each file as a separate cohort and publish `<file_path>/<list_name>.sscore`.

    Passing records are joined to weights on a canonical ID built from position and alleles; the
    VCF ID field is ignored. Genotype calls are parsed only for records that match a weight.
    """
    vcf = VcfFiles(spark, paths, storage.common_folder(split_names(paths)))
    records = filter_passing_autosomes(vcf.records()).withColumns(
        {
            "cohort": col("file_path"),
            "record_id": col("line_no"),
            "variant_id": canonical_id(),
        }
    )
    genotypes = scratch_table(
        parse_calls(extract_variants(records, weights), use_dosages)
    )
    samples = vcf.samples().withColumnRenamed("file_path", "cohort")
    scores = checkpoint(
        polygenic_scores(genotypes, samples, weights, use_dosages=use_dosages)
    )
    publish(folder, person_score_files(scores), **_error_reports(vcf))
    return scores.withColumnRenamed("cohort", "file_path")


def _error_reports(vcf: VcfFiles) -> dict[str, DataFrame]:
    return {"rejected_lines": vcf.rejected_lines(), "failed_files": vcf.failed_files()}
