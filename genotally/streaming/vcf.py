"""Streaming ingestion of VCF files from a watched folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from genotally.functions.calls import with_call_counts
from genotally.parameters import VerbatimName
from genotally.runtime import storage
from genotally.runtime.jobs import run_concurrently
from genotally.sources.archives import unpack_archive
from genotally.sources.vcf import MULTIALLELIC, VcfFiles
from genotally.streaming.jobs import StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Spark ignores files much older than the newest it has seen, and moving a file preserves its mtime.
_MAX_FILE_AGE = "365000d"


class VcfImportStream(StreamJob):
    """Ingests each file under `watched` exactly once and records the outcome in a ledger table.

    The stream carries only the paths of new files, regardless of their age. Files must appear
    atomically; a name that starts with `_` or `.` marks one that is still being written. Their
    content is read by the batch reader, so a large file is still split across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, watched: str):
        super().__init__(spark, folder)
        self.watched = storage.qualify(watched)
        self.variants = self._table(
            "variants",
            "file_path string, line_no bigint, chrom string, pos bigint, variant_id string, "
            "ref_allele string, alt_allele string, filter_status string, info string, "
            "gt string",
        )
        self.samples = self._table(
            "samples", "file_path string, sample_idx int, fid string, iid string"
        )
        self.rejected = self._table(
            "rejected",
            "file_path string, line_no bigint, reason string, line_text string",
        )
        self._ledger = self._table(
            "ledger",
            "file_path string, status string, n_samples bigint, n_accepted bigint, "
            "n_multiallelic bigint, n_malformed bigint, n_missing_calls bigint",
        )

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Return the file stream for `start`. Files over the limit go to later batches."""
        return self.spark.readStream.load(
            storage.escape_glob(self.watched),
            format="binaryFile",
            schema=_FILE_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("path")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        paths = [VerbatimName(row.path) for row in batch.collect()]
        if not paths:
            return
        vcf = VcfFiles(self.spark, paths, self.watched)
        run_concurrently(
            self.spark,
            [
                partial(self.variants.commit, batch_id, vcf.variants()),
                partial(self.samples.commit, batch_id, vcf.samples()),
                partial(self.rejected.commit, batch_id, vcf.rejected_lines()),
            ],
        )
        self._ledger.commit(batch_id, self._ledger_entries(vcf.files(), batch_id))

    def result(self) -> DataFrame:
        return self._ledger.read()

    def _ledger_entries(self, files: DataFrame, batch_id: int) -> DataFrame:
        accepted_counts = (
            with_call_counts(self.variants.written_by(batch_id))
            .groupBy("file_path")
            .agg(
                count("*").alias("n_accepted"),
                F.sum("n_missing").alias("n_missing_calls"),
            )
        )
        rejected_counts = (
            self.rejected.written_by(batch_id)
            .groupBy("file_path")
            .agg(
                count_if(col("reason") == MULTIALLELIC).alias("n_multiallelic"),
                count_if(col("reason") != MULTIALLELIC).alias("n_malformed"),
            )
        )
        return (
            files.join(accepted_counts, "file_path", "left")
            .join(rejected_counts, "file_path", "left")
            .fillna(0)
            .withColumn(
                "status", when(col("has_header"), "imported").otherwise("no_header")
            )
            .drop("has_header")
        )


def replay_files(
    job: VcfImportStream, lines: DataFrame, n_deliveries: int = 3
) -> DataFrame:
    """Stream the archived files through a job in several deliveries, stopping it after each."""
    folder = unpack_archive(lines)
    names = storage.list_files_recursive(folder)
    for offset in range(min(n_deliveries, len(names))):
        for name in names[offset::n_deliveries]:
            storage.move(f"{folder}/{name}", f"{job.watched}/{name}")
        job.start(job.arrivals()).awaitTermination()
    return job.result()
