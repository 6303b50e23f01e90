"""Build exclusion lists directly from variant table files, without reading genotypes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, concat, lit

from genotally.functions.text import remove_suffix
from genotally.operators.conflicts import exclusion_counts, exclusion_list
from genotally.parameters import Names, VerbatimName, require_parameters, split_names
from genotally.runtime import storage
from genotally.runtime.scratch import checkpoint
from genotally.sinks.lists import id_list_files
from genotally.sinks.publishing import publish
from genotally.sources.text import read_text
from genotally.sources.variant_files import read_variant_tables


class DetectionResult(NamedTuple):
    """The output `folder`, each input's `list_file` and `n_excluded`, and the files that failed."""

    folder: str
    summary: DataFrame
    failed_files: DataFrame

    def read_lists(self) -> DataFrame:
        """Read the published exclusion lists as `(file_path, variant_id, id_rank)`."""
        spark = self.summary.sparkSession
        lines = read_text(
            spark, VerbatimName(self.folder), self.folder, suffixes=[".txt"]
        ).lines
        joined = lines.toDF("list_file", "id_rank", "variant_id").join(
            self.summary, "list_file"
        )
        return joined.select("file_path", "variant_id", "id_rank")


def detect_conflicts(
    spark: SparkSession, paths: Names, folder: str, base: str | None = None
) -> DetectionResult:
    """Publish `<name>_exclude.txt` for each `<name>.pvar`, preserving paths relative to `base`.

    Conflicts are resolved independently per file. A file without a header or an INFO column is
    reported as failed and produces no exclusion list.
    """
    require_parameters(paths=paths, folder=folder)
    files = read_variant_tables(
        spark, paths, base or storage.common_folder(split_names(paths))
    )
    has_info = array_contains("column_names", "INFO")
    without_info = files.headers.where(~has_info).select(
        "file_path", lit("no_info_column")
    )
    valid_files = files.headers.where(has_info).select("file_path")
    variants = files.variants.join(valid_files, "file_path", "left_semi").fillna(
        "", ["chrom"]
    )
    excluded = checkpoint(exclusion_list(variants, scope="file_path"))

    list_file = concat(remove_suffix("file_path", ".pvar"), lit("_exclude.txt"))
    tables = publish(
        folder,
        id_list_files(excluded, list_file, valid_files),
        summary=exclusion_counts(excluded, valid_files).withColumn(
            "list_file", list_file
        ),
        failed_files=files.failed_files.union(without_info),
        rejected_lines=files.rejected_lines,
    )
    return DetectionResult(
        storage.qualify(folder), tables["summary"], tables["failed_files"]
    )
