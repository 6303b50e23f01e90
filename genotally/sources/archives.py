"""Raw input files archived as a table of lines: `(file_path, line_no, line_text)`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from genotally.runtime.scratch import scratch_folder
from genotally.sinks.files import tsv_files, write_files


def unpack_archive(lines: DataFrame, suffix: str = "") -> str:
    """Extract the files whose path ends in `suffix` to a new scratch folder and return its path."""
    folder = scratch_folder(lines.sparkSession, "files")
    matching_lines = lines.where(col("file_path").endswith(suffix))
    write_files(
        folder, tsv_files(matching_lines, col("file_path"), ["line_no"], ["line_text"])
    )
    return folder
