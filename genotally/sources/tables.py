"""Readers for a folder of `<table>.parquet` tables whose schemas are declared in `schemas`."""

from pyspark.sql import DataFrame, SparkSession

from genotally import schemas
from genotally.operators.genome import Genome
from genotally.runtime import storage

TABLE_TILE_SIZE = 240
"""Number of bases in a full row of `genome_tiles`."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    path = storage.escape_glob(table_path(folder, name))
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_genome_tables(spark: SparkSession, folder: str) -> Genome:
    """Load the genome from the `genome_tiles` and `contig_index` tables."""
    return Genome(
        *read_tables(spark, folder, "genome_tiles", "contig_index"), TABLE_TILE_SIZE
    )
