"""A genotype store: one folder per shard, each with its genotypes and its sample list."""

from functools import partial

from pyspark.sql import DataFrame

from genotally.functions.file_names import escape_name
from genotally.runtime import storage
from genotally.runtime.jobs import run_concurrently, task_count
from genotally.runtime.moves import move_all
from genotally.schemas import SHARD
from genotally.sinks.publishing import OutputFolder
from genotally.sinks.tables import SplitTable, by_shard


def write_store(genotypes: DataFrame, samples: DataFrame, folder: str) -> str:
    """Overwrite the store in `folder` and return the path pattern for reading it back.

    Every shard is written to `<cohort>/chr<chrom>`, even if it has only a sample list.
    """
    folder = storage.qualify(folder)
    staging = storage.WorkFolder(folder, "_staging")
    samples_by_shard = samples.repartition(task_count(samples.sparkSession), *SHARD)
    tables = {
        "genotypes": by_shard(genotypes),
        "shard_samples": SplitTable(samples_by_shard, SHARD, ["sample_idx"]),
    }
    writes = [
        partial(table.write, f"{staging.path}/{name}") for name, table in tables.items()
    ]
    run_concurrently(genotypes.sparkSession, writes)

    move_all(
        {
            path: f"{staging.path}/store/{escape_name(f'{cohort}/chr{chrom}')}/{name}.parquet"
            for name, table in tables.items()
            for (cohort, chrom), path in table.folders(
                f"{staging.path}/{name}", depth=2
            ).items()
        }
    )
    OutputFolder(folder).replace(storage.list_children(f"{staging.path}/store"))
    staging.discard()
    return folder + "/{ancestry}/chr{chr}"
