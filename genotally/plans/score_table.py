"""A published score table that is updated incrementally when its weights change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from genotally import schemas
from genotally.errors import InputError
from genotally.operators.scoring import SCORE_KEY, polygenic_scores
from genotally.operators.weights import usable_weights
from genotally.runtime import storage
from genotally.runtime.scratch import checkpoint
from genotally.sinks.publishing import OutputFolder, publish

_WEIGHT_VALUE_COLUMNS = [*schemas.WEIGHT, "beta"]


@dataclass(frozen=True)
class ScoreTable:
    """Manages the `scores` and `weights` tables in `folder` for one set of genotypes."""

    folder: str
    genotypes: DataFrame
    samples: DataFrame

    def create(self, weights: DataFrame) -> None:
        """Compute and publish all scores, overwriting any existing output."""
        scores = polygenic_scores(self.genotypes, self.samples, weights)
        publish(
            self.folder,
            scores=scores,
            weights=usable_weights(weights).select(_WEIGHT_VALUE_COLUMNS),
        )

    def scores(self) -> DataFrame:
        """Read the published scores."""
        return self._read("scores", schemas.SCORES)

    def update(self, weights: DataFrame) -> DataFrame:
        """Update the scores to match `weights`, which must have one row per weight.

        Only lists that differ from the published ones are rescored. Each is fully recomputed, so
        an incorrect earlier beta leaves no residual error. Scores with no remaining weights are
        deleted, and the write is skipped if nothing changed. Returns each person's old and new
        `score_sum` and `denom`, with nulls where the old or new score does not exist.
        """
        old_scores = checkpoint(self.scores())
        new_weights = checkpoint(weights.select(_WEIGHT_VALUE_COLUMNS))
        old_weights = self._read("weights", schemas.WEIGHT_LISTS).select(
            _WEIGHT_VALUE_COLUMNS
        )
        changed_lists = checkpoint(
            new_weights.union(old_weights)
            .groupBy(_WEIGHT_VALUE_COLUMNS)
            .count()
            .where(col("count") == 1)
            .select("list_name")
            .distinct()
        )
        new_scores = old_scores
        if not changed_lists.isEmpty():
            weight_lines = new_weights.withColumn("line_id", lit(0))
            revised_weights = weight_lines.join(changed_lists, "list_name", "left_semi")
            scores = polygenic_scores(
                self.genotypes, self.samples, revised_weights
            ).select(old_scores.columns)
            scores = scores.unionByName(
                old_scores.join(changed_lists, "list_name", "left_anti")
            )
            new_scores = publish(self.folder, scores=scores, weights=new_weights)[
                "scores"
            ]
        return _prefix_score_columns(old_scores, "old").join(
            _prefix_score_columns(new_scores, "new"), list(SCORE_KEY), "full"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        if OutputFolder(self.folder).record() is None:
            raise InputError(f"No finished score table in {self.folder}")
        path = storage.escape_glob(f"{self.folder}/{table}.parquet")
        return self.genotypes.sparkSession.read.schema(schema).parquet(path)


def _prefix_score_columns(scores: DataFrame, prefix: str) -> DataFrame:
    return scores.select(
        *SCORE_KEY,
        *(col(name).alias(f"{prefix}_{name}") for name in ("score_sum", "denom")),
    )
