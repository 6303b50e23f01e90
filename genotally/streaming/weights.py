"""Merge a stream of revisions into the published weights."""

from pyspark.sql import DataFrame, SparkSession

from genotally import schemas
from genotally.operators.revisions import (
    WEIGHT_STATE_SCHEMA,
    initial_states,
    latest_states,
    active_weights,
    revised_states,
    revision_rejection_reason,
)
from genotally.streaming.jobs import StreamJob


class RevisionStream(StreamJob):
    """Maintains the result of `apply_revisions` for `weights` and all revisions received so far."""

    def __init__(self, spark: SparkSession, folder: str, weights: DataFrame):
        super().__init__(spark, folder)
        self._states = self._table("weights", WEIGHT_STATE_SCHEMA, schemas.WEIGHT)
        self._rejected = self._table(
            "rejected", f"{schemas.WEIGHT_REVISIONS}, reason string"
        )
        self._states.commit(-1, initial_states(weights))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("reason", revision_rejection_reason())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._rejected.commit(batch_id, batch.dropna(subset="reason"))
        revised = revised_states(batch)
        current = self._states.read(batch_id, matching=revised.select(*schemas.WEIGHT))
        self._states.commit(batch_id, latest_states(current.unionByName(revised)))

    def result(self) -> DataFrame:
        return active_weights(self._states.read())

    def rejected(self) -> DataFrame:
        """Return the rejected revisions, each with its `reason`."""
        return self._rejected.read()
