"""Apply revisions to published weights. The latest valid revision of each weight takes effect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, when

from genotally.operators.ordering import first_row_per_group
from genotally.operators.weights import is_valid_weight, has_weight_key, usable_weights
from genotally.schemas import WEIGHT

WEIGHT_STATE_SCHEMA = (
    "list_name string, variant_id string, effect_allele string, beta double, "
    "revised_at timestamp, revision_id bigint"
)
"""A weight and the revision that produced it, if any. A dropped weight is kept as a tombstone with
a null beta, so that an older, late-arriving `set` cannot restore it."""


def revision_rejection_reason() -> Column:
    """Return the rejection reason (`no_weight`, `unknown_kind` or `bad_beta`), or null if valid."""
    kind = coalesce("change_kind", lit(""))
    return (
        when(~has_weight_key(), "no_weight")
        .when(~kind.isin("set", "drop"), "unknown_kind")
        .when((kind == "set") & ~is_valid_weight(), "bad_beta")
    )


def initial_states(weights: DataFrame) -> DataFrame:
    """Convert the usable weights to `WEIGHT_STATE_SCHEMA` rows."""
    return usable_weights(weights).select(
        *WEIGHT,
        "beta",
        lit(None).cast("timestamp").alias("revised_at"),
        lit(None).cast("long").alias("revision_id"),
    )


def revised_states(revisions: DataFrame) -> DataFrame:
    """Convert the valid revisions to `WEIGHT_STATE_SCHEMA` rows."""
    beta = when(col("change_kind") == "set", col("beta")).alias("beta")
    valid_revisions = revisions.where(revision_rejection_reason().isNull())
    return valid_revisions.select(*WEIGHT, beta, "revised_at", "revision_id")


def latest_states(states: DataFrame) -> DataFrame:
    """Return each weight's latest row by `revised_at`, breaking ties by highest `revision_id`."""
    newest_first = [desc_nulls_last("revised_at"), desc_nulls_last("revision_id")]
    return first_row_per_group(states, WEIGHT, newest_first)


def active_weights(states: DataFrame) -> DataFrame:
    """Return the weights that are not dropped, each with its `revision_id` (null if unrevised)."""
    return states.where(col("beta").isNotNull()).select(*WEIGHT, "beta", "revision_id")


def apply_revisions(weights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the active weights after all revisions, regardless of arrival order or duplicates."""
    states = initial_states(weights).union(revised_states(revisions))
    return active_weights(latest_states(states))
