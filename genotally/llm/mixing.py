"""Mixing sources to target weights with hash-based sampling.

Each document is assigned a hash value. A source whose target is 1.4 times its size contributes every
document once, plus a second copy of those whose hash is below a threshold. The threshold comes from
a histogram of sizes by source and hash bucket, in which only the boundary bucket is refined.
Documents are never sorted, and the sample for a smaller budget is a subset of any larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from genotally.errors import InputError
from genotally.llm.columns import join_lookup, unique_column_name
from genotally.llm.workspace import Workspace, store
from genotally.operators.ordering import (
    reverse_running_sum,
    running_sum,
    with_rank,
    with_running_aggregates,
)
from genotally.runtime.broadcasts import broadcast_if_small

_DRAW_BITS = 60
_BUCKET_BITS = 10


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, null last."""
    sources = documents.select("source").distinct()
    ranked = with_rank(sources, [], [isnull("source"), "source"], "rank")
    index = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, pattern)))[index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each (`doc_id`, `source`, `size`) row for each budget.

    A budget is a multiple of the total size, allocated to sources according to `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed by weight. Adds `source_size` and the arrays `targets` and `copies`, with
    one element per budget. A source's sampled size is within half a document of its target.

    A null source is treated as a separate source, and a null or negative size counts as 0. A source
    without a positive weight or size contributes nothing. Rows with the same `doc_id` (including
    null), source and size are sampled together as one document. Empty input gives empty output. The
    result depends on `seed`, but not on row order or partitioning.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0:
        raise InputError(
            "Give at least one budget, no negative one, and positive max_epochs"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source")
    size = greatest(col("size").cast("long"), lit(0))
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 64 - _DRAW_BITS)
    with Workspace(documents.sparkSession) as workspace:
        hashes = workspace.store(
            documents.select(
                source_key.alias("key"), size.alias("size"), doc_hash.alias("draw")
            )
        )
        sizes = hashes.groupBy("key").agg(F.sum("size").alias("source_size"))
        source_weights = weights.groupBy(source_key.alias("key")).agg(
            F.sum("weight").alias("weight")
        )
        sources = workspace.store(
            sizes.join(source_weights.where(col("weight") > 0), "key", "left")
        )
        thresholds = _compute_sampling_thresholds(
            hashes, _compute_source_targets(sources, budgets, max_epochs), workspace
        )
        rules = sort_array(
            collect_list(struct("budget", "target", "epochs", "threshold"))
        )
        sampling_plan = store(
            thresholds.groupBy("key", "source_size").agg(
                rules["target"].alias("targets"), rules.alias("copies")
            )
        )
    copies = transform(
        "copies", lambda rule: rule.epochs + (doc_hash < rule.threshold).cast("long")
    )
    return join_lookup(documents, source_key, sampling_plan).withColumn(
        "copies", copies
    )


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row `copies` times, dropping rows with zero copies."""
    temp_col = unique_column_name(df, "copy")
    return df.withColumn(
        temp_col, explode(array_repeat(lit(0), copies.cast("int")))
    ).drop(temp_col)


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute each source's `target` per `budget` by water-filling: min(cap, weight * level).

    As the common level rises, sources reach their caps in order of cap / weight. Capping a prefix of
    that order and dividing the remaining budget among the other sources never overestimates the
    level, and is exact for the correct prefix, so the level is the maximum over all prefixes.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    cumulative = with_running_aggregates(
        sources,
        [],
        [cap / weight, "key"],
        caps_so_far=running_sum(when(weight.isNotNull(), cap)),
        weight_left=reverse_running_sum(weight),
    )
    total_size = sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    allocated = col("caps_so_far") - cap
    level_exprs = [
        F.max((budget * total_size - allocated) / col("weight_left"))
        for budget in budgets
    ]
    levels = [
        level or 0.0
        for level in cumulative.where(weight.isNotNull()).agg(*level_exprs).first()
    ]
    return sources.select("*", posexplode(lit(levels)).alias("budget", "level")).select(
        "key",
        "source_size",
        "budget",
        least(cap, zeroifnull(weight) * col("level")).alias("target"),
    )


def _compute_sampling_thresholds(
    hashes: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each target's full `epochs` and the hash `threshold` for sampling the remainder."""
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = greatest(col("target") - epochs * col("source_size"), lit(0.0))
    unresolved = targets.withColumns(
        {"epochs": epochs, "rest": remainder, "prefix": lit(0)}
    )
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = workspace.store(_find_boundary_buckets(hashes, unresolved, shift))
        resolved.append(boundaries.where("is_single"))
        unresolved = boundaries.where(~col("is_single")).select(*unresolved.columns)
        if unresolved.isEmpty():
            break
    round_up = (2 * col("rest") > col("size")).cast("long")
    return reduce(DataFrame.union, resolved).withColumn(
        "threshold", col("draw") + round_up
    )


def _find_boundary_buckets(
    hashes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each target's hash `prefix` into buckets and return the one containing offset `rest`."""
    keys = ["key", "prefix"]
    histogram = (
        hashes.withColumn("prefix", shiftright("draw", shift + _BUCKET_BITS))
        .join(broadcast_if_small(unresolved.select(*keys)), keys, "left_semi")
        .groupBy(*keys, shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("draw"),
            (F.min("draw") == F.max("draw")).alias("is_single"),
        )
    )
    bucket_window = Window.partitionBy(*keys).orderBy("bucket")
    cumulative = histogram.withColumns(
        {
            "before": F.sum("size").over(bucket_window) - col("size"),
            "is_last": lead("bucket").over(bucket_window).isNull(),
        }
    )
    remainder = col("rest") - col("before")
    return (
        cumulative.join(unresolved, keys)
        .where((remainder >= 0) & ((remainder < col("size")) | col("is_last")))
        .withColumns({"prefix": col("bucket"), "rest": remainder})
        .select(*unresolved.columns, "size", "draw", "is_single")
    )
