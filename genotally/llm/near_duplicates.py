"""Near-duplicate document clustering with bottom-k MinHash sketches.

1. Shingles are hashed with a single function, and a set's sketch retains the k smallest values
   (Broder, "On the Resemblance and Containment of Documents", 1997). Equal sets are deduplicated.
2. An inverted index of the retained values finds overlapping sketches. Similar sets must share one
   of their rarest values, so only those posting lists are built (prefix filtering).
3. Candidate pairs are filtered by the similarity estimated from the sketch of their union.
4. The remaining pairs are verified with the exact Jaccard similarity of the full sets.

A posting list is not expanded into all pairs. Its members are compared with one pivot, and later
passes compare only members that are still unconnected, so a large cluster costs one pair per
duplicate. Documents just below the threshold would each be compared with the whole cluster, because
a sketch is too coarse to rule them out. Members of long lists that are unresolved after the first
pivot are therefore reindexed with sketches that retain every value, which give exact bounds.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from genotally.analysis.graphs import connected_components_from_table
from genotally.errors import InputError
from genotally.llm.columns import join_lookup, document_key
from genotally.llm.shingles import count_shared_shingles, compute_sketch
from genotally.llm.workspace import Workspace, store
from genotally.runtime.barriers import compute_once
from genotally.runtime.broadcasts import broadcast_if_small, lookup_table

_MAX_COARSE_LIST_LENGTH = 16
_UNBOUNDED_SKETCH_SIZE = 2**31 - 1
_PIVOT_GROWTH_FACTOR = 1024
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. A pair is pruned only when its sketch overlap falls short by `margin` standard
    deviations. With the defaults, the false negative rate is under one in a million at the
    threshold, far lower for more similar pairs, and zero when both sets fit in their sketches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    margin: float = 5.75

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and min(self.shingle_words, self.sketch_size) >= 1
        ):
            raise InputError(
                "The threshold must lie in (0, 1], and both sizes be at least 1"
            )

    def fewest_sampled(
        self, n_shared: Column, size: Column, n_sampled: Column | None = None
    ) -> Column:
        """Return a lower confidence bound on shared values in a sketch or a sample of `n_sampled`."""
        n_sampled = (
            least(size, lit(self.sketch_size)) if n_sampled is None else n_sampled
        )
        p_shared = least(n_shared / size, lit(1.0))
        variance = (
            n_sampled
            * p_shared
            * (1 - p_shared)
            * greatest(1 - n_sampled / size, lit(0.0))
        )
        return n_sampled * p_shared - self.margin * sqrt(variance) - _ROUNDING_TOLERANCE

    def least_intersection(self, sum_of_sizes: Column) -> Column:
        """Return the minimum intersection size for two sets to meet the threshold."""
        return sum_of_sizes * self.threshold / (1 + self.threshold)

    def is_reached(self, intersection: Column, union: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by full-text similarity, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` marks the
    row with that id. A `text` that is null or has no words matches nothing.

    Rows are keyed by id and text, so duplicate rows get the same result and are kept or dropped
    together. Rows with a null id can match, but `component_id` is null only if the component has no
    other id. Empty input gives empty output.
    """
    sketch = compute_sketch("text", similarity.shingle_words, similarity.sketch_size)
    texts = documents.select(document_key().alias("key"), "doc_id", "text")
    with Workspace(documents.sparkSession) as workspace:
        sketches = workspace.store(
            texts.select("key", "doc_id", sketch.alias("set")).select(
                "key", "doc_id", "set.*"
            )
        )
        sets = workspace.store(
            sketches.where(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("least_id"),
                any_value("key").alias("key"),
                any_value("sketch").alias("sketch"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _find_components(sets, texts.drop("doc_id"), similarity, workspace)
        canonical_ids = workspace.store(
            sets.join(roots, "node")
            .groupBy("root")
            .agg(F.min("least_id").alias("leader"))
        )
        labelled_sets = sets.join(roots, "node", "left").join(
            broadcast_if_small(canonical_ids), "root", "left"
        )
        groups = store(
            sketches.select("key", "doc_id", "size", "digest")
            .distinct()
            .join(
                labelled_sets.select("digest", "least_id", "leader"), "digest", "left"
            )
            .select(
                "key",
                col("size").alias("n_shingles"),
                coalesce("leader", "least_id", "doc_id").alias("component_id"),
            )
        )
    grouped = join_lookup(documents, document_key(), groups)
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _find_components(
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the component `root` of each `node` that has at least one edge.

    Each pass compares a posting list's pivots with its members from other components, then removes
    the pivots. A list is resolved once a single component remains, so no relevant pair is skipped.
    """
    postings = workspace.store(_build_postings(sets, similarity, workspace))
    unresolved = _with_pivots(postings.withColumn("root", col("node")), 1, workspace)
    if unresolved is None:
        return postings.select("node", col("node").alias("root")).limit(0)
    # Only sets that appear in an unresolved posting list are needed from here on.
    sets = workspace.store(
        sets.join(lookup_table(unresolved.select("node").distinct()), "node")
    )
    texts = workspace.store(
        join_lookup(texts, col("key"), sets.select("key", "node"), "inner")
    )
    edges = []
    while unresolved is not None:
        candidates = workspace.store(
            _likely(_find_candidate_pairs(unresolved, similarity), sets, similarity)
        )
        edges.append(
            workspace.store(_verify_pairs(candidates, texts, similarity, workspace))
        )
        components = connected_components_from_table(reduce(DataFrame.union, edges))
        roots = broadcast_if_small(workspace.store(components))
        remaining = unresolved.where(~col("is_pivot")).select(postings.columns)
        if len(edges) == 1:
            remaining = _refine_long_lists(
                remaining, roots, texts, similarity, workspace
            )
        unresolved = _with_pivots(
            _with_roots(remaining, roots), _PIVOT_GROWTH_FACTOR ** len(edges), workspace
        )
    return roots


def _with_roots(postings: DataFrame, roots: DataFrame) -> DataFrame:
    return postings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _with_pivots(
    postings: DataFrame, n_pivots: int, workspace: Workspace
) -> DataFrame | None:
    """Return the postings of unresolved lists with an `is_pivot` flag, or None if there are none."""
    unresolved_lists = workspace.store(_get_unresolved_lists(postings))
    if unresolved_lists.isEmpty():
        return None
    entries = postings.join(broadcast_if_small(unresolved_lists), "value")
    return workspace.store(entries.select(*postings.columns, _is_pivot(n_pivots)))


def _refine_long_lists(
    postings: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Rebuild long unresolved posting lists from the full shingle sets of their members."""
    unresolved_lists = _get_unresolved_lists(_with_roots(postings, roots))
    long_lists = workspace.store(unresolved_lists.where("is_long").select("value"))
    if long_lists.isEmpty():
        return postings
    long_lists = broadcast_if_small(long_lists)
    exact = replace(similarity, sketch_size=_UNBOUNDED_SKETCH_SIZE)
    member_texts = _get_node_texts(postings.join(long_lists, "value"), texts)
    full_sketches = member_texts.withColumn(
        "set", compute_sketch("text", exact.shingle_words, exact.sketch_size)
    )
    sets = workspace.store(full_sketches.select("node", "set.size", "set.sketch"))
    exact_postings = workspace.store(_build_postings(sets, exact, workspace))
    # Rehash so the new lists do not collide with short lists that have the same values.
    rehashed = exact_postings.withColumn("value", xxhash64("value"))
    return postings.join(long_lists, "value", "left_anti").unionByName(rehashed)


def _build_postings(
    sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build the inverted index postings: `value`, `node`, `size`, `n_retained` and `n_left`.

    All sketches use the same value order, rarest first. `n_left` counts a sketch's values from the
    current one onward, which bounds its overlap with any sketch that shares no rarer value. Postings
    whose bound is too low for any match are dropped, as are values that occur in only one sketch.
    """
    sketch_values = sets.select("node", "size", explode("sketch").alias("value"))
    frequencies = workspace.store(
        sketch_values.groupBy("value").count().where(col("count") > 1)
    )
    by_frequency_desc = sort_array(collect_list(struct("count", "value")), asc=False)
    size = col("size")
    min_overlap_with_smaller = similarity.fewest_sampled(
        size * similarity.threshold, size
    )
    min_overlap_with_larger = similarity.fewest_sampled(
        size, size / similarity.threshold
    )
    return (
        sketch_values.join(frequencies, "value")
        .groupBy("node", "size")
        .agg(by_frequency_desc["value"].alias("values"))
        .withColumn("needed", least(min_overlap_with_smaller, min_overlap_with_larger))
        .where(F.size("values") >= col("needed"))
        .select("node", "size", "needed", posexplode("values").alias("place", "value"))
        .withColumn("n_left", col("place") + 1)
        .where(col("n_left") >= col("needed"))
        .withColumn("n_retained", least("size", lit(similarity.sketch_size)))
        .select("value", "node", "size", "n_retained", "n_left")
    )


def _get_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components.

    `largest` is the root of the largest component and `n_outside` counts the other members. `centre`
    is the member with the fewest rarer values, which among edited copies is the original.
    """
    per_component = postings.groupBy("value", "root").agg(
        count("*").alias("n"), F.max(struct("n_left", "node")).alias("best")
    )
    list_stats = per_component.groupBy("value").agg(
        F.max("best")["node"].alias("centre"),
        F.max(struct("n", "root"))["root"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        (F.sum("n") > _MAX_COARSE_LIST_LENGTH).alias("is_long"),
    )
    return list_stats.where(col("n_outside") > 0)


def _is_pivot(n_pivots: int) -> Column:
    """Flag a list's centre if `n_pivots` is 1, else about `n_pivots` outside its largest component."""
    if n_pivots == 1:
        return (col("node") == col("centre")).alias("is_pivot")
    uniform_hash = pmod(xxhash64("node"), lit(2**40)) / 2**40
    is_sampled = uniform_hash * col("n_outside") < float(n_pivots)
    return ((col("root") != col("largest")) & is_sampled).alias("is_pivot")


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one `text` for each distinct `node` in `nodes`, dropping duplicate rows."""
    node_ids = lookup_table(nodes.select("node").distinct())
    return texts.join(node_ids, "node").select("node", "text").dropDuplicates(["node"])


def _alias_pair_side(rows: DataFrame, name: str) -> DataFrame:
    """Alias one side of a pair: rename `node` to `name` and suffix the other columns with it."""
    return rows.toDF(*(name if c == "node" else f"{c}_{name}" for c in rows.columns))


def _find_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each pivot `b` with unconnected members `a` that pass the size and overlap filters."""
    smaller = least("size_a", "size_b")
    larger = greatest("size_a", "size_b")
    min_intersection = similarity.least_intersection(smaller + larger)
    min_overlap = similarity.fewest_sampled(
        min_intersection, larger, greatest("n_retained_a", "n_retained_b")
    )
    return (
        _alias_pair_side(postings, "a")
        .join(
            _alias_pair_side(postings.where("is_pivot"), "b"),
            col("value_a") == col("value_b"),
        )
        .where(col("root_a") != col("root_b"))
        .where(~col("is_pivot_a") | (col("a") < col("b")))
        .where(
            similarity.is_reached(smaller, larger)
            & (least("n_left_a", "n_left_b") >= min_overlap)
        )
        .select("a", "b")
        .distinct()
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    return pairs.join(_alias_pair_side(attributes, "a"), "a").join(
        _alias_pair_side(attributes, "b"), "b"
    )


def _likely(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter pairs by the similarity estimated from their union sketch, and add their set sizes."""
    total_size = col("size_a") + col("size_b")
    min_intersection = similarity.least_intersection(total_size)
    # The two sketches cover every value of the union up to the lowest cutoff of a truncated sketch.
    cutoffs = [
        when(
            col(f"size_{side}") > similarity.sketch_size,
            element_at(f"sketch_{side}", -1),
        )
        for side in "ab"
    ]
    union_cutoff = least(*cutoffs, lit(2**63 - 1))
    union_sketch = F.filter(
        array_union("sketch_a", "sketch_b"), lambda v: v <= union_cutoff
    )
    estimated = compute_once(
        _join_pair_attributes(pairs, sets.select("node", "size", "sketch")),
        n_drawn=F.size(union_sketch),
        n_agreeing=F.size(array_intersect("sketch_a", "sketch_b")),
    )
    min_overlap = similarity.fewest_sampled(
        min_intersection, total_size - min_intersection, col("n_drawn")
    )
    return estimated.where(col("n_agreeing") >= min_overlap).select(
        "a", "b", "size_a", "size_b"
    )


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    nodes = pairs.select(explode(array("a", "b")).alias("node"))
    n_shared = col("shared")
    total_size = col("size_a") + col("size_b")
    return (
        _join_pair_attributes(pairs, workspace.store(_get_node_texts(nodes, texts)))
        .withColumn(
            "shared",
            count_shared_shingles("text_a", "text_b", similarity.shingle_words),
        )
        .where(similarity.is_reached(n_shared, total_size - n_shared))
        .select("a", "b")
    )
