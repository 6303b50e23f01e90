"""Harmonize weights that fail an exact variant ID match, and compare weight lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    min_by,
    posexplode,
    signum,
    size,
    split,
    struct,
    when,
)

from genotally.functions.aggregates import pearson
from genotally.functions.chromosomes import is_autosome
from genotally.functions.text import ascii_upper, is_finite
from genotally.functions.variants import (
    complement,
    has_id,
    is_single_base,
    passes_filter,
)
from genotally.operators.cohorts import cross_join_cohorts
from genotally.operators.genome import Genome
from genotally.operators.normalization import with_normal_form
from genotally.operators.ordering import (
    running_max,
    reverse_running_min,
    name_pairs,
    with_running_aggregates,
)
from genotally.operators.records import RECORD_SITE
from genotally.operators.weights import lines_with_locus
from genotally.runtime.scratch import checkpoint
from genotally.schemas import VARIANT


def normalize_weights(weights: DataFrame, genome: Genome) -> DataFrame:
    """Add `new_variant_id` and `new_effect_allele`, normalized the same way as genotypes.

    `status` is `unchanged` or `rewritten` on success, and `invalid` or `ref_mismatch` on failure.
    The new effect allele is null if the original matches neither allele of the ID.
    """
    ascii_pattern = r"\A\p{ASCII}+\z"
    variants = lines_with_locus(weights.select("variant_id").distinct()).where(
        col("ref_allele").rlike(ascii_pattern) & col("alt_allele").rlike(ascii_pattern)
    )
    effect_allele = ascii_upper("effect_allele")
    new_effect_allele = coalesce(
        when(effect_allele == col("alt_allele"), col("normal.alt_allele")),
        when(effect_allele == col("ref_allele"), col("normal.ref_allele")),
    )
    status = (
        when(col("ref_status").isNull(), "invalid")
        .when(col("ref_status") != "ok", "ref_mismatch")
        .when(col("normal.variant_id") == col("variant_id"), "unchanged")
        .otherwise("rewritten")
    )
    normalized_variants = with_normal_form(checkpoint(variants), genome)
    return weights.join(normalized_variants, "variant_id", "left").select(
        *weights.columns,
        col("normal.variant_id").alias("new_variant_id"),
        new_effect_allele.alias("new_effect_allele"),
        status.alias("status"),
    )


def harmonize_alleles(
    weights: DataFrame, genotypes: DataFrame, samples: DataFrame
) -> DataFrame:
    """Match each SNV weight to each cohort by position and alleles instead of by ID.

    `status` is the first matching orientation among `same`, `swapped`, `flipped` and
    `flipped_swapped`, or `absent` if none matches. `counted_allele` is the effect allele on the
    strand of the matched `record_id`. For an `ambiguous` variant (A/T or C/G), an allele swap is
    indistinguishable from a strand flip.
    """
    ref = col("ref_allele")
    alt = col("alt_allele")
    snv_weights = checkpoint(
        lines_with_locus(weights).where(
            is_single_base(ref)
            & is_single_base(alt)
            & (ref != alt)
            & col("effect_allele").isin(ref, alt)
        )
    )
    orientations = {
        "same": (ref, alt),
        "swapped": (alt, ref),
        "flipped": (complement(ref), complement(alt)),
        "flipped_swapped": (complement(alt), complement(ref)),
    }
    candidate = posexplode(array(*(concat(*pair) for pair in orientations.values())))
    candidates = (
        snv_weights.select(*VARIANT)
        .distinct()
        .select(*VARIANT, candidate.alias("fit", "bases"))
    )
    best_matches = (
        genotypes.where(is_autosome() & (length(ref) == 1) & (length(alt) == 1))
        .select(*RECORD_SITE, ascii_upper(concat(ref, alt)).alias("bases"))
        .join(candidates, ["chrom", "pos", "bases"])
        .groupBy("cohort", *VARIANT)
        .agg(F.min(struct("fit", "record_id")).alias("best"))
    )
    status = get(lit(list(orientations)), "best.fit")
    counted_allele = when(
        status.startswith("flipped"), complement("effect_allele")
    ).when(status.isNotNull(), col("effect_allele"))
    return (
        cross_join_cohorts(snv_weights, samples)
        .join(best_matches, ["cohort", *VARIANT], "left")
        .select(
            "cohort",
            *weights.columns,
            coalesce(status, lit("absent")).alias("status"),
            "best.record_id",
            counted_allele.alias("counted_allele"),
            (ref == complement(alt)).alias("ambiguous"),
        )
    )


def find_nearest_proxies(
    weights: DataFrame, genotypes: DataFrame, samples: DataFrame
) -> DataFrame:
    """Find the nearest passing record for each listed ID with no passing record in a cohort.

    Ties are broken by lowest position, then lowest `record_id`. `pos_difference` is the record's
    position minus the ID's. One ordered scan per shard finds both neighbours at any distance.
    """
    passing = genotypes.where(passes_filter())
    listed = lines_with_locus(weights.select("variant_id").distinct())
    matched = passing.where(has_id()).join(listed, "variant_id", "left_semi")
    unmatched = cross_join_cohorts(
        listed.select("variant_id", "chrom", "pos"), samples
    ).join(
        matched.select("cohort", "variant_id").distinct(),
        ["cohort", "variant_id"],
        "left_anti",
    )
    sites = (
        passing.where(is_autosome())
        .groupBy("cohort", "chrom", "pos")
        .agg(F.min("record_id").alias("record_id"))
    )
    site = when(col("record_id").isNotNull(), struct("pos", "record_id"))
    with_neighbours = with_running_aggregates(
        sites.unionByName(unmatched, allowMissingColumns=True),
        ["cohort", "chrom"],
        ["pos", "variant_id"],
        before=running_max(site),
        after=reverse_running_min(site),
    )
    after_is_nearer = col("after.pos") - col("pos") < col("pos") - col("before.pos")
    nearest = when(after_is_nearer, col("after")).otherwise(coalesce("before", "after"))
    return with_neighbours.where(col("variant_id").isNotNull()).select(
        "cohort",
        "variant_id",
        nearest["record_id"].alias("nearest_record_id"),
        (nearest["pos"] - col("pos")).alias("pos_difference"),
    )


def compute_list_overlap(weights: DataFrame) -> DataFrame:
    """Compute variant overlap and ALT effect concordance for each pair of weight lists.

    Each list is deduplicated to one effect per variant, so the self-join fan-out is bounded by the
    number of lists.
    """
    id_fields = split("variant_id", ":")
    alt_effect = when(col("effect_allele") == get(id_fields, 3), col("beta")).when(
        col("effect_allele") == get(id_fields, 2), -col("beta")
    )
    effects = checkpoint(
        weights.where((size(id_fields) == 4) & is_finite(alt_effect))
        .groupBy(col("list_name").alias("list"), "variant_id")
        .agg(min_by(alt_effect, "line_id"))
    )
    effect_a = col("effect_a")
    effect_b = col("effect_b")
    overlap_stats = (
        effects.toDF("list_a", "variant_id", "effect_a")
        .join(effects.toDF("list_b", "variant_id", "effect_b"), "variant_id")
        .where(col("list_a") < col("list_b"))
        .groupBy("list_a", "list_b")
        .agg(
            count("*").alias("n_shared"),
            count_if(signum(effect_a) * signum(effect_b) > 0).alias("n_same_sign"),
            pearson(effect_a, effect_b).alias("beta_correlation"),
        )
    )
    list_sizes = effects.groupBy("list").count()
    n_union = col("size_a") + col("size_b") - col("n_shared")
    return (
        name_pairs(effects, "list")
        .join(list_sizes.toDF("list_a", "size_a"), "list_a")
        .join(list_sizes.toDF("list_b", "size_b"), "list_b")
        .join(overlap_stats, ["list_a", "list_b"], "left")
        .fillna(0, ["n_shared", "n_same_sign"])
        .withColumn("jaccard", col("n_shared") / n_union)
        .select(
            "list_a", "list_b", "n_shared", "jaccard", "n_same_sign", "beta_correlation"
        )
    )
