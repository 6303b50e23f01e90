"""Genotype concordance checks for duplicate records of the same variant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    conv,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from genotally.functions.packed import (
    CALLED_GENOTYPES,
    count_where,
    cross_counts,
    pack_genotypes,
)
from genotally.functions.text import ascii_upper
from genotally.functions.variants import is_imputed
from genotally.operators.conflicts import find_conflicting_sites
from genotally.operators.genome import Genome
from genotally.operators.normalization import with_normal_form
from genotally.operators.records import RECORD_SITE, with_calls
from genotally.runtime.broadcasts import lookup_table
from genotally.runtime.scratch import checkpoint
from genotally.schemas import RECORD, VARIANT

_ROWS_PER_SALT = 256
_CALLS_PER_WORD = 20


def compute_imputation_concordance(genotypes: DataFrame) -> DataFrame:
    """Compute genotype concordance for each pair of imputed and typed rows of the same variant.

    Rows are matched on site and alleles, which may be `swapped`. `n_compared` counts the samples
    called in both rows, and `n_agree` those whose calls match after accounting for a swap. Both
    sides of the join are salted to spread skewed sites across tasks.
    """
    site_keys = ["cohort", "chrom", "pos"]
    ref = ascii_upper("ref_allele")
    alt = ascii_upper("alt_allele")
    rows = checkpoint(
        pack_genotypes(
            genotypes.join(lookup_table(find_conflicting_sites(genotypes)), site_keys)
        ).select(
            *site_keys,
            sort_array(array(ref, alt)).alias("alleles"),
            struct("record_id", ref.alias("ref"), "gt").alias("row"),
            is_imputed().alias("is_imputed"),
            "n_typed",
            "n_imputed",
        )
    )
    typed = _add_join_salts(rows.where("NOT is_imputed"), own="typed", other="imputed")
    imputed = _add_join_salts(rows.where("is_imputed"), own="imputed", other="typed")

    is_swapped = col("typed.ref") != col("imputed.ref")
    n_equal = sum(
        count_where("counts", [dosage], [dosage]) for dosage in CALLED_GENOTYPES
    )
    n_flipped = sum(
        count_where("counts", [dosage], [2 - dosage]) for dosage in CALLED_GENOTYPES
    )
    return (
        typed.join(imputed, [*site_keys, "alleles", "typed_salt", "imputed_salt"])
        .withColumn("counts", cross_counts("typed.gt", "imputed.gt"))
        .select(
            col("typed.record_id").alias("typed_record_id"),
            col("imputed.record_id").alias("imputed_record_id"),
            *site_keys,
            is_swapped.alias("swapped"),
            count_where("counts", CALLED_GENOTYPES, CALLED_GENOTYPES).alias(
                "n_compared"
            ),
            when(is_swapped, n_flipped).otherwise(n_equal).alias("n_agree"),
        )
        .withColumn("concordance", try_divide("n_agree", "n_compared"))
    )


def find_id_collisions(genotypes: DataFrame, genome: Genome) -> DataFrame:
    """Find variant IDs shared by multiple rows of a cohort after normalization.

    `n_spellings` counts an ID's distinct input representations, and `n_conflicting` counts the
    samples whose calls differ between the rows.
    """
    variant_keys = ["cohort", "variant_id"]
    rows = (
        with_normal_form(genotypes.select(*RECORD, *VARIANT), genome)
        .where(col("ref_status") == "ok")
        .select(*RECORD, *VARIANT, "normal.variant_id")
    )
    collisions = checkpoint(
        rows.groupBy(*variant_keys)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*VARIANT).alias("n_spellings"),
            F.min("record_id").alias("first_record_id"),
        )
        .where(col("n_rows") > 1)
    )
    duplicates = rows.join(collisions, variant_keys, "left_semi").select(
        *RECORD_SITE, "variant_id"
    )

    # One-hot encode each call as an octal digit, so a bitwise OR across rows sets multiple bits
    # where calls differ. Spark can partially aggregate the OR, so it scales to any number of rows.
    digits = translate("gt", "012.", "1240")
    words = regexp_extract_all(digits, lit(f".{{1,{_CALLS_PER_WORD}}}"), 0)
    low_bit_mask = int("1" * _CALLS_PER_WORD, 8)
    hom_ref, het, hom_alt = (
        shiftright("seen", bit).bitwiseAND(low_bit_mask) for bit in range(3)
    )
    conflict_bits = hom_ref.bitwiseAND(het.bitwiseOR(hom_alt)).bitwiseOR(
        het.bitwiseAND(hom_alt)
    )
    conflicts = (
        pack_genotypes(with_calls(duplicates, genotypes))
        .select(*variant_keys, posexplode(words).alias("word_no", "word"))
        .groupBy(*variant_keys, "word_no")
        .agg(bit_or(conv("word", 8, 10).cast("long")).alias("seen"))
        .groupBy(*variant_keys)
        .agg(F.sum(bit_count(conflict_bits)).alias("n_conflicting"))
    )
    return collisions.join(conflicts, variant_keys, "left").fillna(0, ["n_conflicting"])


def _add_join_salts(df: DataFrame, own: str, other: str) -> DataFrame:
    """Assign each row a salt for its `own` join side and replicate it for every `other` salt."""
    n_own, n_other = (ceil(col(f"n_{side}") / _ROWS_PER_SALT) for side in (own, other))
    return (
        df.withColumn(f"{own}_salt", pmod(xxhash64("row.record_id"), n_own))
        .withColumn(f"{other}_salt", explode(sequence(lit(0), n_other - 1)))
        .withColumnRenamed("row", own)
    )
