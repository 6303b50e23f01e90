"""Weight lists: variant ID parsing, locus extraction and deduplication.

A weight line is `(list_name, line_id, variant_id, effect_allele, beta)`. The lines of one
`list_name` form a *score set*.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    min_by,
    size,
    split,
    when,
)

from genotally.errors import raise_on_invalid_rows
from genotally.functions.chromosomes import strip_chr_prefix, chrom_rank
from genotally.functions.text import is_finite, parse_whole_number
from genotally.functions.variants import MISSING_ID, has_id
from genotally.operators.ordering import first_row_per_group
from genotally.runtime.barriers import compute_once
from genotally.schemas import WEIGHT


def unpivot_weights(
    table: DataFrame, id_column: str, score_sets: Mapping[str, str]
) -> DataFrame:
    """Unpivot a study table into weight lines, keeping all rows, including those with a null beta.

    `score_sets` maps each beta column to its score set name.
    """
    key_columns = ["line_id", col(id_column).alias("variant_id"), "effect_allele"]
    lines = table.unpivot(key_columns, list(score_sets), "list_name", "beta")
    return lines.replace(dict(score_sets), subset="list_name")


def find_name_collisions(weights: DataFrame) -> DataFrame:
    """Return the score set names used by more than one `source`, with `n_sources`."""
    source_counts = weights.groupBy("list_name").agg(
        count_distinct("source").alias("n_sources")
    )
    return source_counts.where(col("n_sources") > 1)


def require_unique_set_names(weights: DataFrame) -> None:
    """Raise if score set names collide, since the sets would be mixed together in one file."""
    raise_on_invalid_rows(
        find_name_collisions(weights), "Several score sets have one name"
    )


def parse_ids(lines: DataFrame) -> DataFrame:
    """Split `variant_id` into `chrom`, `pos`, `ref_allele` and `alt_allele`.

    `id_status` is `ok`, or the reason all four are null: `no_id`, `bad_fields`, `bad_chrom` or
    `bad_pos`. Whitespace is not trimmed, and alleles are not validated.
    """
    parts = _id_parts(col("_fields"))
    status = (
        when(
            col("variant_id").isNull() | col("variant_id").isin("", MISSING_ID), "no_id"
        )
        .when(size("_fields") != 4, "bad_fields")
        .when(chrom_rank(parts["chrom"]).isNull(), "bad_chrom")
        .when(parts["pos"].isNull(), "bad_pos")
        .otherwise("ok")
    )
    with_fields = lines.withColumn("_fields", split("variant_id", ":"))
    valid_parts = {
        name: when(col("id_status") == "ok", part) for name, part in parts.items()
    }
    return (
        compute_once(with_fields, id_status=status)
        .withColumns(valid_parts)
        .drop("_fields")
    )


def is_autosomal_locus_id(variant_id: str = "variant_id") -> Column:
    """Check whether the ID parses to a locus on an autosome. Only autosomes are scored."""
    pattern = r"\A(?:chr)?(?:[1-9]|1[0-9]|2[0-2]):[0-9]{1,18}:[^:]*:[^:]*\z"
    return col(variant_id).isNotNull() & col(variant_id).rlike(pattern)


def lines_with_locus(lines: DataFrame) -> DataFrame:
    """Return the lines with an autosomal locus ID, split into the same parts as in `parse_ids`."""
    return compute_once(
        lines.where(is_autosomal_locus_id()), **_id_parts(split("variant_id", ":"))
    )


def deduplicate_loci(lines: DataFrame, by: str = "list_name") -> DataFrame:
    """Return one row per list and locus: `first_line_id`, its variant ID and `n_duplicates`.

    `n_duplicates` does not count the first line.
    """
    return (
        lines_with_locus(lines)
        .groupBy(by, "chrom", "pos")
        .agg(
            F.min("line_id").alias("first_line_id"),
            min_by("variant_id", "line_id").alias("variant_id"),
            (count("*") - 1).alias("n_duplicates"),
        )
    )


def loci_to_regions(loci: DataFrame) -> DataFrame:
    """Convert each locus to a single-position region."""
    return loci.withColumns({"start_pos": col("pos"), "end_pos": col("pos")}).drop(
        "pos"
    )


def has_weight_key() -> Column:
    """Check whether a line has both a variant ID and an effect allele."""
    return col("variant_id").isNotNull() & has_id() & col("effect_allele").isNotNull()


def is_valid_weight() -> Column:
    """Check whether a line has a weight key and a finite beta."""
    return has_weight_key() & col("beta").isNotNull() & is_finite("beta")


def usable_weights(weights: DataFrame) -> DataFrame:
    """Return the first valid line for each list, variant and effect allele."""
    return first_row_per_group(weights.where(is_valid_weight()), WEIGHT, ["line_id"])


def _id_parts(fields: Column) -> dict[str, Column]:
    return {
        "chrom": strip_chr_prefix(get(fields, 0)),
        "pos": parse_whole_number(get(fields, 1)),
        "ref_allele": get(fields, 2),
        "alt_allele": get(fields, 3),
    }
