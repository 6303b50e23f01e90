"""Counting the calls of a row, whether `gt` is an array or packed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from genotally.runtime.barriers import compute_once


def n_calls(genotypes: DataFrame) -> Column:
    """The length of a row's `gt`."""
    return size("gt") if _has_array_calls(genotypes) else octet_length("gt")


def with_call_counts(genotypes: DataFrame) -> DataFrame:
    """Add `n_hom_ref`, `n_het`, `n_hom_alt`, `n_missing`, `n_called` and `alt_count`.

    The calls 0, 1 and 2 are removed in turn, the commonest first. Unlike a lambda function, that
    stays in generated code.
    """
    rest, sizes = col("gt"), [n_calls(genotypes)]
    for copies in (0, 1, 2):
        if _has_array_calls(genotypes):
            rest = array_remove(rest, lit(copies).cast("tinyint"))
            sizes.append(size(rest))
        else:
            rest = replace(rest, lit(str(copies)))
            sizes.append(octet_length(rest))
    counted = compute_once(genotypes, _sizes=array(sizes))
    total, nonzero, above_one, missing = (col("_sizes")[place] for place in range(4))
    counts = {
        "n_hom_ref": total - nonzero,
        "n_het": nonzero - above_one,
        "n_hom_alt": above_one - missing,
        "n_missing": missing,
        "n_called": (total - missing).cast("long"),
        "alt_count": (nonzero + above_one - 2 * missing).cast("long"),
    }
    return counted.withColumns(counts).drop("_sizes")


def effect_allele_count(alt_count: Column, counts_alt: Column) -> Column:
    """The copies of a weight's effect allele, given those of ALT and whether it is ALT."""
    return when(counts_alt, alt_count).otherwise(2 - alt_count)


def mean_call() -> Column:
    """What fills a missing call, after `with_call_counts`: the row's mean, or 1 without calls."""
    return coalesce(try_divide("alt_count", "n_called"), lit(1.0))


def _has_array_calls(genotypes: DataFrame) -> bool:
    return isinstance(genotypes.schema["gt"].dataType, ArrayType)
