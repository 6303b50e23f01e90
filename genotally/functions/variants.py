"""Expressions for variant IDs, alleles, and the FILTER and INFO fields of a record."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, regexp_extract, translate

from genotally.functions.text import column, parse_finite_decimal

MISSING_ID = "."
"""Placeholder for a missing variant ID."""


def has_id(variant_id: Column | str = "variant_id") -> Column:
    """Return whether the ID differs from `MISSING_ID`; null for a null ID."""
    return column(variant_id) != MISSING_ID


def canonical_id(
    chrom: Column | str = "chrom",
    pos: Column | str = "pos",
    ref: Column | str = "ref_allele",
    alt: Column | str = "alt_allele",
) -> Column:
    """Format the ID as `chr<chrom>:<pos>:<ref>:<alt>`. Expects an unprefixed chromosome name."""
    return concat(
        lit("chr"), concat_ws(":", chrom, column(pos).cast("string"), ref, alt)
    )


def is_single_base(allele: Column | str) -> Column:
    """Return whether the allele is one of A, C, G and T."""
    return column(allele).isin("A", "C", "G", "T")


def is_acgt_sequence(allele: Column | str) -> Column:
    """Return whether the allele contains only A, C, G and T, not N or a symbol such as `<DEL>`."""
    return column(allele).rlike(r"\A[ACGT]+\z")


def complement(allele: Column | str) -> Column:
    """Return the complement of each base, without reversing the sequence."""
    return translate(allele, "ACGT", "TGCA")


def passes_filter(filter_status: Column | str = "filter_status") -> Column:
    """Return whether FILTER is `PASS`, `.` or null."""
    return column(filter_status).isNull() | column(filter_status).isin("PASS", ".")


def is_imputed(info: Column | str = "info") -> Column:
    """Return true for an imputed record, false for a genotyped one, and null if INFO is null.

    A record tagged both `TYPED` and `IMPUTED` is imputed; one with neither tag is genotyped.
    """
    return column(info).contains("IMPUTED")


def parse_info_number(key: str, info: Column | str = "info") -> Column:
    """Parse the number in the first `key=value` entry of INFO; null if absent or malformed."""
    return parse_finite_decimal(regexp_extract(info, rf"(?<![^;])\Q{key}\E=([^;]*)", 1))
