"""Chromosome names, sort order and reference contig naming."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, find_in_set, least, lit, regexp_replace, when

from genotally.functions.text import column

AUTOSOMES = tuple(str(number) for number in range(1, 23))
SEX_CHROMOSOMES = ("X", "Y")
MITOCHONDRIAL_NAMES = ("M", "MT")

_KNOWN_NAMES = AUTOSOMES + SEX_CHROMOSOMES + MITOCHONDRIAL_NAMES
_MITOCHONDRIAL_RANK = 25


def strip_chr_prefix(name: Column | str) -> Column:
    """Remove one leading `chr` from the name."""
    return regexp_replace(name, r"\Achr", "")


def is_autosome(chrom: Column | str = "chrom") -> Column:
    """Return whether an unprefixed chromosome name is one of 1 to 22."""
    return column(chrom).isin(*AUTOSOMES)


def chrom_rank(chrom: Column | str = "chrom") -> Column:
    """Return the autosome number, 23 for X, 24 for Y, 25 for M and MT, or null otherwise."""
    index = _known_chrom_index(chrom)
    return when(index > 0, least(index, lit(_MITOCHONDRIAL_RANK)))


def chrom_sort_keys(chrom: Column | str = "chrom") -> list[Column]:
    """Return sort keys for genomic order: 1 to 22, X, Y, M, MT, then other names by code point."""
    index = _known_chrom_index(chrom)
    return [when(index > 0, index).otherwise(len(_KNOWN_NAMES) + 1), column(chrom)]


def prefixed_contig(chrom: Column | str = "chrom") -> Column:
    """Return the `chr`-prefixed contig name. Unknown names are left unchanged."""
    chrom = column(chrom)
    return (
        when(chrom.isin(*AUTOSOMES, *SEX_CHROMOSOMES), concat(lit("chr"), chrom))
        .when(chrom.isin(*MITOCHONDRIAL_NAMES), "chrM")
        .otherwise(chrom)
    )


def _known_chrom_index(chrom: Column | str) -> Column:
    return find_in_set(chrom, lit(",".join(_KNOWN_NAMES)))
