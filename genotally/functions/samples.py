"""Sample names that encode a family ID and an individual ID in one VCF column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    size,
    split,
    struct,
    when,
)

from genotally.functions.text import column
from genotally.schemas import TRAITS

ID_DELIMITER = "^"
"""Separates the two IDs. The customary underscore is ambiguous because IDs often contain it."""

UNKNOWN_ID = "0"
"""Placeholder for an unknown family or parent."""

NOT_AVAILABLE = "NA"
"""Placeholder for any other missing value."""


def sample_name(fid: Column | str = "fid", iid: Column | str = "iid") -> Column:
    """Format the sample name as `<fid>^<iid>`."""
    return concat_ws(ID_DELIMITER, fid, iid)


def split_sample_name(name: Column | str) -> Column:
    """Parse a struct of `fid` and `iid`. Without exactly one delimiter, the whole name is `iid`."""
    name = column(name)
    parts = split(name, rf"\Q{ID_DELIMITER}\E")
    has_both_ids = size(parts) == 2
    return struct(
        when(has_both_ids, get(parts, 0)).otherwise(UNKNOWN_ID).alias("fid"),
        when(has_both_ids, get(parts, 1)).otherwise(name).alias("iid"),
    )


def contains_delimiter(fid: Column | str = "fid", iid: Column | str = "iid") -> Column:
    """Return whether either ID contains the delimiter, so the sample name would not round-trip."""
    return column(fid).contains(ID_DELIMITER) | column(iid).contains(ID_DELIMITER)


def trait_fields() -> list[Column]:
    """Format parents, sex and phenotype as text file fields, with `NA` for nulls."""
    return [coalesce(col(name).cast("string"), lit(NOT_AVAILABLE)) for name in TRAITS]
