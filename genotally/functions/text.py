"""String helpers and strict parsers. Malformed input yields null instead of an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

_WHOLE_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def column(value: Column | str) -> Column:
    """Return a `Column` given either a column or its name."""
    return col(value) if isinstance(value, str) else value


def parse_whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a long."""
    return when(text.rlike(_WHOLE_NUMBER_PATTERN), text.try_cast("long"))


def is_finite(number: Column | str) -> Column:
    """Return whether the number is finite. NaN fails because Spark sorts it above infinity."""
    return F.abs(number) < float("inf")


def parse_finite_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER_PATTERN) & is_finite(number), number)


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    text = column(text)
    uppercased = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return when(text.rlike("[a-z]"), uppercased).otherwise(text)


def split_on_tabs(line: Column | str) -> Column:
    """Split on every tab, keeping empty fields."""
    return split(line, "\t")


def split_on_whitespace(line: Column | str) -> Column:
    """Split on spaces and tabs, dropping empty fields."""
    return regexp_extract_all(line, lit("[^ \t]+"), 0)


def header_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first `name` in `header`, or null if it is absent."""
    return (nullif(array_position(header, name), lit(0)) - 1).cast("int")


def format_tsv_line(*fields: Column | str) -> Column:
    """Format a newline-terminated TSV line. Fields are not quoted, and nulls become empty."""
    values = [coalesce(column(field).cast("string"), lit("")) for field in fields]
    return concat(concat_ws("\t", *values), lit("\n"))


def remove_suffix(text: Column | str, suffix: str) -> Column:
    """Remove `suffix` from the end of the text, if present."""
    return regexp_replace(text, rf"\Q{suffix}\E\z", "")


def file_stem(path: Column | str, suffix: str) -> Column:
    """Return the base name of a path without a trailing `<suffix>` or `<suffix>.gz`."""
    return regexp_replace(substring_index(path, "/", -1), rf"\Q{suffix}\E(\.gz)?\z", "")
