"""Errors that a user can fix by changing the input or the parameters."""

from pyspark.sql import DataFrame

_MAX_ERROR_EXAMPLES = 10


class InputError(ValueError):
    """Raised when a parameter, file or record is invalid."""


def raise_on_invalid_rows(invalid_rows: DataFrame, message: str) -> None:
    """Raise `InputError` with a few example rows if `invalid_rows` is not empty."""
    examples = invalid_rows.take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in examples
        )
        raise InputError(f"{message}: {details}")
