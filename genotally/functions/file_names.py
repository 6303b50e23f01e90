"""Escaping for file names derived from data.

Spark ignores files whose names start with `.` or `_` and cannot open names with a colon. These
characters are percent-encoded, which also prevents path traversal through names such as `../x`.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

_UNSAFE_CHAR_PATTERN = re.compile(r"[%:]|(?<![^/])[._]")


def escape_name(relative_path: str) -> str:
    """Percent-encode the unsafe characters in a file or folder path."""
    return _UNSAFE_CHAR_PATTERN.sub(
        lambda match: _percent_encode(match[0]), relative_path
    )


def unescape_name(escaped_path: Column) -> Column:
    """Decode a path encoded by `escape_name`."""
    for character in "._:%":
        escaped_path = replace(
            escaped_path, lit(_percent_encode(character)), lit(character)
        )
    return escaped_path


def _percent_encode(character: str) -> str:
    return f"%{ord(character):02X}"
