"""Validation and parsing of user-supplied parameters."""

import os
from collections.abc import Iterable

from genotally.errors import InputError

Names = str | os.PathLike | Iterable[str | os.PathLike | None] | None
"""Several names or paths, as a comma-separated string or a list of such strings."""


class VerbatimName(str):
    """A discovered, rather than user-entered, name that is never split on commas or trimmed."""


def split_names(names: Names) -> list[str]:
    """Return trimmed, deduplicated, non-blank names in order. Path objects are kept verbatim."""
    if names is None or isinstance(names, str | os.PathLike):
        names = [names]
    parsed_names = []
    for entry in filter(None, names):
        if isinstance(entry, VerbatimName | os.PathLike):
            parsed_names.append(VerbatimName(os.fspath(entry)))
        else:
            parsed_names += map(str.strip, entry.split(","))
    return list(dict.fromkeys(filter(None, parsed_names)))


def require_parameters(**parameters: Names) -> None:
    """Raise a single `InputError` listing all blank parameters, if there are any."""
    blank = [name for name, value in parameters.items() if not split_names(value)]
    if blank:
        raise InputError(f"Required parameters are blank: {', '.join(blank)}")
