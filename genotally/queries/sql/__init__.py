"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

Each file is one SELECT over the tables in `schemas`, written for clarity rather than speed. A
`-- uses: a, b` directive includes other files as CTEs with those names. A `table = a` entry shadows
a table with that result for all subsequent lines, which is how stages are chained.
"""

import re
from importlib import resources

_FILES = resources.files(__name__)
_USES = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the job."""
    return (_FILES / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a job's SQL as one self-contained statement, inlining its dependencies as CTEs."""
    text = (_FILES / f"{name}.sql").read_text(encoding="utf-8")
    query = _USES.sub("", text)
    for directive in reversed(_USES.findall(text)):
        dependencies = [entry.split(" = ") for entry in directive.split(", ")]
        ctes = ",\n".join(
            f"{entry[0]} AS (\n{load_statement(entry[-1])})" for entry in dependencies
        )
        query = f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
    return query
