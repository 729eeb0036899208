"""Reference DuckDB queries that define the expected output of each job.

Each package stores its queries in its `sql` folder. They favour clarity over scalability, and the tests compare
the Spark jobs against them. A `${package/name}` placeholder includes another query.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{([a-z]+/\w+)\}")


def load_expected_sql(name: str) -> str:
    """Load the query named `package/name` and resolve its includes."""
    package, _, stem = name.partition("/")
    return resolve_includes(
        (files(f"hailyard.{package}") / "sql" / f"{stem}.sql").read_text(
            encoding="utf-8"
        )
    )


def resolve_includes(sql: str) -> str:
    """Replace each `${package/name}` in `sql` with the referenced query."""
    return _INCLUDE.sub(lambda match: load_expected_sql(match[1]), sql)
