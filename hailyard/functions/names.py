"""Normalize keys from external sources into table and column names."""

import re
from collections.abc import Iterable

_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(key: str) -> str:
    """Convert a key to snake case, e.g. `Trip_Pickup_DateTime` to `trip_pickup_date_time`.

    Any character other than an ASCII letter or digit is treated as a word separator.
    """
    return (
        "_".join(re.findall("[a-z0-9]+", _WORD_BREAK.sub("_", key).lower()))
        or "unnamed"
    )


def column_name(path: Iterable[str]) -> str:
    """Flatten a path of nested keys into a column name, e.g. `["Start", "Lat"]` to `start__lat`."""
    return "__".join(map(snake_case, path))
