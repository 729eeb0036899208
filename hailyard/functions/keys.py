"""Row fingerprints for deduplicating against previously loaded data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    unhex,
)


def format_canonical_number(number: Column) -> Column:
    """Format a number with up to six decimal places and no trailing zeros, so 8.00 and 8 have the same hash."""
    padded = number.cast("decimal(24,6)").cast("string")
    return regexp_replace(padded, r"\.?0*$", "")


def concat_key_parts(parts: Iterable[Column | str], separator: str = "") -> Column:
    """Concatenate key parts, treating nulls as empty strings.

    Existing fingerprints use no separator, so the routes (1, 23) and (12, 3) collide. New tables can pass a
    separator to avoid this.
    """
    columns = (col(part) if isinstance(part, str) else part for part in parts)
    return concat_ws(
        separator, *(coalesce(column.cast("string"), lit("")) for column in columns)
    )


def fingerprint_hex(parts: Iterable[Column | str], separator: str = "") -> Column:
    """Return the MD5 hash of the concatenated parts as lowercase hex."""
    return md5(concat_key_parts(parts, separator))


def fingerprint_bytes(parts: Iterable[Column | str], separator: str = "") -> Column:
    """Return the MD5 hash of the concatenated parts as 16 bytes."""
    return unhex(fingerprint_hex(parts, separator))
