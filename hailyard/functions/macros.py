"""Spark SQL fragments for view definitions stored in the catalog."""

from hailyard.functions.money import MONEY_DECIMAL_TYPE

# Placeholder for nulls in surrogate keys. Existing downstream keys depend on this exact value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Payment code descriptions, with a default for unmapped codes.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
DEFAULT_PAYMENT_DESCRIPTION = "EMPTY"


def quote_name(name: str) -> str:
    """Quote and escape `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_carriage_return(line: str) -> str:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    stripped = (
        f"CAST(substr(CAST({line} AS binary), 1, octet_length({line}) - 1) AS string)"
    )
    return f"if(endswith({line}, chr(13)), {stripped}, {line})"


def surrogate_key(*columns: str) -> str:
    """Build a surrogate key as the hex MD5 hash of the dash-separated column values."""
    parts = ", ".join(
        f"coalesce(CAST({column} AS string), {quote_literal(NULL_KEY_PLACEHOLDER)})"
        for column in columns
    )
    return f"md5(concat_ws('-', {parts}))"


def integer_or_null(column: str) -> str:
    """Cast a code to bigint, allowing a sign and surrounding whitespace. Strings like `1.0` or `unk` become null."""
    return f"try_cast({column} AS bigint)"


def cast_decimal(column: str) -> str:
    """Cast a distance or amount to an exact decimal."""
    return f"CAST({column} AS {MONEY_DECIMAL_TYPE})"


def payment_description(column: str) -> str:
    """Map a payment code to its description."""
    branches = " ".join(
        f"WHEN {code} THEN {quote_literal(text)}"
        for code, text in PAYMENT_TYPES.items()
    )
    return f"CASE {integer_or_null(column)} {branches} ELSE {quote_literal(DEFAULT_PAYMENT_DESCRIPTION)} END"
