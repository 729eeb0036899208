"""Helpers for parsing loosely typed JSON.

Producers send numbers as strings, integers as `1.0` and nulls as `NaN`. Fields are therefore parsed untyped
and cast individually, so one invalid field does not affect the rest of the record.
"""

import json
import secrets
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

from hailyard.functions.times import parse_timestamp
from hailyard.services import FieldType

JSON_DECIMAL_TYPE = "decimal(38,18)"

_DIGITS = r"\A[0-9]{1,9}\z"
_PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++) *\z"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_BARE_INFINITY = r'\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'
_OPENING_KEY = secrets.token_hex(8)
_CLOSING_KEY = secrets.token_hex(8)


@dataclass(frozen=True)
class JsonValue:
    """A JSON value stored as `text`, which is null for a missing key, a JSON null or an unquoted NaN.

    `is_unquoted` distinguishes the number `1e3` from the string `"1e3"`, and is evaluated only for exponent notation.
    """

    text: Column
    is_unquoted: Column

    @classmethod
    def of_variant(cls, value: Column) -> "JsonValue":
        """Wrap a value that was parsed as `variant`."""
        return cls(value.try_cast("string"), schema_of_variant(value) != "STRING")

    @classmethod
    def of_string(cls, value: Column, document: Column) -> "JsonValue":
        """Wrap a value parsed from `document` as `string`, which is faster than parsing as `variant`.

        The parser adds quotes around an unquoted NaN and renders large numbers in exponent notation.
        """
        quoted = concat(lit('"'), value, lit('"'))
        return cls(when(value != '"NaN"', value), ~document.contains(quoted))

    def number(self, data_type: str = "double") -> Column:
        """Cast a JSON number or plain decimal string to `data_type`. Other values become null."""
        is_numeric = self.text.rlike(_PLAIN_DECIMAL) | (
            self.text.rlike(rf"\A{_JSON_NUMBER}\z") & self.is_unquoted
        )
        return when(is_numeric, self.text.try_cast(data_type))

    def integer(self, data_type: str = "int") -> Column:
        """Cast an integral value such as `1.0` or `"02"` to `data_type`. Other values and overflows become null."""
        number = self.number("double" if data_type == "int" else JSON_DECIMAL_TYPE)
        fast_path = when(self.text.rlike(_DIGITS), self.text.cast(data_type))
        return fast_path.when(number % 1 == 0, number.try_cast(data_type))

    def whole_part(self) -> Column:
        """Return the integer part, truncating the string first because a cast to double could round up."""
        truncated = regexp_replace(self.text, r"\.[0-9]++( *)\z", ".0$1")
        return (
            JsonValue(truncated, self.is_unquoted)
            .number(JSON_DECIMAL_TYPE)
            .try_cast("bigint")
        )

    def read(self, field_type: FieldType) -> Column:
        """Convert the value to `field_type`, returning null if the conversion fails."""
        match field_type:
            case FieldType.INTEGER:
                return self.integer()
            case FieldType.NUMBER:
                return self.number()
            case FieldType.TIME:
                return parse_timestamp(self.text)
        return self.text


def parse_json_strict(text: Column, data_type: str, allow_nan: bool = False) -> Column:
    """Parse `text` as `data_type`, returning null unless it is exactly one well-formed JSON value of that type.

    By default `from_json` returns partial results for truncated documents and ignores trailing content. To detect
    both, the text is wrapped between two random sentinel keys, which must be the only keys in the parsed map.
    If `data_type` contains a variant, see `allow_duplicate_keys`.
    """
    envelope = from_json(
        concat(
            lit(f'{{"found":{{"{_OPENING_KEY}":'),
            text,
            lit(f',"{_CLOSING_KEY}":null}}}}'),
        ),
        f"found map<string, {data_type}>, malformed string",
        {
            "columnNameOfCorruptRecord": "malformed",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["malformed"].isNull() & (
            map_keys(parsed["found"]) == lit([_OPENING_KEY, _CLOSING_KEY])
        )
        if allow_nan:
            is_valid &= ~(
                (text.contains("INF") | text.contains("Infinity"))
                & text.rlike(_BARE_INFINITY)
            )
        return when(is_valid, parsed["found"][_OPENING_KEY])

    # Bind the envelope to a lambda argument so it is parsed once rather than on every reference.
    return get(transform(array(envelope), unwrap_if_valid), 0)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as Spark's other JSON readers do.

    By default a duplicate key makes the whole document fail to parse. Spark exposes this only as a session
    setting and reads it at execution time, so it must stay enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to a string, boolean or integer type, returning null if that would require type coercion."""
    json_type = schema_of_variant(value)
    cast_value = value.try_cast(data_type)
    if data_type in ("string", "boolean"):
        return when(json_type == data_type.upper(), cast_value)
    return when(
        ~json_type.isin("STRING", "BOOLEAN") & (value.try_cast("double") % 1 == 0),
        cast_value,
    )


def quote_json_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of the given JSON keys so that parsing preserves formatting such as `1.50`."""
    encoded_keys = sorted(
        {
            json.dumps(key, ensure_ascii=escaped)
            for key in keys
            for escaped in (True, False)
        }
    )
    key_pattern = "|".join(
        r"\Q" + encoded_key.replace(r"\E", r"\E\\E\Q") + r"\E"
        for encoded_key in encoded_keys
    )
    return regexp_replace(
        text, rf"((?:{key_pattern})\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])", '$1"$2"'
    )


def encode_object(values: Mapping[str, Column]) -> Column:
    """Serialize `values` as one JSON object per row, including null fields."""
    return to_json(
        struct(*(value.alias(key) for key, value in values.items())),
        {"ignoreNullFields": "false"},
    )
