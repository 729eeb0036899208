import hashlib
import json
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, expr, lit, struct

from hailyard.functions import keys, macros, money, times
from hailyard.functions.json_values import (
    JsonValue,
    encode_object,
    quote_json_numbers,
    parse_json_strict,
)
from hailyard.functions.names import column_name
from hailyard.services import FieldType
from tests.samples import at, make_dataframe


def apply(spark, expression, values, data_type="string"):
    """Evaluate an expression over column `x` and return a mapping from each input value to its result."""
    df = make_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return dict(map(tuple, df.select("x", expression).collect()))


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    def parse_or_none(text):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    years = (0, 1, 4, 1900, 1996, 2000, 2019, 2020, 2100, 9999)
    date_cases = [
        f"{y:04}-{m:02}-{d:02} 02:30:00"
        for y, m, d in product(years, range(14), (0, 1, 10, 28, 29, 30, 31, 32))
    ]
    time_cases = [
        f"2019-03-10 {time_of_day}"
        for time_of_day in ("23:59:59", "24:00:01", "00:60:00", "00:00:60")
    ]
    malformed = [
        "2019-1-5 10:00:00",
        "2019-01-05T10:00:00",
        " 2019-01-05 10:00:00",
        "2019-01-05 10:00:00\n",
    ]
    incomplete = ["2019-01-05", "", None]
    expected = {
        **{text: parse_or_none(text) for text in date_cases + time_cases},
        **dict.fromkeys([*malformed, *incomplete]),
    }
    assert apply(spark, times.parse_timestamp(col("x")), expected) == expected


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2019-01-01 00:00:59", "2019-01-01 00:01:01", (2, 0, 1)),
        ("2019-01-01 01:00:00", "2019-01-01 00:01:00", (-3540, 0, -59)),
        ("2019-03-10 01:30:00", "2019-03-10 02:30:00", (3600, 1, 60)),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", (40, 0, 1)),
        ("2019-01-01 00:00:00", None, (None, None, None)),
    ],
)
def test_durations_use_wall_clock_time(spark, start, end, expected):
    a, b = col("a"), col("b")
    durations = (
        times.seconds_between(a, b),
        times.whole_units_between(a, b, times.HOUR),
        times.boundaries_crossed(a, b, 60),
    )
    df = make_dataframe(
        spark, "a timestamp_ntz, b timestamp_ntz", [(at(start), at(end))]
    )
    assert df.select(*durations).first() == expected


def test_date_range_includes_entire_end_date(spark):
    expected = {
        at("2024-02-29 23:59:59"): False,
        at("2024-03-01 00:00:00"): True,
        at("2024-03-15 23:59:59"): True,
        at("2024-03-16 00:00:00"): False,
    }
    in_range = times.in_date_range(col("x"), date(2024, 3, 1), date(2024, 3, 15))
    assert apply(spark, in_range, expected, "timestamp_ntz") == expected


def test_in_month_handles_year_boundary(spark):
    expected = {at("2019-12-31 23:59:59"): True, at("2020-01-01 00:00:00"): False}
    assert (
        apply(spark, times.in_month(col("x"), 2019, 12), expected, "timestamp_ntz")
        == expected
    )


def test_epoch_millis_are_truncated_and_interpreted_as_utc(spark):
    expected = {
        1740992404212.999: at("2025-03-03 09:00:04.212"),
        -1000.5: at("1969-12-31 23:59:59"),
        1e30: None,
    }
    assert (
        apply(spark, times.from_epoch_millis(col("x")), expected, "double") == expected
    )


def test_canonical_numbers_use_shortest_decimal_notation(spark):
    expected = {
        float(text): text
        for text in ("8", "0.2", "0", "100", "-0.5", "0.000001", "123456789.25")
    }
    assert (
        apply(spark, keys.format_canonical_number(col("x")), expected, "double")
        == expected
    )


def test_fingerprints_collide_only_without_a_separator(spark):
    routes = make_dataframe(
        spark, "a int, b int, c string", [(1, 23, None), (12, 3, None)]
    )
    rows = routes.select(
        keys.fingerprint_bytes("abc"), keys.fingerprint_hex("abc", "|")
    ).collect()
    assert [row[0] for row in rows] == [hashlib.md5(b"123").digest()] * 2
    assert [row[1] for row in rows] == [
        hashlib.md5(text).hexdigest() for text in (b"1|23|", b"12|3|")
    ]


def test_integer_or_null_casts_only_valid_integer_strings(spark):
    expected = {
        "2": 2,
        " 2 ": 2,
        "02": 2,
        "-3": -3,
        "+3": 3,
        "1.0": None,
        "unk": None,
        "": None,
        "9" * 20: None,
    }
    assert apply(spark, expr(macros.integer_or_null("x")), expected) == expected


def test_unknown_payment_codes_map_to_empty_label(spark):
    expected = {
        1: "Credit card",
        6: "Voided trip",
        0: "EMPTY",
        7: "EMPTY",
        None: "EMPTY",
    }
    assert (
        apply(spark, expr(macros.payment_description("x")), expected, "int") == expected
    )


def test_sql_literals_and_identifiers_are_escaped(spark):
    unescaped_text = "it's a \\ `tick`"
    row = spark.sql(
        f"SELECT {macros.quote_literal(unescaped_text)} AS {macros.quote_name(unescaped_text)}"
    ).first()
    assert row.asDict() == {unescaped_text: unescaped_text}


def test_decimal_sum_is_exact_and_percent_change_from_zero_is_null(spark):
    assert (
        make_dataframe(spark, "x double", [(0.1,)] * 3)
        .agg(money.decimal_sum_as_double("x"))
        .first()[0]
        == 0.3
    )
    assert apply(
        spark, money.percent_change(lit(3), col("x")), [2, 0, None], "int"
    ) == {2: 50, 0: None, None: None}


# JSON literals mapped to their expected (number, integer) parse results.
NUMERIC_PARSE_CASES = {
    "1": (1.0, 1),
    "1.0": (1.0, 1),
    "-7": (-7.0, -7),
    "1.5": (1.5, None),
    "1e3": (1000.0, 1000),
    "12345678.5": (12345678.5, None),
    "2147483648": (2147483648.0, None),
    '" 02 "': (2.0, 2),
    '".50"': (0.5, None),
    '"1.0E7"': (None, None),
    '"1e3"': (None, None),
    '"NaN"': (None, None),
    '"1d"': (None, None),
    '""': (None, None),
    "true": (None, None),
    "[1]": (None, None),
    "null": (None, None),
}


@pytest.mark.parametrize("parsed_as", ["string", "variant"])
def test_json_numbers_parse_identically_from_string_and_variant(spark, parsed_as):
    document = concat(lit('{"v": '), col("x"), lit("}"))
    raw = parse_json_strict(document, f"struct<v: {parsed_as}>")["v"]
    value = (
        JsonValue.of_string(raw, document)
        if parsed_as == "string"
        else JsonValue.of_variant(raw)
    )
    assert (
        apply(
            spark,
            struct(value.read(FieldType.NUMBER), value.read(FieldType.INTEGER)),
            NUMERIC_PARSE_CASES,
        )
        == NUMERIC_PARSE_CASES
    )


def test_parse_json_strict_requires_single_complete_object(spark):
    valid_objects = ["{}", ' {"a": 1} ', '{"b": {"c": [1, 2]}}']
    # Synthetic, intentionally malformed JSON documents.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    non_objects = ['[{"a": 1}]', "17", '"text"', "null", "", None]
    results = apply(
        spark,
        parse_json_strict(col("x"), "struct<a: string>").isNotNull(),
        valid_objects + malformed + non_objects,
    )
    assert [text for text, accepted in results.items() if accepted] == valid_objects


def test_quote_json_numbers_preserves_formatting_only_for_given_keys(spark):
    text = r'{"price": 1.50, "note": "\"price\": 2,", "size": 3, "a.b": 1E2}'
    quoted_json = apply(spark, quote_json_numbers(col("x"), ["price", "a.b"]), [text])[
        text
    ]
    assert json.loads(quoted_json) == {
        "price": "1.50",
        "note": '"price": 2,',
        "size": 3,
        "a.b": "1E2",
    }


def test_encode_object_preserves_nulls(spark):
    assert apply(spark, encode_object({"Key": col("x")}), [None], "int") == {
        None: '{"Key":null}'
    }


def test_column_name_normalizes_keys_to_snake_case():
    assert column_name(["Trip_Pickup_DateTime"]) == "trip_pickup_date_time"
    assert column_name(["PULocationID"]) == "pu_location_id"
    assert column_name(["Start", "Lat"]) == "start__lat"
    assert column_name(["../up", "?"]) == "up__unnamed"
