"""JSON message schemas and decoding for each topic."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    format_string,
    lit,
    map_filter,
    map_keys,
    raise_error,
    size,
    transform,
    when,
)

from hailyard.functions.json_values import (
    JsonValue,
    quote_json_numbers,
    parse_json_strict,
)
from hailyard.functions.macros import quote_name
from hailyard.functions.times import from_epoch_millis
from hailyard.operators.frames import any_of, with_column_evaluated_once
from hailyard.services import GREEN, FieldType


@dataclass(frozen=True)
class MessageFormat:
    """A topic's message format: field types by JSON key, event-time key and allowed lateness.

    Event time is either a timestamp or epoch milliseconds. Column names are the lowercased JSON keys.
    """

    topic: str
    fields: Mapping[str, FieldType]
    time_key: str
    lateness_seconds: int
    integer_type: str = "int"

    def decode(
        self,
        messages: DataFrame,
        keys: Iterable[str] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the `keep` columns and typed fields (all, or only `keys`) of messages that are one JSON object."""
        keys = list(keys or self.fields)
        millis_keys = [
            key
            for key in keys
            if key == self.time_key and self.fields[key] is FieldType.NUMBER
        ]
        # Use one transform per type, not one expression per field, to keep generated code small enough for the JIT.
        parse_exprs, fields = [], {}
        for field_type, group in self._by_kind(
            key for key in keys if key not in millis_keys
        ).items():
            raw_values = array(*(col("object")[key] for key in group))
            parse_exprs.append(
                transform(raw_values, self._reader(field_type)).alias(field_type.value)
            )
            fields.update(
                {key: col(field_type.value)[index] for index, key in enumerate(group)}
            )
        if millis_keys:
            parse_exprs.append(
                _to_json_value(col("object")[self.time_key])
                .whole_part()
                .alias("millis")
            )
            fields[self.time_key] = from_epoch_millis(col("millis"))
        return (
            _with_parsed_payload(
                messages, _string_struct_ddl(keys), as_written=millis_keys
            )
            .filter(col("object").isNotNull())
            .select(*keep, *parse_exprs)
            .select(*keep, *(fields[key].alias(key.lower()) for key in keys))
        )

    def undecodable(self, messages: DataFrame) -> DataFrame:
        """Return the malformed messages that `decode` filters out."""
        return (
            _with_parsed_payload(messages, _string_struct_ddl([self.time_key]))
            .filter(col("object").isNull())
            .drop("object")
        )

    def outcomes(self, messages: DataFrame, strict: bool = False) -> DataFrame:
        """Return each message's `topic` and `outcome`: undecodable, missing_field, unreadable_value or clean.

        Null, NaN and empty strings are not parse errors because producers use them for absent values. With `strict`,
        an undecodable message or unparseable value fails the job, reporting its topic, partition and offset.
        """

        def is_unreadable(key: Column, raw: Column) -> Column:
            type_groups = self._by_kind(self.fields).items()
            parse_failed = any_of(
                key.isin(group) & self._reader(field_type)(raw).isNull()
                for field_type, group in type_groups
            )
            return (_to_json_value(raw).text != "") & parse_failed

        is_undecodable = col("object").isNull()
        has_unreadable_value = size(map_filter("object", is_unreadable)) > 0
        has_missing_field = (
            size(array_except(lit(list(self.fields)), map_keys("object"))) > 0
        )
        outcome = (
            when(is_undecodable, "undecodable")
            .when(has_missing_field, "missing_field")
            .when(has_unreadable_value, "unreadable_value")
            .otherwise("clean")
        )
        if strict:
            error_msg = format_string(
                "bad message in %s, partition %d, offset %d",
                "topic",
                "partition_no",
                "msg_offset",
            )
            outcome = when(
                is_undecodable | has_unreadable_value, raise_error(error_msg)
            ).otherwise(outcome)
        return _with_parsed_payload(messages, "map<string, string>").select(
            "topic", outcome.alias("outcome")
        )

    def _by_kind(self, keys: Iterable[str]) -> dict[FieldType, list[str]]:
        groups = defaultdict(list)
        for key in keys:
            groups[self.fields[key]].append(key)
        return groups

    def _reader(self, field_type: FieldType) -> Callable[[Column], Column]:
        if field_type is FieldType.INTEGER:
            return lambda raw: _to_json_value(raw).integer(self.integer_type)
        return lambda raw: _to_json_value(raw).read(field_type)


def _string_struct_ddl(keys: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{quote_name(key)}: string" for key in keys) + ">"


def _with_parsed_payload(
    messages: DataFrame, data_type: str, as_written: Sequence[str] = ()
) -> DataFrame:
    payload = (
        quote_json_numbers(col("payload"), as_written) if as_written else col("payload")
    )
    return with_column_evaluated_once(
        messages, "object", parse_json_strict(payload, data_type, allow_nan=True)
    )


def _to_json_value(raw: Column) -> JsonValue:
    return JsonValue.of_string(raw, col("payload"))


EVENTS = MessageFormat(
    topic="test-topic",
    fields={"test_data": FieldType.INTEGER, "event_timestamp": FieldType.NUMBER},
    time_key="event_timestamp",
    lateness_seconds=1,
)

SHORT_TRIPS = MessageFormat(
    topic="green-trips",
    fields={
        GREEN.pickup: FieldType.TIME,
        GREEN.dropoff: FieldType.TIME,
        "PULocationID": FieldType.INTEGER,
        "DOLocationID": FieldType.INTEGER,
        "passenger_count": FieldType.INTEGER,
        "trip_distance": FieldType.NUMBER,
        "tip_amount": FieldType.NUMBER,
    },
    time_key=GREEN.dropoff,
    lateness_seconds=5,
)

FULL_TRIPS = MessageFormat(
    topic="green-data",
    fields={
        **dict(zip(GREEN.header, GREEN.kinds.values())),
        **dict.fromkeys(
            ("VendorID", "RatecodeID", "PULocationID", "DOLocationID", "trip_type"),
            FieldType.INTEGER,
        ),
    },
    time_key=GREEN.pickup,
    lateness_seconds=15,
)

# The full trip archive preserves pickup and dropoff timestamps as raw strings.
FULL_TRIPS_RAW_TIMES = replace(
    FULL_TRIPS,
    fields={
        **FULL_TRIPS.fields,
        GREEN.pickup: FieldType.TEXT,
        GREEN.dropoff: FieldType.TEXT,
    },
)

FORMATS = {
    message_format.topic: message_format
    for message_format in (EVENTS, SHORT_TRIPS, FULL_TRIPS)
}
