"""Topic names and JSON message encoding, decoding and routing, for both batch and streaming DataFrames.

A message has a ``message_id``, ``topic``, ``received_at``, ``msg_key`` and ``msg_value``.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.clock import iso_text
from roadrisk.functions.json_fields import JsonObject, serialize_json, parse_json
from roadrisk.functions.numbers import finite_or_null
from roadrisk.operators.columns import with_column_evaluated_once, records
from roadrisk.schemas import (
    COORDINATE_COLUMNS,
    WEATHER_READING_COLUMNS,
    ROAD_FLAG_COLUMNS,
    to_struct_ddl,
)

TOPIC_PREFIX = "accident-"
ALL_EVENTS_TOPIC = "accident-all"
ADVERSE_EVENTS_TOPIC = "accident-weather-adverse"
PREDICTIONS_TOPIC = "accident-predictions"
SEVERITY_ALERTS_TOPIC = "accident-severity-alerts"
DEAD_LETTER_TOPIC = "accident-dead-letters"

UNREADABLE_REASON = "the message is not a JSON object"

_COMMON_FIELDS = {
    **dict.fromkeys(("id", "timestamp", "state", "state_name", "city"), "string"),
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    "hour": "int",
}

EVENT_FIELDS = {
    **_COMMON_FIELDS,
    "day_of_week": "int",
    **dict.fromkeys(WEATHER_READING_COLUMNS, "double"),
    "weather_condition": "string",
    "is_adverse_weather": "boolean",
    "sunrise_sunset": "string",
    **dict.fromkeys(ROAD_FLAG_COLUMNS, "boolean"),
    "weather_source": "string",
}

PREDICTION_FIELDS = {
    **_COMMON_FIELDS,
    **dict.fromkeys(("weather_condition", "time_of_day"), "string"),
    **dict.fromkeys(("temperature", "visibility", "wind_speed"), "double"),
    "predicted_severity": "int",
    "probabilities": "array<double>",
    **dict.fromkeys(("processed_at", "weather_source"), "string"),
}

# Extra fields that city feeds add to events and predictions.
ADDRESS_FIELDS = dict.fromkeys(("neighborhood", "street"), "string")


def event_topic(state: str | None = None) -> str:
    """Return the event topic for ``state``, or the nationwide topic if no state is given."""
    return TOPIC_PREFIX + state.lower() if state else ALL_EVENTS_TOPIC


def decode(
    messages: DataFrame, fields: Mapping[str, str], accept_text: Collection[str] = ()
) -> DataFrame:
    """Parse ``msg_value`` into typed ``fields``; missing or mistyped fields are null.

    Numeric fields in ``accept_text`` also accept decimal strings. ``reason`` is set if the payload is
    not a JSON object. The original payload is moved to ``raw``.
    """
    payload = JsonObject("_value", "raw")

    def extract_field(name: str) -> Column:
        if name in accept_text:
            return payload.decimal(name)
        if fields[name] == "string":
            return payload.text(name)
        return (
            finite_or_null(payload.value(name))
            if fields[name] == "double"
            else payload.value(name)
        )

    parsed = parse_json(
        payload.source,
        to_struct_ddl({**fields, **dict.fromkeys(accept_text, "string")}),
    )
    return (
        with_column_evaluated_once(
            messages.withColumnRenamed("msg_value", "raw"), "_value", parsed
        )
        .withColumns(
            {
                **{name: extract_field(name) for name in fields},
                "reason": F.when(payload.is_broken(), UNREADABLE_REASON),
            }
        )
        .drop("_value")
    )


def drop_malformed(decoded: DataFrame) -> DataFrame:
    """Drop the messages that could not be decoded."""
    return decoded.where(F.col("reason").isNull()).drop("reason", "raw")


def decode_events(messages: DataFrame) -> DataFrame:
    """:func:`decode` accident events and add the processing timestamp, ``processed_at``."""
    events = decode(
        messages,
        {**EVENT_FIELDS, **ADDRESS_FIELDS},
        accept_text=WEATHER_READING_COLUMNS,
    )
    return events.withColumn("processed_at", iso_text(F.localtimestamp()))


def decode_predictions(messages: DataFrame) -> DataFrame:
    """:func:`decode` severity predictions."""
    return decode(messages, {**PREDICTION_FIELDS, **ADDRESS_FIELDS})


def encode(fields: Iterable[str]) -> Column:
    """Serialize the named columns as a JSON object, including nulls."""
    return serialize_json(F.struct(*fields))


def route_messages(
    df: DataFrame, *routes: tuple[Column | str, Column | None, Column]
) -> DataFrame:
    """Fan out each row into one message per (topic, key, value) route with a non-null topic.

    Messages keep the source row's ``message_id`` for traceability.
    """
    rows = [
        {"topic": topic, "msg_key": F.lit(key).cast("string"), "msg_value": value}
        for topic, key, value in routes
    ]
    return df.select("message_id", records(rows)).where(F.col("topic").isNotNull())
