"""Build live accident events from incident reports and derive model inputs from them."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.clock import iso_text, parse_local_timestamp
from roadrisk.functions.features import feature_columns, legacy_serving_features
from roadrisk.functions.numbers import finite_or_null, round_half_up
from roadrisk.operators import messages
from roadrisk.operators.columns import records
from roadrisk.operators.states import attach_state_names
from roadrisk.operators.weather import FRESH_NEARBY, WeatherLookup, enrich_with_weather
from roadrisk.schemas import COORDINATE_COLUMNS

# Inclusive range of hours classified as 'Day'.
DAYLIGHT_HOURS = (6, 18)

# Maps each field required for scoring to the column that is null when the field is missing or invalid.
_REQUIRED_SCORING_FIELDS = {
    **{name: name for name in ("day_of_week", "hour", *COORDINATE_COLUMNS)},
    "timestamp": "month",
}

# Absolute tolerance for comparing training and serving feature values.
_SKEW_TOLERANCE = 1e-9


def add_event_fields(reports: DataFrame, state_names: DataFrame) -> DataFrame:
    """Add the event ``id``, time fields and ``state_name`` to reports, and round their coordinates."""
    event_time = F.col("event_time")
    is_day = F.hour(event_time).between(*DAYLIGHT_HOURS)
    return attach_state_names(reports, state_names).withColumns(
        {
            "id": F.col("event_id"),
            "timestamp": iso_text(event_time),
            "hour": F.hour(event_time),
            "day_of_week": F.dayofweek(event_time),
            "sunrise_sunset": F.when(is_day, "Day").when(~is_day, "Night"),
            **{
                name: round_half_up(finite_or_null(F.col(name)), 6)
                for name in COORDINATE_COLUMNS
            },
        }
    )


def build_events(
    reports: DataFrame,
    observations: DataFrame,
    state_names: DataFrame,
    lookup: WeatherLookup = FRESH_NEARBY,
) -> DataFrame:
    """Build events by enriching reports with weather and event fields.

    ``weather_source`` is 'observed', 'stale' or 'standard' (the fallback weather).
    """
    is_stale = F.col("is_stale")
    weather_source = (
        F.when(is_stale, "stale").when(~is_stale, "observed").otherwise("standard")
    )
    enriched = enrich_with_weather(reports, observations, lookup).withColumn(
        "weather_source", weather_source
    )
    return add_event_fields(enriched, state_names)


def route_events(events: DataFrame, with_address: bool = False) -> DataFrame:
    """Route events, keyed by id, to the nationwide topic and any applicable state and adverse-weather topics."""
    fields = [
        *messages.EVENT_FIELDS,
        *(messages.ADDRESS_FIELDS if with_address else ()),
    ]
    topics = (
        messages.ALL_EVENTS_TOPIC,
        F.when(
            F.col("state_name").isNotNull(),
            F.concat(F.lit(messages.TOPIC_PREFIX), F.lower("state")),
        ),
        F.when(F.col("is_adverse_weather"), messages.ADVERSE_EVENTS_TOPIC),
    )
    encoded = events.withColumns(
        {"message_id": F.col("report_id"), "event": messages.encode(fields)}
    )
    return messages.route_messages(
        encoded, *((topic, F.col("id"), F.col("event")) for topic in topics)
    )


def with_month(events: DataFrame) -> DataFrame:
    """Add ``month``, the remaining model input, derived from the event timestamp."""
    return events.withColumn(
        "month", F.month(parse_local_timestamp(F.col("timestamp"), "T"))
    )


def is_scorable() -> Column:
    """Return whether an event has the required time and location fields. Apply :func:`with_month` first."""
    return reduce(and_, map(F.isnotnull, _REQUIRED_SCORING_FIELDS.values()))


def dead_letters(event_messages: DataFrame) -> DataFrame:
    """Return the raw 'unreadable' and 'unscorable' messages, listing ``bad_fields`` for the latter."""
    events = with_month(messages.decode_events(event_messages)).where(~is_scorable())
    bad_fields = F.array_compact(
        F.array(
            *(
                F.when(F.isnull(column), name)
                for name, column in _REQUIRED_SCORING_FIELDS.items()
            )
        )
    )
    is_malformed = F.col("reason").isNotNull()
    error_columns = {
        "reason": F.when(is_malformed, "unreadable").otherwise("unscorable"),
        "bad_fields": F.when(is_malformed, F.array()).otherwise(bad_fields),
    }
    return events.withColumns(error_columns).selectExpr(
        "message_id", "received_at", "msg_key", "raw AS msg_value", *error_columns
    )


def weather_alerts(events: DataFrame) -> DataFrame:
    """Return the events flagged for adverse weather, with ``alert_level`` set to 'WARNING'."""
    return events.where("is_adverse_weather").withColumn(
        "alert_level", F.lit("WARNING")
    )


def serving_feature_skew(event_messages: DataFrame) -> DataFrame:
    """Measure training-serving skew on these events for the five legacy serving features."""
    numeric_fields = ("hour", "temperature", "humidity", "wind_speed", "visibility")
    fields = {
        "timestamp": "string",
        "sunrise_sunset": "string",
        **dict.fromkeys(numeric_fields, "double"),
    }
    valid_events = (
        with_month(messages.decode(event_messages, fields))
        .dropna(subset=["month", *numeric_fields])
        .where(F.col("visibility") != -0.1)
    )
    training_features = feature_columns()
    comparisons = [
        {
            "feature": name,
            "events": F.count("*"),
            "differing": F.count_if(
                F.abs(training_features[name] - serving_feature) > _SKEW_TOLERANCE
            ),
            "training_mean": F.avg(training_features[name]),
            "serving_mean": F.avg(serving_feature),
        }
        for name, serving_feature in legacy_serving_features(
            F.col("received_at")
        ).items()
    ]
    return valid_events.agg(records(comparisons))
