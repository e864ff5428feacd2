"""Parse and validate JSON prediction requests, in which every field is optional."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.json_fields import JsonObject, parse_json
from roadrisk.operators.columns import with_column_evaluated_once
from roadrisk.schemas import to_struct_ddl

# Request fields and their default values. Each field's type is inferred from its default.
REQUEST_DEFAULTS = {
    "latitude": 34.0522,
    "longitude": -118.2437,
    "hour": 8,
    "day_of_week": 3,
    "temperature": 70.0,
    "humidity": 50.0,
    "pressure": 29.92,
    "visibility": 10.0,
    "wind_speed": 5.0,
    "weather_condition": "Clear",
    "sunrise_sunset": "Day",
    "crossing": 0.0,
    "junction": 0.0,
    "traffic_signal": 1.0,
}


def _field_or_default(body: JsonObject, name: str) -> Column:
    """Return the parsed field, its default if it is missing, or null if it cannot be parsed."""
    default = REQUEST_DEFAULTS[name]
    value = (
        body.text(name)
        if isinstance(default, str)
        else F.coalesce(body.decimal(name), body.bit(name))
    )
    if isinstance(default, int):
        value = value.try_cast("int")
    return F.when(body.value(name).isNull(), default).otherwise(value)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, ``error`` and the 14 typed fields.

    Numeric fields accept numbers, decimal strings and booleans. If the body is not a JSON object or a
    field cannot be parsed, the status is 'rejected' and all fields are null.
    """
    parsed = parse_json(
        "body", to_struct_ddl(dict.fromkeys(REQUEST_DEFAULTS, "string"))
    )
    body = JsonObject("parsed", "body")
    error = F.coalesce(
        F.when(body.is_broken(), "the body is not a JSON object"),
        *(
            F.when(F.col(name).isNull(), f"{name} is unreadable")
            for name in REQUEST_DEFAULTS
        ),
    )
    is_valid = F.col("error").isNull()
    return (
        with_column_evaluated_once(requests, "parsed", parsed)
        .withColumns({name: _field_or_default(body, name) for name in REQUEST_DEFAULTS})
        .withColumn("error", error)
        .withColumns({name: F.when(is_valid, F.col(name)) for name in REQUEST_DEFAULTS})
        .withColumn("status", F.when(is_valid, "ok").otherwise("rejected"))
        .drop("body", "parsed")
    )
