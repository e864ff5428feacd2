"""Parse weather observations and join them to incidents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions import weather
from roadrisk.functions.clock import MICROS_PER_SECOND, epoch_micros
from roadrisk.functions.json_fields import JsonObject, parse_json, mask_string_values
from roadrisk.functions.numbers import finite_or_null, round_half_up
from roadrisk.operators.columns import with_column_evaluated_once
from roadrisk.operators.joins import asof_join
from roadrisk.schemas import COORDINATE_COLUMNS, WEATHER_READING_COLUMNS

WEATHER_TTL_SECONDS = 300

# Defaults for incidents with no matching observation; the default temperature depends on the lookup.
DEFAULT_READINGS = {
    "humidity": 50.0,
    "pressure": 29.92,
    "visibility": 10.0,
    "wind_speed": 5.0,
}
DEFAULT_CONDITION = "Clear"

_PAYLOAD_SCHEMA = """struct<
    main: struct<temp: double, humidity: double, pressure: double>,
    wind: struct<speed: double>,
    visibility: double,
    clouds: struct<all: int>,
    weather: array<string>>"""


@dataclass(frozen=True)
class WeatherLookup:
    """Settings for matching observations to incidents on coordinates rounded to ``decimals`` places."""

    decimals: int
    accept_stale: bool
    standard_temperature: float

    def cell(self) -> dict[str, Column]:
        """Return the grid cell key expressions, which are null for null or non-finite coordinates."""
        return {
            f"_cell_{name}": round_half_up(finite_or_null(F.col(name)), self.decimals)
            for name in COORDINATE_COLUMNS
        }


FRESH_NEARBY = WeatherLookup(decimals=1, accept_stale=False, standard_temperature=55.0)
LAST_KNOWN = WeatherLookup(decimals=2, accept_stale=True, standard_temperature=50.0)


def parse_observations(observations: DataFrame) -> DataFrame:
    """Replace ``payload`` with readings in the historical data's units, ``condition``, ``description`` and ``clouds``.

    Responses missing temperature, humidity, pressure, wind speed or condition are dropped.
    """
    response = JsonObject("_reply", "payload")
    weather_entry = JsonObject("_sky", "get(_reply.weather, 0)")
    parsed = with_column_evaluated_once(
        observations, "_reply", parse_json(response.source, _PAYLOAD_SCHEMA)
    )
    masked_payload = parse_json(
        mask_string_values("payload"), "struct<weather: array<string>>"
    )
    is_string_entry = F.col("payload").rlike(r'\[\s*"') & (
        F.get(masked_payload["weather"], 0) == ""
    )
    parsed_entry = parse_json(
        weather_entry.source, "struct<main: string, description: string>"
    )
    parsed = with_column_evaluated_once(
        parsed, "_sky", F.when(~is_string_entry, parsed_entry)
    )
    fields = {
        "temperature": round_half_up(finite_or_null(response.value("main.temp")), 1),
        "humidity": round_half_up(finite_or_null(response.value("main.humidity")), 1),
        "pressure": weather.pressure_in_inches(
            finite_or_null(response.value("main.pressure"))
        ),
        "visibility": weather.visibility_in_miles(response.value("visibility")),
        "wind_speed": round_half_up(finite_or_null(response.value("wind.speed")), 1),
        "condition": weather_entry.text("main"),
        "description": weather_entry.text("description"),
        "clouds": F.coalesce(response.value("clouds.all"), F.lit(0)),
    }
    return (
        parsed.withColumns(fields)
        .dropna(
            subset=["temperature", "humidity", "pressure", "wind_speed", "condition"]
        )
        .drop("payload", "_reply", "_sky")
    )


def classify_conditions(parsed: DataFrame) -> DataFrame:
    """Add ``base_condition``, ``is_adverse_weather`` and ``refined_condition`` to parsed observations."""
    base_condition = F.col("base_condition")
    return parsed.withColumn(
        "base_condition", weather.canonical_condition(F.col("condition"))
    ).withColumns(
        {
            "is_adverse_weather": weather.is_adverse_weather(base_condition),
            "refined_condition": weather.refine_condition(
                base_condition, F.col("description")
            ),
        }
    )


def enrich_with_weather(
    reports: DataFrame, observations: DataFrame, lookup: WeatherLookup = FRESH_NEARBY
) -> DataFrame:
    """As-of join each report to the latest valid observation in its grid cell, falling back to default weather.

    Adds ``observation_id`` and ``is_stale`` (null when unmatched), the five readings,
    ``weather_condition``, ``refined_condition`` and ``is_adverse_weather``. Staleness is measured in event
    time, and timestamp ties are broken by the highest observation id.
    """
    cell_keys = lookup.cell()
    keyed_observations = (
        classify_conditions(parse_observations(observations))
        .withColumns({**cell_keys, "_time": epoch_micros(F.col("observed_at"))})
        .select(
            *cell_keys,
            "_time",
            "observation_id",
            *WEATHER_READING_COLUMNS,
            "base_condition",
            "refined_condition",
        )
    )
    keyed_reports = reports.withColumns(
        {**cell_keys, "_time": epoch_micros(F.col("event_time"))}
    )
    matched = asof_join(keyed_reports, keyed_observations, list(cell_keys), "_time")
    match = F.col("match")
    is_stale = (
        F.col("_time") - match["_time"] >= WEATHER_TTL_SECONDS * MICROS_PER_SECOND
    )
    if not lookup.accept_stale:
        matched = matched.withColumn("match", F.when(~is_stale, match))
    defaults = {"temperature": lookup.standard_temperature, **DEFAULT_READINGS}
    return matched.select(
        *reports.columns,
        "match.observation_id",
        is_stale.alias("is_stale"),
        *(
            F.coalesce(match[name], F.lit(defaults[name])).alias(name)
            for name in WEATHER_READING_COLUMNS
        ),
        F.coalesce(match["base_condition"], F.lit(DEFAULT_CONDITION)).alias(
            "weather_condition"
        ),
        F.coalesce(match["refined_condition"], F.lit(DEFAULT_CONDITION)).alias(
            "refined_condition"
        ),
        weather.is_adverse_weather(match["base_condition"]).alias("is_adverse_weather"),
    )


def _filter_to_report_cells(
    reports: DataFrame, observations: DataFrame, lookup: WeatherLookup
) -> DataFrame:
    cell_keys = lookup.cell()
    report_cells = reports.withColumns(cell_keys).select(*cell_keys).distinct()
    return (
        observations.withColumns(cell_keys)
        .join(report_cells, list(cell_keys), "left_semi")
        .drop(*cell_keys)
    )


def _time_pruning_predicate(reports: DataFrame, lookup: WeatherLookup) -> Column:
    """Build a predicate on ``observed_at`` that can be pushed down to the scan to skip files.

    Reports are bucketed by log2 of their lateness. This yields at most 64 time ranges, and a late
    report adds its own range instead of widening the range of the other reports.
    """
    event_time = F.col("event_time")
    minute_bounds = (
        reports.where(event_time.isNotNull())
        .groupBy(
            F.floor(epoch_micros(event_time) / (60 * MICROS_PER_SECOND)).alias("minute")
        )
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
    )
    lateness_bucket = F.floor(
        F.log2(F.max("minute").over(Window.partitionBy()) - F.col("minute") + 1)
    )
    lower_bound = F.min("first") - F.make_dt_interval(secs=F.lit(WEATHER_TTL_SECONDS))
    buckets = minute_bounds.withColumn("lateness", lateness_bucket).groupBy("lateness")
    predicate = F.lit(False)
    for _, *bounds in buckets.agg(
        lower_bound.cast("string"), F.max("last").cast("string")
    ).collect():
        start, end = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        predicate |= (
            F.col("observed_at") <= end
            if lookup.accept_stale
            else F.col("observed_at").between(start, end)
        )
    return predicate


def prune_observations(
    reports: DataFrame, observations: DataFrame, lookup: WeatherLookup
) -> DataFrame:
    """Filter out observations whose time or grid cell cannot match any report, without parsing payloads."""
    return _filter_to_report_cells(
        reports, observations.where(_time_pruning_predicate(reports, lookup)), lookup
    )


def latest_observations(observations: DataFrame, lookup: WeatherLookup) -> DataFrame:
    """Return the latest valid observation for each grid cell, with its raw payload."""
    cell_keys = lookup.cell()
    with_raw_row = observations.withColumn(
        "_row",
        F.struct("observed_at", "observation_id", *COORDINATE_COLUMNS, "payload"),
    )
    valid_observations = (
        parse_observations(with_raw_row)
        .withColumns(cell_keys)
        .dropna(subset=[*cell_keys, "observed_at"])
    )
    return (
        valid_observations.groupBy(*cell_keys)
        .agg(F.max("_row").alias("_row"))
        .select("_row.*")
        .select(*observations.columns)
    )


def last_known_observations(
    reports: DataFrame, latest: DataFrame, history: DataFrame, lookup: WeatherLookup
) -> DataFrame:
    """Like :func:`prune_observations`, but for observations of any age, using the :func:`latest_observations` output.

    ``history`` is read only for reports that are older than the latest observation in their cell.
    """
    cell_keys = lookup.cell()
    latest_times = latest.withColumns(cell_keys).select(*cell_keys, "observed_at")
    late_reports = (
        reports.withColumns(cell_keys)
        .join(latest_times, list(cell_keys))
        .where(F.col("event_time") < F.col("observed_at"))
    )
    return _filter_to_report_cells(reports, latest, lookup).unionByName(
        prune_observations(late_reports, history, lookup)
    )
