"""Parse weather API responses and enrich incident reports with weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators import weather, weather_cache
from roadrisk.schemas import WEATHER_READING_COLUMNS
from roadrisk.sources.tables import load_table


def _load_parsed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.parse_observations(
        load_table(spark, data_dir, "weather_observations")
    )


def _load_enriched_reports(
    spark: SparkSession, data_dir: str, lookup: weather.WeatherLookup
) -> DataFrame:
    reports = load_table(spark, data_dir, "incident_reports")
    return weather.enrich_with_weather(
        reports, load_table(spark, data_dir, "weather_observations"), lookup
    )


def parse_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated observations in the units the models use."""
    columns = (
        "observation_id",
        "observed_at",
        *WEATHER_READING_COLUMNS,
        "condition",
        "description",
        "clouds",
    )
    return _load_parsed_observations(spark, data_dir).select(*columns).distinct()


def classify_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid observation's condition to the models' categories and flag adverse weather."""
    columns = (
        "observation_id",
        "base_condition",
        "is_adverse_weather",
        "refined_condition",
    )
    return (
        weather.classify_conditions(_load_parsed_observations(spark, data_dir))
        .select(*columns)
        .distinct()
    )


def weather_for_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather observed near each incident in the preceding five minutes, falling back to defaults."""
    enriched = _load_enriched_reports(spark, data_dir, weather.FRESH_NEARBY)
    return enriched.select(
        "report_id", "observation_id", *WEATHER_READING_COLUMNS, "weather_condition"
    )


def last_known_weather_for_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation in each incident's grid cell as of its event time, with no age limit."""
    condition = F.col("refined_condition").alias("weather_condition")
    enriched = _load_enriched_reports(spark, data_dir, weather.LAST_KNOWN)
    return enriched.select(
        "report_id", "observation_id", "is_stale", "temperature", condition
    )


def weather_cache_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incidents that need a weather API call, and map each cache hit to the call it reuses."""
    return weather_cache.weather_cache_calls(
        load_table(spark, data_dir, "incident_reports")
    )
