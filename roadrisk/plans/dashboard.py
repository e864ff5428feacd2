"""Dashboard queries over historical accident data."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs.export_dashboard import export_dashboard
from roadrisk.operators import conditions, date_ranges, overview, states
from roadrisk.operators.date_ranges import DateLike
from roadrisk.sources.tables import load_table
from roadrisk.workspace import scratch_folder


def _load_accidents(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    return date_ranges.filter_date_range(
        load_table(spark, data_dir, "accidents"), start, end
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Export the dashboard documents and return their metrics. Defaults to the last six months."""
    return export_dashboard(
        _load_accidents(spark, data_dir), scratch_folder(spark, "dashboard"), start, end
    )


def date_range_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date picker presets: all data, and the last one, three and six months."""
    return date_ranges.date_presets(_load_accidents(spark, data_dir))


def accidents_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2022-01-01",
    end: DateLike = "2022-12-31",
) -> DataFrame:
    """Return accidents that started between ``start`` and ``end``, inclusive."""
    return _load_accidents(spark, data_dir, start, end).select(
        "accident_id",
        "start_time",
        "severity",
        "state",
        "city",
        "county",
        "weather_condition",
    )


def accident_summary(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the accident count, distinct location counts, date range and share of severe accidents."""
    return overview.summarize_accidents(_load_accidents(spark, data_dir, start, end))


def monthly_summary_approx(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the accident count and approximate distinct location counts per month."""
    return overview.monthly_summary(_load_accidents(spark, data_dir, start, end))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity distribution of all accidents, including those with a null start time."""
    return overview.severity_distribution(load_table(spark, data_dir, "accidents"))


def time_profile(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Count accidents by hour, day of week and month."""
    return overview.time_profile(_load_accidents(spark, data_dir, start, end))


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary card metrics for each preset date range."""
    return overview.window_highlights(_load_accidents(spark, data_dir))


def road_feature_stats(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the accident count and mean severity per road feature and flag value."""
    return overview.road_feature_stats(_load_accidents(spark, data_dir, start, end))


def road_feature_impact(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Compare accident counts and mean severity with and without each road feature."""
    return overview.road_feature_impact(_load_accidents(spark, data_dir, start, end))


def state_risk_ranking(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the ten states with the highest share of severe accidents."""
    return states.state_risk_ranking(_load_accidents(spark, data_dir, start, end))


def state_stats(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the accident count and mean severity, temperature and visibility per state."""
    return states.state_stats(_load_accidents(spark, data_dir, start, end))


def state_severity_breakdown(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Count accidents by state and severity."""
    return states.state_severity_breakdown(_load_accidents(spark, data_dir, start, end))


def state_map_intensity(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return each state's shading intensity for the national choropleth map."""
    state_names = load_table(spark, data_dir, "state_names")
    return states.state_intensity(
        _load_accidents(spark, data_dir, start, end), state_names
    )


def top_city_per_state(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the city with the most accidents in each state."""
    return states.top_city_per_state(_load_accidents(spark, data_dir, start, end)).drop(
        "rank"
    )


def top_weather_conditions(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the top 15 weather conditions by accident count."""
    return conditions.top_weather_conditions(
        _load_accidents(spark, data_dir, start, end)
    )


def severity_by_weather(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Count accidents at each severity level per weather condition."""
    return conditions.severity_by_weather(_load_accidents(spark, data_dir, start, end))


def weather_headlines(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the most common condition and the one with the highest severe share among the eight charted."""
    return conditions.weather_highlights(_load_accidents(spark, data_dir, start, end))


def temperature_stats(
    spark: SparkSession, data_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Return the mean, minimum and maximum temperature across accidents."""
    return conditions.temperature_stats(_load_accidents(spark, data_dir, start, end))
