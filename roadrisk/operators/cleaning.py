"""Clean raw accident records for model training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.clock import time_parts
from roadrisk.functions.features import CATEGORY_DEFAULTS, feature_columns
from roadrisk.functions.numbers import finite_or_null, is_finite, percent
from roadrisk.functions.severity import is_valid
from roadrisk.schemas import WEATHER_READING_COLUMNS


def _has_time_and_location() -> Column:
    return (
        F.col("start_time").isNotNull()
        & is_finite(F.col("latitude"))
        & is_finite(F.col("longitude"))
    )


def _is_complete() -> Column:
    return F.col("severity").isNotNull() & _has_time_and_location()


def filter_scorable_accidents(accidents: DataFrame) -> DataFrame:
    """Keep accidents with a start time and finite coordinates, the only fields required for scoring."""
    return accidents.where(_has_time_and_location())


def drop_incomplete(accidents: DataFrame) -> DataFrame:
    """Drop accidents that lack a severity, a start time or finite coordinates."""
    return accidents.where(_is_complete())


def add_severity_label(accidents: DataFrame) -> DataFrame:
    """Keep severities 1 to 4 and add a zero-based ``label`` column."""
    severity = F.col("severity")
    return accidents.where(is_valid(severity)).withColumn(
        "label", severity.cast("double") - 1
    )


def filter_valid_accidents(accidents: DataFrame) -> DataFrame:
    """Keep complete accidents with a valid severity and add their ``label``."""
    return add_severity_label(drop_incomplete(accidents))


def audit_counts() -> list[Column]:
    """Return aggregate expressions counting the rows :func:`filter_valid_accidents` drops, by reason."""
    row_count = F.count("*")
    complete_count = F.count_if(_is_complete())
    valid_count = F.count_if(_is_complete() & is_valid(F.col("severity")))
    return [
        row_count.alias("rows_in"),
        (row_count - complete_count).alias("dropped_incomplete"),
        (complete_count - valid_count).alias("dropped_severity"),
        valid_count.alias("rows_out"),
        percent(valid_count, row_count).alias("retention_percent"),
    ]


def cleaning_audit(accidents: DataFrame) -> DataFrame:
    """Return a single row with the :func:`audit_counts` metrics."""
    return accidents.agg(*audit_counts())


def compute_weather_means(accidents: DataFrame) -> dict[str, float | None]:
    """Compute the mean of each weather column's finite values, or ``None`` if it has none."""
    return (
        accidents.agg(
            *(
                F.avg(finite_or_null(F.col(name))).alias(name)
                for name in WEATHER_READING_COLUMNS
            )
        )
        .first()
        .asDict()
    )


def imputed_columns(means: Mapping[str, float | None]) -> dict[str, Column]:
    """Return expressions that impute null or non-finite readings with ``means`` and null categories with defaults."""
    return {
        **{
            name: F.coalesce(finite_or_null(F.col(name)), F.lit(means[name]))
            for name in WEATHER_READING_COLUMNS
        },
        **{
            name: F.coalesce(name, F.lit(default))
            for name, default in CATEGORY_DEFAULTS.items()
        },
    }


def clean_accidents(accidents: DataFrame) -> DataFrame:
    """Keep valid accidents and impute their missing values."""
    valid_df = filter_valid_accidents(accidents)
    return valid_df.withColumns(imputed_columns(compute_weather_means(valid_df)))


def with_time_parts(accidents: DataFrame) -> DataFrame:
    """Add the remaining model inputs: the hour, day of week and month of the start time."""
    return accidents.withColumns(time_parts(F.col("start_time")))


def select_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by the 21 feature columns."""
    return df.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in feature_columns().items())
    )
