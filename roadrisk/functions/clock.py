"""Date and time helpers for timezone-naive timestamps (``timestamp_ntz``).

Several built-ins, including ``date_format`` and ``timestampdiff``, convert these values through the
session time zone and shift those that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_timestamp(text: Column, separator: str) -> Column:
    """Parse ``yyyy-MM-dd<separator>HH:mm:ss`` with optional fractional seconds, returning null if invalid."""
    pattern = rf"^{_DATE_PATTERN}{separator}\d\d:\d\d:\d\d(?:\.\d++)?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, appending six-digit microseconds if non-zero."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    seconds = (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def time_parts(time: Column) -> dict[str, Column]:
    """Extract ``hour``, ``day_of_week`` (Sunday is 1) and ``month`` from a timestamp."""
    return {
        "hour": F.hour(time),
        "day_of_week": F.dayofweek(time),
        "month": F.month(time),
    }


def day_name(day_of_week: Column) -> Column:
    """Return the English name for a day of the week (Sunday is 1)."""
    return F.get(F.lit(list(DAY_NAMES)), day_of_week - 1)


def month_label(month: Column) -> Column:
    """Return the three-letter English abbreviation for a month."""
    return F.get(F.lit(list(MONTH_LABELS)), month - 1)
