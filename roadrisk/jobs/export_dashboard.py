"""Export the dashboard's data as JSON documents."""

from pyspark.sql import DataFrame

from roadrisk.operators.date_ranges import (
    DateWindow,
    DateLike,
    date_range,
    filter_date_range,
    trailing_window,
)
from roadrisk.operators.snapshot import (
    dashboard_documents,
    dashboard_entries,
    dashboard_items,
    select_displayed_items,
)
from roadrisk.sources.documents import export_documents
from roadrisk.sources.versions import VersionedFolder
from roadrisk.workspace import materialize

DEFAULT_MONTHS = 6


def _resolve_window(accidents: DataFrame, start: DateLike, end: DateLike) -> DateWindow:
    if start is None and end is None:
        return trailing_window(accidents, DEFAULT_MONTHS)
    if start is None or end is None:
        date_bounds = date_range(accidents).first()
        return DateWindow(start or date_bounds.start_date, end or date_bounds.end_date)
    return DateWindow(start, end)


def export_dashboard(
    accidents: DataFrame, output_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Atomically replace the summary, states, time, weather and roads documents in ``output_dir``.

    The window defaults to the last six months of data. If only one bound is given, the other defaults to the
    earliest or latest date in the data. Returns the counts shown in the charts, one row per section and item.
    """
    window = _resolve_window(accidents, start, end)
    items = materialize(
        dashboard_items(filter_date_range(accidents, *window)), "dashboard-items"
    )
    with VersionedFolder(
        accidents.sparkSession, output_dir
    ).new_version() as version_dir:
        export_documents(
            dashboard_documents(items, window), dashboard_entries(items), version_dir
        )
    return select_displayed_items(items)
