"""Parse downloaded pages into typed collision records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.crashes import crash_date
from roadrisk.functions.json_fields import JsonObject, json_elements, parse_json
from roadrisk.functions.text import is_not_blank
from roadrisk.operators.columns import with_column_evaluated_once
from roadrisk.operators.date_ranges import DateLike
from roadrisk.schemas import COLLISION_FIELDS, to_struct_ddl

# Reason codes for pages that yield no records.
BROKEN_PAGE = "broken_page"
EMPTY_PAGE = "empty_page"

# Record rejection reasons, in the order they are checked.
RECORD_REASONS = NOT_OBJECT, MISSING_ID, UNREADABLE_ID, ZERO_ID = (
    "not_object",
    "missing_id",
    "unreadable_id",
    "zero_id",
)

RECORD_FIELDS = {
    "page_id": "bigint",
    "position": "int",
    **COLLISION_FIELDS,
    "extras": "map<string, string>",
    "reason": "string",
    "raw": "string",
}


def page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with ``page_id``, a 1-based ``position`` and the ``raw`` JSON.

    A page without records yields one row with a ``reason``, a null position and the full body in ``raw``.
    """
    elements = F.col("elements")
    reason = F.when(elements.isNull(), BROKEN_PAGE).when(
        F.size(elements) == 0, EMPTY_PAGE
    )
    return (
        with_column_evaluated_once(pages, "elements", json_elements("body"))
        .select(
            "page_id",
            "elements",
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("body")).alias("body"),
        )
        .select(
            "page_id",
            "reason",
            "body",
            F.posexplode_outer(elements).alias("offset", "record"),
        )
        .select(
            "page_id",
            (F.col("offset") + 1).alias("position"),
            "reason",
            F.coalesce("record", "body").alias("raw"),
        )
    )


def latest_first_order() -> list[Column]:
    """Return the sort order used by :func:`select_latest_records`."""
    return [F.desc("crash_date"), F.asc("page_id"), F.asc("position")]


def select_latest_records(
    records: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Select a subset of :func:`page_records` output for a limited or trial load.

    Filters to the inclusive date range, skips the latest ``offset`` records and keeps the next ``limit``.
    Adds the parsed ``crash_date`` and the uncleaned ``raw_collision_id`` and ``borough``.
    """
    schema = to_struct_ddl(
        dict.fromkeys(("crash_date", "collision_id", "borough"), "string")
    )
    selected_df = with_column_evaluated_once(
        records.where(F.col("reason").isNull()), "head", parse_json("raw", schema)
    ).select(
        *records.columns,
        crash_date(F.col("head.crash_date")).alias("crash_date"),
        F.col("head.collision_id").alias("raw_collision_id"),
        "head.borough",
    )
    if start is not None:
        selected_df = selected_df.where(
            F.col("crash_date") >= F.lit(start).cast("date")
        )
    if end is not None:
        selected_df = selected_df.where(F.col("crash_date") <= F.lit(end).cast("date"))
    if limit is not None:
        return selected_df.orderBy(*latest_first_order()).offset(offset).limit(limit)
    if offset:
        # Use an anti join, since an offset without a limit would send all remaining records through one task.
        skipped_df = selected_df.orderBy(*latest_first_order()).limit(offset)
        return selected_df.join(skipped_df, ["page_id", "position"], "left_anti")
    return selected_df


def _cast_field(record: JsonObject, name: str) -> Column:
    data_type = COLLISION_FIELDS[name]
    if data_type == "string":
        text = record.text_or_number(name)
        return F.when(is_not_blank(text), text)
    if data_type == "double":
        return record.decimal(name)
    return record.whole(name, data_type)


def normalize_records(records: DataFrame) -> DataFrame:
    """Parse :func:`page_records` output into the :data:`RECORD_FIELDS` schema. Blank and invalid values become null.

    In string fields, numbers are kept as text, while objects, arrays and booleans are invalid.
    ``extras`` holds unrecognized fields as strings. A record without a valid ID gets one of the ``RECORD_REASONS``.
    """
    json_expr = "if(position IS NULL, NULL, raw)"
    record = JsonObject("parsed", "raw")
    extras = F.map_filter(
        parse_json(json_expr, RECORD_FIELDS["extras"]),
        lambda name, value: ~name.isin(*COLLISION_FIELDS) & is_not_blank(value),
    )
    rejection_reason = (
        F.when(record.is_broken(), NOT_OBJECT)
        .when(~is_not_blank(record.value("collision_id")).eqNullSafe(True), MISSING_ID)
        .when(F.col("collision_id").isNull(), UNREADABLE_ID)
        .when(F.col("collision_id") == 0, ZERO_ID)
    )
    return (
        with_column_evaluated_once(
            records,
            "parsed",
            parse_json(
                json_expr, to_struct_ddl(dict.fromkeys(COLLISION_FIELDS, "string"))
            ),
        )
        .withColumns(
            {
                **{name: _cast_field(record, name) for name in COLLISION_FIELDS},
                "extras": extras,
            }
        )
        .withColumn("reason", F.coalesce("reason", rejection_reason))
        .select(*RECORD_FIELDS)
    )
