"""Queries for ingesting city collisions and analysing their contributing factors."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.jobs.ingest_collisions import ingest_pages, start_ingestion_stream
from roadrisk.jobs.report_factors import report_factors
from roadrisk.operators import collisions, factors
from roadrisk.operators.collision_records import (
    EMPTY_PAGE,
    latest_first_order,
    select_latest_records,
    normalize_records,
    page_records,
)
from roadrisk.operators.date_ranges import DateLike
from roadrisk.operators.upsert import upsert_audit
from roadrisk.schemas import COLLISION_FIELDS
from roadrisk.sources.collision_store import BoundingBox, CollisionStore
from roadrisk.sources.tables import (
    load_table,
    split_by_outcome,
    stream_table,
    table_path,
    write_by_outcome,
)
from roadrisk.workspace import scratch_folder

_DATE_RANGE = {"start": "2019-07-01", "end": "2021-06-30"}
_BOUNDING_BOX = {
    "box": BoundingBox(south=39.102562, north=39.13, west=-98.196073, east=-98.16)
}

# Keyword arguments for ``CollisionStore.lookup``, one set per access pattern the store is optimized for.
DEFAULT_LOOKUPS = {
    "dates": _DATE_RANGE,
    "borough": {"borough": "KELMORE"},
    "box": _BOUNDING_BOX,
    "combined": {**_DATE_RANGE, **_BOUNDING_BOX, "borough": "WEST ORLEN"},
    "id": {"ids": (4000000101, 4000000102, 4000000103)},
}


def _load_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "collisions")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_records(load_table(spark, data_dir, "collision_pages"))


def _load_factor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.factor_totals(_load_collisions(spark, data_dir))


def _scratch_store(spark: SparkSession, data_dir: str) -> CollisionStore:
    return CollisionStore(
        spark,
        scratch_folder(spark, "collision-store"),
        seed=table_path(data_dir, "collisions"),
    )


def newest_collision_records(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2020-01-01",
    end: DateLike = "2023-12-31",
    offset: int = 0,
    limit: int = 1000,
) -> DataFrame:
    """Return the latest downloaded records in a date range, as a trial load would select them."""
    rank = F.row_number().over(Window.orderBy(*latest_first_order())) + offset
    return select_latest_records(
        _load_records(spark, data_dir), start, end, offset, limit
    ).select(
        rank.alias("rank"),
        "page_id",
        "position",
        "crash_date",
        "raw_collision_id",
        "borough",
    )


def normalize_collision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows for downloaded records with an id. Malformed pages and other records are quarantined."""
    written = write_by_outcome(
        normalize_records(_load_records(spark, data_dir)),
        scratch_folder(spark, "records"),
    )
    extra_fields = F.sort_array(F.array_distinct(F.map_keys("extras"))).alias(
        "extra_fields"
    )
    return split_by_outcome(written).accepted.select(
        "page_id", "position", *COLLISION_FIELDS, extra_fields
    )


def quarantined_collision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed pages (at position 0) and rejected records that a load quarantines, with reasons."""
    store = CollisionStore(spark, scratch_folder(spark, "collision-store"))
    store.add(normalize_records(_load_records(spark, data_dir)))
    fetch_times = load_table(spark, data_dir, "collision_pages").select(
        "page_id", "fetched_at"
    )
    quarantined = (
        store.rejected()
        .where(F.col("reason") != EMPTY_PAGE)
        .join(fetch_times, "page_id")
    )
    is_page_error = F.col("position").isNull()
    payload_cols = {
        "page_body": F.when(is_page_error, F.col("raw")),
        "record": F.when(~is_page_error, F.col("raw")),
    }
    with_payload = quarantined.withColumns(payload_cols).fillna(0, "position")
    return with_payload.select(
        "page_id", "position", "fetched_at", "reason", *payload_cols
    )


def collisions_lookup(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Mapping] = DEFAULT_LOOKUPS
) -> DataFrame:
    """Compact the store, run each named lookup against it and union the results."""
    store = _scratch_store(spark, data_dir)
    store.compact()
    results = (
        store.lookup(**filters).select(F.lit(name).alias("lookup"), "*")
        for name, filters in lookups.items()
    )
    return reduce(DataFrame.union, results)


def collision_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and rejects that loading the pages would produce."""
    return upsert_audit(
        _load_collisions(spark, data_dir),
        normalize_records(_load_records(spark, data_dir)),
    )


def ingest_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pages into the store and return its contents."""
    store = _scratch_store(spark, data_dir)
    ingest_pages(load_table(spark, data_dir, "collision_pages"), store)
    return store.read().select(*COLLISION_FIELDS)


def reload_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the store from the pages and count collisions by year and borough."""
    store = _scratch_store(spark, data_dir)
    store.rebuild(normalize_records(_load_records(spark, data_dir)))
    return (
        store.read()
        .groupBy("crash_year", "borough")
        .agg(F.count("*").alias("collisions"))
    )


def collision_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pages into the store with a streaming query and return its contents."""
    store = _scratch_store(spark, data_dir)
    pages = stream_table(
        spark, table_path(data_dir, "collision_pages"), "collision_pages"
    )
    start_ingestion_stream(pages, store).awaitTermination()
    return store.read().select(*COLLISION_FIELDS)


def collision_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of the stored collisions."""
    return collisions.collision_stats(_load_collisions(spark, data_dir))


def borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions per borough, in descending order of count."""
    return collisions.borough_counts(_load_collisions(spark, data_dir))


def collision_times_and_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each collision's date, calendar fields, hour and casualty score."""
    return collisions.derive_times_and_scores(_load_collisions(spark, data_dir))


def collision_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize collisions, factors, injuries and fatalities as totals and averages."""
    return factors.collision_overview(_load_factor_totals(spark, data_dir))


def collision_factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contributing factor report and return the 50 most frequent factors."""
    return report_factors(
        _load_collisions(spark, data_dir), scratch_folder(spark, "factor-report")
    )


def factor_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per collision and vehicle with a valid contributing factor."""
    return factors.unpivot_factors(_load_collisions(spark, data_dir))


def factor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent factors."""
    return factors.rank_by_frequency(_load_factor_totals(spark, data_dir))


def factor_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 factors by total casualty score."""
    return factors.rank_by_total_score(_load_factor_totals(spark, data_dir))


def factors_by_mean_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 factors by mean casualty score."""
    return factors.rank_by_mean_score(_load_factor_totals(spark, data_dir))


def factors_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 factors by number of people injured."""
    return factors.rank_by_injured(_load_factor_totals(spark, data_dir))


def most_dangerous_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten factors by impact, weighting each fatality as ten injuries."""
    return factors.rank_by_impact(_load_factor_totals(spark, data_dir))


def factors_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by borough for the ten most frequent factors."""
    return factors.top_factors_by(factor_instances(spark, data_dir), "borough", 10)


def factors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by year for the five most frequent factors."""
    return factors.top_factors_by(factor_instances(spark, data_dir), "crash_year", 5)


def factors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by hour of day for the five most frequent factors."""
    return factors.top_factors_by(factor_instances(spark, data_dir), "crash_hour", 5)


def multi_factor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collisions with two, three, four and five factors."""
    return factors.multi_factor_histogram(_load_collisions(spark, data_dir))
