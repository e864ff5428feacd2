"""Load downloaded pages into the collision store, in batch or streaming mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadrisk.operators.collision_records import (
    select_latest_records,
    normalize_records,
    page_records,
)
from roadrisk.operators.collisions import borough_counts, collision_stats
from roadrisk.operators.date_ranges import DateLike
from roadrisk.operators.upsert import MERGE_KEY, upsert_audit
from roadrisk.sources.collision_store import CollisionStore
from roadrisk.sources.documents import write_json
from roadrisk.sources.versions import VersionedFolder
from roadrisk.streaming.sinks import start_foreach_batch
from roadrisk.workspace import run_concurrently


def ingest_pages(
    pages: DataFrame,
    store: CollisionStore,
    replace: bool = False,
    start: DateLike = None,
    end: DateLike = None,
    offset: int = 0,
    limit: int | None = None,
) -> dict:
    """Upsert the records in ``pages`` into the store, or rebuild it from them if ``replace`` is set.

    ``start``, ``end``, ``offset`` and ``limit`` restrict the load to the latest records in a date range.
    The load is idempotent and safe to retry after a failure. Returns a report of load and store statistics,
    which is also written to ``<store>/report`` along with collision counts per borough.
    """
    records = page_records(pages)
    if start or end or offset or limit is not None:
        selected = select_latest_records(records, start, end, offset, limit).select(
            *records.columns
        )
        records = selected.unionByName(records.where(F.col("reason").isNotNull()))
    before_df = store.read()
    if replace:
        before_df = before_df.limit(0)
        written_df = store.rebuild(normalize_records(records))
    else:
        written_df = store.add(normalize_records(records))
        store.compact()
    after_df = store.read()
    with VersionedFolder(store.spark, f"{store.root}/report").new_version() as folder:
        actions = (
            upsert_audit(before_df.join(written_df, MERGE_KEY, "left_semi"), written_df)
            .drop("pages")
            .first,
            collision_stats(after_df).first,
            lambda: borough_counts(after_df).write.json(f"{folder}/boroughs"),
        )
        audit, stats, _ = run_concurrently(
            store.spark, lambda action: action(), actions
        )
        report = {
            "load": audit.asDict() | {"stored_after": stats.collisions},
            "store": stats.asDict(),
        }
        write_json(store.spark, f"{folder}/report.json", report)
    return report


def start_ingestion_stream(
    pages: DataFrame,
    store: CollisionStore,
    interval: str | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Start a streaming query that ingests ``pages`` into the store.

    Each micro-batch writes only its own records, which are immediately visible to readers. The affected
    year partitions are compacted every ``compact_every`` batches.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        store.add(records)
        if (batch_id + 1) % compact_every == 0:
            store.compact()

    return start_foreach_batch(
        normalize_records(page_records(pages)), process_batch, store.root, interval
    )
