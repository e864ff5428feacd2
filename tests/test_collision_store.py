"""Tests for ingesting pages into the collision store."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.jobs.ingest_collisions import ingest_pages, start_ingestion_stream
from roadrisk.operators.collision_records import (
    BROKEN_PAGE,
    RECORD_REASONS,
    ZERO_ID,
    select_latest_records,
    page_records,
)
from roadrisk.operators.upsert import STORED_FIELDS, upsert_collisions
from roadrisk.plans import collisions, collisions_sql
from roadrisk.schemas import COLLISION_FIELDS, to_schema_ddl
from roadrisk.sources.collision_pages import read_page_files, stream_page_files
from roadrisk.sources.collision_store import (
    BoundingBox,
    CollisionStore,
    read_collisions,
)
from roadrisk.sources.tables import empty_table, load_table
from roadrisk.workspace import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    uncommit_last_batch,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def write_pages(pages_dir, pages):
    pages_dir.mkdir(exist_ok=True)
    for page in pages:
        (pages_dir / f"page-{page['page_id']}.json").write_text(
            page["body"], encoding="utf-8"
        )
    return str(pages_dir)


def make_page(page_id, *records):
    return {"page_id": page_id, "body": json.dumps(records, indent=1)}


@pytest.fixture
def store(spark, odd_dir, tmp_path):
    return CollisionStore(
        spark, str(tmp_path / "store"), seed=f"{odd_dir}/collisions.parquet"
    )


def test_ingestion_is_idempotent_after_partial_failure(
    spark, odd_dir, store, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("made-up failure")

    pages_df = read_page_files(
        spark,
        write_pages(tmp_path / "pages", read_table_rows(odd_dir, "collision_pages")),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr("roadrisk.sources.collision_store.write_files", fail_write)
        ingest_pages(pages_df, store)
    audit = run_sql(odd_dir, collisions_sql.COLLISION_UPSERT_AUDIT)[0]
    for _ in range(2):
        report = ingest_pages(pages_df, store)
        assert_same_rows(
            read_collisions(spark, store.root),
            run_sql(odd_dir, collisions_sql.MERGED_COLLISIONS),
        )
        assert (
            report["store"]["collisions"]
            == report["load"]["stored_after"]
            == audit["stored_after"]
        )
    assert (
        sum(row["reason"] in RECORD_REASONS for row in collect_rows(store.rejected()))
        == audit["rejected"]
    )


def test_late_pages_and_replayed_batches_give_same_result(
    spark, odd_dir, store, tmp_path
):
    pages = sorted(
        read_table_rows(odd_dir, "collision_pages"), key=lambda row: -row["page_id"]
    )
    for batch in (pages[:7], pages[7:14], pages[14:]):
        stream_df = stream_page_files(spark, write_pages(tmp_path / "pages", batch))
        start_ingestion_stream(stream_df, store, compact_every=2).awaitTermination()
        if batch[0] is pages[0]:
            assert read_collisions(spark, store.root).count() > len(
                read_table_rows(odd_dir, "collisions")
            )
            uncommit_last_batch(tmp_path / "store")
    assert_same_rows(
        read_collisions(spark, store.root),
        run_sql(odd_dir, collisions_sql.MERGED_COLLISIONS),
    )


def test_ingestion_merges_extra_fields_and_reports_load_metrics(spark, tmp_path):
    store = CollisionStore(spark, str(tmp_path / "store"))
    first_page = make_page(
        1,
        {
            "collision_id": "7",
            "borough": "NORTH",
            "street": "Old",
            "location": {"x": 1},
        },
    )
    revision = {"collision_id": 7, "street": "New", "location": " "}
    second_page = make_page(2, revision, {"collision_id": "8"}, {"collision_id": "0"})
    ingest_pages(
        read_page_files(spark, write_pages(tmp_path / "first", [first_page])), store
    )
    # The third page is deliberately truncated.
    second_load_dir = write_pages(
        tmp_path / "second", [second_page, {"page_id": 3, "body": '[{"collision_id'}]
    )
    report = ingest_pages(read_page_files(spark, second_load_dir), store)

    extras = store.read().where("collision_id = 7").first().extras
    assert {name: entry.value for name, entry in extras.items()} == {
        "street": "New",
        "location": '{"x":1}',
    }
    expected_counts = {
        "broken_pages": 1,
        "received": 3,
        "rejected": 1,
        "inserted": 1,
        "updated": 1,
        "stored_after": 2,
    }
    assert report["load"] == expected_counts
    assert {
        (row["page_id"], row["reason"]) for row in collect_rows(store.rejected())
    } == {(2, ZERO_ID), (3, BROKEN_PAGE)}
    boroughs_df = spark.read.json(
        str(max((tmp_path / "store" / "report").iterdir()) / "boroughs")
    )
    assert collect_rows(boroughs_df) == [
        {"borough": "NORTH", "collisions": 1, "rank": 1}
    ]


def test_reload_with_limit_keeps_only_latest_records(spark, store, tmp_path):
    records = (
        {"collision_id": year, "crash_date": f"{year}-06-01", "borough": "NORTH"}
        for year in range(2015, 2025)
    )
    pages_df = read_page_files(
        spark, write_pages(tmp_path / "pages", [make_page(1, *records)])
    )
    ingest_pages(pages_df, store, replace=True, end="2022-12-31", offset=1, limit=3)
    assert sorted(row.collision_id for row in store.read().collect()) == [
        2019,
        2020,
        2021,
    ]
    filtered_df = store.read().where("crash_year = 2020 AND borough = 'NORTH'")
    assert (
        "= 2020)], PushedFilters: [IsNotNull(borough), EqualTo(borough,NORTH)]"
        in get_executed_plan(filtered_df)
    )


def test_store_files_are_sorted_by_borough_and_location(spark, data_dir, tmp_path):
    CollisionStore(
        spark, str(tmp_path), seed=f"{data_dir}/collisions.parquet"
    ).compact()
    files = list(tmp_path.glob("table/*/crash_year=*/*.parquet"))
    assert files
    for path in files:
        rows = (
            pq.ParquetFile(path).read(["borough", "latitude"]).drop_null().to_pylist()
        )
        sort_keys = [
            (row["borough"], math.floor(row["latitude"] * 100))
            for row in rows
            if math.isfinite(row["latitude"])
        ]
        assert sort_keys == sorted(sort_keys)


def test_ingestion_rewrites_only_affected_year_partitions(spark, tmp_path):
    def ingest_page(page_id, *records):
        existing_files = set(tmp_path.glob("store/table/*/*/*.parquet"))
        ingest_pages(
            read_page_files(
                spark,
                write_pages(
                    tmp_path / f"pages-{page_id}", [make_page(page_id, *records)]
                ),
            ),
            store,
        )
        return {
            path.parent.name[-4:]
            for path in set(tmp_path.glob("store/table/*/*/*.parquet")) - existing_files
        }

    store = CollisionStore(spark, str(tmp_path / "store"))
    dated_records = (
        {"collision_id": year, "crash_date": f"{year}-06-01"}
        for year in range(2018, 2022)
    )
    ingest_page(1, *dated_records, {"collision_id": 1})
    (unaffected_file,) = tmp_path.glob("store/table/*/crash_year=2021/*.parquet")
    assert ingest_page(2, {"collision_id": 2018, "borough": "NORTH"}) == {"2018"}
    assert ingest_page(3, {"collision_id": 2019, "crash_date": "2020-01-01"}) == {
        "2020"
    }
    assert unaffected_file.as_uri().replace("%3D", "=") in store.read().inputFiles()
    assert sorted(
        map(
            tuple,
            store.read().select("collision_id", "crash_year", "borough").collect(),
        )
    ) == [
        (1, None, None),
        (2018, 2018, "NORTH"),
        (2019, 2020, None),
        (2020, 2020, None),
        (2021, 2021, None),
    ]


def test_lookup_matches_filtered_full_scan(spark, data_dir):
    assert_same_rows(
        collisions.collisions_lookup(spark, data_dir),
        run_sql(data_dir, collisions_sql.COLLISIONS_LOOKUP),
    )


def test_lookup_pushes_down_filters_and_open_bounds_exclude_non_finite_values(
    spark, spark_settings, store
):
    spark_settings({"spark.sql.maxMetadataStringLength": 2000})
    store.compact()
    plan = get_executed_plan(
        store.lookup(
            "2019-07-01", "2021-06-30", "NORTH", BoundingBox(1.0, 2.0, 3.0, 4.0), [7, 8]
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2019[^\]]*<= 2021", plan)
    pushed_filters = plan.partition("PushedFilters")[2]
    assert all(
        f"({name}," in pushed_filters
        for name in ("crash_date", "borough", "latitude", "longitude", "collision_id")
    )
    latitudes = [
        row.latitude for row in store.lookup().collect() if row.latitude is not None
    ]
    assert store.lookup(box=BoundingBox(south=0.0)).count() == sum(
        0 <= latitude < math.inf for latitude in latitudes
    )


def test_every_record_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    rejection_cases = [
        ("not_object", '{"collision_id": 5}'),
        ("not_object", ""),
        ("not_object", None),
        ("not_object", [{"collision_id": 5}]),
        ("missing_id", {}),
        ("missing_id", {"collision_id": "\t "}),
        ("unreadable_id", {"collision_id": "0.5"}),
        ("unreadable_id", {"collision_id": True}),
        ("unreadable_id", {"collision_id": "9" * 19}),
        ("zero_id", {"collision_id": "000"}),
    ]
    valid_record = {
        "collision_id": "007",
        "borough": {"a": 1},
        "crash_date": False,
        "crash_time": 9,
    }
    valid_record |= {
        "vehicle_type_code1": [],
        "vehicle_type_code2": '["":',
        "vehicle_type_code3": "true",
    }
    # The second page is deliberately truncated.
    pages = [
        make_page(1, *(record for _, record in rejection_cases), valid_record),
        {"page_id": 2, "body": "[{"},
        make_page(3),
    ]
    input_dir = write_tables(tmp_path, collision_pages=pages)
    *rejected_rows, malformed_page = (
        collisions.quarantined_collision_records(spark, input_dir)
        .orderBy("page_id", "position")
        .collect()
    )
    assert [
        (row.reason, json.loads(row.record)) for row in rejected_rows
    ] == rejection_cases
    assert tuple(malformed_page) == (2, 0, None, "broken_page", "[{", None)
    (row,) = collisions.normalize_collision_records(spark, input_dir).collect()
    assert (
        row.position,
        row.collision_id,
        row.borough,
        row.crash_date,
        row.crash_time,
    ) == (11, 7, None, None, "9")
    assert (row.vehicle_type_code1, row.vehicle_type_code2, row.vehicle_type_code3) == (
        None,
        '["":',
        "true",
    )


def test_offset_without_limit_returns_remaining_records(spark, odd_dir):
    records_df = page_records(load_table(spark, odd_dir, "collision_pages"))
    combined_df = select_latest_records(records_df, limit=20).unionByName(
        select_latest_records(records_df, offset=20)
    )
    assert_same_rows(combined_df, select_latest_records(records_df))


def test_page_filename_must_contain_page_number(spark, tmp_path):
    (tmp_path / "page.json").write_text("[]")
    with pytest.raises(Exception, match="must hold its number"):
        read_page_files(spark, str(tmp_path)).collect()


_revision_strategy = st.tuples(
    st.integers(1, 3), st.sampled_from([None, "A", "B"]), st.sampled_from([None, 0, 1])
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(_revision_strategy, st.sampled_from(["first", "second", "both"])),
        min_size=6,
        max_size=20,
    )
)
def test_upsert_is_independent_of_page_batching(spark, pages):
    expected, records = {}, []
    for page_id, ((collision_id, borough, injured), batch) in enumerate(pages):
        values = {
            "collision_id": collision_id,
            "borough": borough,
            "number_of_persons_injured": injured,
        }
        non_null_values = {
            name: value for name, value in values.items() if value is not None
        }
        expected[collision_id] = expected.get(collision_id, values) | non_null_values
        records.append(values | {"page_id": page_id, "position": 1, "batch": batch})
    fields = {
        "page_id": "bigint",
        "position": "int",
        **COLLISION_FIELDS,
        "extras": "map<string, string>",
    }
    updates_df = spark.createDataFrame(
        records, to_schema_ddl(fields | {"batch": "string"})
    )
    target_df = empty_table(spark, to_schema_ddl(STORED_FIELDS))
    for batch in ("first", "second"):
        target_df = materialize(
            upsert_collisions(
                target_df, updates_df.where(updates_df.batch.isin(batch, "both"))
            ),
            "merged",
        )
    assert_same_rows(
        target_df.select("collision_id", "borough", "number_of_persons_injured"),
        list(expected.values()),
    )
