"""Tests for dashboard exports, reports, random sampling and approximate aggregations."""

import json
import math
from collections import Counter
from datetime import date, datetime

import pytest

from roadrisk.jobs.export_dashboard import export_dashboard
from roadrisk.jobs.report_factors import report_factors
from roadrisk.operators import conditions, overview, states
from roadrisk.operators.date_ranges import (
    filter_date_range,
    filter_trailing_months,
    trailing_window,
)
from roadrisk.operators.sampling import sample_rows, train_test_split
from roadrisk.plans import dashboard, preparation, preparation_sql
from roadrisk.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def read_latest_documents(output_dir):
    return {
        path.stem: json.loads(path.read_text(encoding="utf-8"))
        for path in max(output_dir.iterdir()).glob("*.json")
    }


def test_exported_documents_match_individual_queries(spark, odd_dir, tmp_path):
    accidents = load_table(spark, odd_dir, "accidents")
    export_dashboard(accidents, str(tmp_path))
    documents = read_latest_documents(tmp_path)
    recent_df = filter_trailing_months(accidents)
    assert set(documents) == {"summary", "states", "time", "weather", "roads"}

    summary = overview.summarize_accidents(recent_df).first()
    severities = collect_rows(
        overview.severity_distribution(recent_df).dropna(subset="severity")
    )
    assert documents["summary"] == {
        "total_accidents": summary.accidents,
        **{name: summary[name] for name in ("states", "cities", "counties")},
        "date_range": {"start": "2023-09-30", "end": "2024-03-31"},
        "severity_distribution": {
            str(row["severity"]): row["accidents"] for row in severities
        },
    }

    breakdown = [
        {"state": entry["state"], "severity": int(severity), "accidents": count}
        for entry in documents["states"]
        for severity, count in entry.pop("severity_breakdown").items()
    ]
    assert_same_rows(breakdown, states.state_severity_breakdown(recent_df).dropna())
    state_stats_df = states.state_stats(recent_df).dropna(subset="state")
    assert_same_rows(
        documents["states"],
        state_stats_df.withColumnRenamed("accidents", "total_accidents"),
    )

    for row in collect_rows(overview.time_profile(recent_df)):
        assert (
            documents["time"][f"by_{row['grain']}"][str(row["bucket"])]
            == row["accidents"]
        )

    weather = documents["weather"]
    top_conditions_df = conditions.top_weather_conditions(recent_df).select(
        "weather_condition", "accidents"
    )
    assert weather["weather_conditions"] == dict(top_conditions_df.collect())
    assert (
        tuple(weather["temperature"].values())
        == conditions.temperature_stats(recent_df).first()[1:]
    )
    for row in collect_rows(conditions.severity_by_weather(recent_df)):
        assert (
            weather["severity_by_weather"][row["weather_condition"]].get("2", 0)
            == row["severity_2"]
        )

    roads = {
        (feature, *entry.values())
        for feature, entries in documents["roads"].items()
        for entry in entries
    }
    assert roads == set(map(tuple, overview.road_feature_stats(recent_df).collect()))


def test_rerun_replaces_exported_documents(spark, odd_dir, tmp_path):
    accidents = load_table(spark, odd_dir, "accidents")
    export_dashboard(accidents, str(tmp_path), end=date(2022, 12, 31))
    summary = read_latest_documents(tmp_path)["summary"]
    assert summary["date_range"] == {"start": "2022-01-01", "end": "2022-12-31"}
    assert (
        summary["total_accidents"]
        == filter_date_range(accidents, end="2022-12-31").count()
    )

    assert (
        export_dashboard(accidents, str(tmp_path), "1990-01-01", "1990-12-31").count()
        == 0
    )
    documents = read_latest_documents(tmp_path)
    assert (documents["summary"]["total_accidents"], documents["states"]) == (0, [])


def test_large_documents_contain_all_entries_in_order(spark, tmp_path):
    # Synthetic names include JSON special characters to exercise escaping.
    names = [f'{i:04d}",\n\u00e9]}}' for i in range(3000)]
    rows = [
        {
            "start_time": datetime(2023, 3, 1),
            "severity": 2,
            "state": name,
            "weather_condition": name,
        }
        for name in [*names, names[-1]]
    ]
    input_dir = write_tables(
        tmp_path, accidents=[{"accident_id": i, **row} for i, row in enumerate(rows)]
    )
    export_dashboard(
        load_table(spark, input_dir, "accidents").repartition(5), str(tmp_path / "out")
    )
    documents = read_latest_documents(tmp_path / "out")
    names_by_count_desc = [names[-1], *names[:-1]]
    assert [entry["state"] for entry in documents["states"]] == names_by_count_desc
    expected_counts = [
        (name, {"2": 1 + (name == names[-1])}) for name in names_by_count_desc
    ]
    assert list(documents["weather"]["severity_by_weather"].items()) == expected_counts
    assert (
        max(
            map(len, next(tmp_path.glob("out/*/states.json")).read_bytes().splitlines())
        )
        < 200
    )


def test_trailing_window_start_is_clamped_to_month_end(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        accidents=[{"accident_id": 1, "start_time": datetime(2023, 3, 31, 23, 59)}],
    )
    accidents = load_table(spark, input_dir, "accidents")
    assert [trailing_window(accidents, months).start for months in (1, 6)] == [
        "2023-02-28",
        "2022-09-30",
    ]


def test_factor_report_formatting(spark, tmp_path):
    collisions = [
        {
            "collision_id": i,
            "contributing_factor_vehicle_1": "Ice",
            "number_of_persons_injured": 1,
        }
        for i in range(1500)
    ]
    collisions.append(
        {
            "collision_id": -1,
            "contributing_factor_vehicle_2": " Glare",
            "number_of_persons_killed": 200,
        }
    )
    input_dir = write_tables(tmp_path / "tables", collisions=collisions)
    report_factors(load_table(spark, input_dir, "collisions"), str(tmp_path / "report"))
    lines = next(tmp_path.glob("report/*/report.txt")).read_text().splitlines()
    assert lines[3:6] == [
        "  Collisions: 1,501",
        "  Factor instances: 1,501",
        "  Distinct factors: 2",
    ]
    assert lines[8:10] == [
        f"   1. {'Ice':50}    1,500 (99.93%)",
        f"   2. {'Glare':50}        1 ( 0.07%)",
    ]
    assert lines[12:14] == ["  Injured: 1,500", "  Killed: 200"]
    assert lines[-2].split() == [
        "1.",
        "Glare",
        "injured",
        "0",
        "killed",
        "200",
        "impact",
        "2,000",
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_monthly_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT date_trunc('month', start_time)::DATE AS month_start, count(*) AS accidents,
            count(DISTINCT [state]) AS states, count(DISTINCT [city]) AS cities, count(DISTINCT [county]) AS counties
        FROM accidents WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = collect_rows(
        dashboard.monthly_summary_approx(spark, input_dir).orderBy("month_start")
    )
    for estimate, exact in zip(estimates, run_sql(input_dir, exact_sql), strict=True):
        assert (estimate["month_start"], estimate["accidents"]) == (
            exact["month_start"],
            exact["accidents"],
        )
        for name in ("states", "cities", "counties"):
            assert abs(estimate[name] - exact[name]) <= 0.03 * exact[name]


def assert_unbiased_sample(population, sampled_ids, fraction):
    """Assert that sample sizes are within four standard deviations of expected, overall and per large group."""
    key_funcs = (
        lambda row: "all",
        lambda row: row["severity"],
        lambda row: row["state"],
        lambda row: row["start_time"] and row["start_time"].year,
    )
    for key_func in key_funcs:
        sample_counts = Counter(
            key_func(row) for row in population if row["accident_id"] in sampled_ids
        )
        for group, size in Counter(map(key_func, population)).items():
            assert size < 500 or abs(
                sample_counts[group] - fraction * size
            ) <= 4 * math.sqrt(size * fraction * (1 - fraction))


def test_sample_is_unbiased(spark, data_dir):
    sampled_ids = [
        row["accident_id"]
        for row in collect_rows(preparation.sample_accidents(spark, data_dir))
    ]
    assert len(sampled_ids) == len(set(sampled_ids))
    assert_unbiased_sample(
        read_table_rows(data_dir, "accidents"), set(sampled_ids), 0.1
    )


def test_split_is_complete_and_unbiased(spark, data_dir):
    rows = collect_rows(preparation.train_test_split(spark, data_dir))
    valid_ids = {
        row["accident_id"] for row in run_sql(data_dir, preparation_sql.CLEAN_ACCIDENTS)
    }
    assert sorted(row["accident_id"] for row in rows) == sorted(valid_ids)
    population = [
        row
        for row in read_table_rows(data_dir, "accidents")
        if row["accident_id"] in valid_ids
    ]
    assert_unbiased_sample(
        population, {row["accident_id"] for row in rows if row["split"] == "test"}, 0.2
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).toDF("accident_id")
    assert_same_rows(
        train_test_split(sample_rows(df, 0.5)),
        train_test_split(sample_rows(df.repartition(7), 0.5)),
    )
    assert collect_rows(sample_rows(df, 0.5)) != collect_rows(
        sample_rows(df, 0.5, seed=1)
    )
    assert sample_rows(df, 1).count() == 2000


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, math.nan])
def test_rejects_invalid_sample_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(1), fraction)
