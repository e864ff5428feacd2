"""Tests for column functions using known inputs and expected outputs."""

import math

import pytest
from pyspark.sql import functions as F

from roadrisk.functions import (
    clock,
    crashes,
    features,
    numbers,
    severity,
    text,
    weather,
)
from roadrisk.functions.json_fields import JsonObject, parse_json
from roadrisk.operators.states import attach_state_codes
from roadrisk.sources.tables import load_table
from tests.support import assert_same_rows


def evaluate_column_function(spark, function, values):
    return [
        row[0]
        for row in spark.range(1)
        .select(F.explode(F.lit(values)))
        .select(function(F.col("col")))
        .collect()
    ]


def with_wall_clock_input(function):
    return lambda value: function(clock.parse_local_timestamp(value, " "))


CASES = {
    "rounding": (
        lambda x: numbers.round_half_up(x, 1),
        {0.25: 0.3, -0.25: -0.2, 1e300: 1e300, -math.inf: -math.inf},
    ),
    "numbers": (
        numbers.parse_number,
        {"-1.5e1": -15.0, ".5": 0.5, "1e999": None, "1f": None, "NaN": None},
    ),
    "stripping": (
        text.strip,
        {"\t\xa0a  b\u3000\n": "a  b", "\u200ba": "\u200ba", " ": ""},
    ),
    "labels": (
        lambda x: text.truncate_label(x, 4, 2, "…"),
        {"abcd": "abcd", "\U0001f697bcde": "\U0001f697b…"},
    ),
    "padding": (lambda x: text.pad_right(x, 3), {"a": "a  ", "abcd": "abcd"}),
    "iso text": (
        with_wall_clock_input(clock.iso_text),
        {
            "2024-03-10 02:30:00.12": "2024-03-10T02:30:00.120000",
            "2024-03-10 02:30:00.0": "2024-03-10T02:30:00",
        },
    ),
    "microseconds": (
        with_wall_clock_input(clock.epoch_micros),
        {
            "1969-12-31 23:59:59.999999": -1,
            "2024-03-10 02:30:00": 1_710_037_800_000_000,
            "2024-02-30 00:00:00": None,
        },
    ),
    "rush hour": (
        features.is_rush_hour,
        {hour: float(hour in (7, 8, 9, 16, 17, 18, 19)) for hour in range(25)},
    ),
    "time of day": (
        features.time_of_day,
        {5: 4, 6: 1, 11: 1, 12: 2, 16: 2, 17: 3, 21: 3, 22: 4, 24: 4},
    ),
    "season": (
        features.season,
        dict(enumerate([4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4], 1)),
    ),
    "weekend": (features.is_weekend, {1: 1, 2: 0, 6: 0, 7: 1}),
    "level names": (
        severity.severity_name,
        {0: None, 1: "Minor", 4: "Severe", 5: None, -(2**31): None},
    ),
    "alerts": (severity.alert_level, {2: None, 3: "WARNING", 4: "CRITICAL", 5: None}),
    "crash hours": (
        crashes.crash_hour,
        {"0:05": 0, "07:45": 7, "23": 23, "24:00": None, "7\n:00": None},
    ),
    "conditions": (
        weather.canonical_condition,
        {"Drizzle": "Light Rain", "mist": "mist", "Ash": "Ash"},
    ),
    "refined conditions": (
        lambda description: weather.refine_condition(F.lit("Base"), description),
        {
            "HEAVY snow": "Heavy Snow",
            "heavy intensity drizzle": "Base",
            "moonlight, partly": "Base",
            None: "Base",
        },
    ),
}


@pytest.mark.parametrize(("function", "answers"), CASES.values(), ids=CASES)
def test_column_function_returns_expected_values(spark, function, answers):
    assert evaluate_column_function(spark, function, list(answers)) == list(
        answers.values()
    )


JSON_CASES = {
    "text": (
        lambda doc: doc.text("a"),
        {'"5"': "5", "5": None, '"true"': "true", "true": None, "[1]": None, '""': ""},
    ),
    "decimal": (
        lambda doc: doc.decimal("a"),
        {'"-2.50"': -2.5, "1e-7": 1e-7, '"1e-7"': None, '" 4"': None},
    ),
    "whole": (
        lambda doc: doc.whole("a", "bigint"),
        {
            '"007"': 7,
            '"1.0"': 1,
            "4e9": 4_000_000_000,
            '"9007199254740993"': 2**53 + 1,
            '"0.5"': None,
            '"12-3"': None,
        },
    ),
    "bit": (
        lambda doc: doc.bit("a"),
        {"true": 1.0, "false": 0.0, '"true"': None, r'"tru\u0065"': None, "1": None},
    ),
    # The malformed JSON strings are synthetic test data.
    "broken": (
        JsonObject.is_broken,
        {"null": False, '1, "a": 2': False, "NaN": True, "1} {": True, '"cut': True},
    ),
}


@pytest.mark.parametrize(("reader", "answers"), JSON_CASES.values(), ids=JSON_CASES)
def test_field_readers_respect_json_types(spark, reader, answers):
    json_df = spark.range(1).select(
        F.explode(F.lit([f'{{"a": {value}}}' for value in answers])).alias("text")
    )
    fields_df = json_df.withColumn(
        "doc", parse_json("text", "struct<a: string>")
    ).select(reader(JsonObject("doc", "text")))
    assert [row[0] for row in fields_df.collect()] == list(answers.values())


def test_predicts_severity_from_normalized_scores(spark):
    def predict_severity(scores):
        probabilities = F.array(
            *severity.normalize_scores([scores[index] for index in range(4)])
        )
        return F.struct(severity.most_likely_severity(probabilities), probabilities)

    actual = evaluate_column_function(
        spark, predict_severity, [[0.0, 1.0, 1.0, 0.0], [0.0] * 4]
    )
    assert list(map(tuple, actual)) == [(2, [0.0, 0.5, 0.5, 0.0]), (1, [0.25] * 4)]


def test_state_code_lookup_matches_either_name_variant(spark, odd_dir):
    names_df = spark.createDataFrame(
        [("Aaland",), ("District of Aaland",), ("Beeland",), ("Nowhere",)],
        ["state_name"],
    )
    actual = dict(
        attach_state_codes(
            names_df, load_table(spark, odd_dir, "state_names")
        ).collect()
    )
    assert actual == {
        "Aaland": "AA",
        "District of Aaland": "AA",
        "Beeland": "BB",
        "Nowhere": None,
    }


@pytest.mark.parametrize(
    "other",
    [[], [{"a": 1.0}] * 2, [{"a": 1}], [{"a": 1.000001}], [{"a": None}], [{"b": 1.0}]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1.0}], other)
