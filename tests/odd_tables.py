"""Small tables of edge-case rows. All values, including the corrupted ones, are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

from roadrisk.operators.messages import ADDRESS_FIELDS, EVENT_FIELDS, PREDICTION_FIELDS
from roadrisk.operators.requests import REQUEST_DEFAULTS
from roadrisk.schemas import (
    CASUALTY_COUNT_COLUMNS,
    COORDINATE_COLUMNS,
    FACTOR_COLUMNS,
    WEATHER_READING_COLUMNS,
    ROAD_FLAG_COLUMNS,
)

_random = random.Random(7)

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

# 02:30 on this day does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "Rain",
    "rain",
    "Rain ",
    "A condition with a very long name",
    "\uff21",
    "\U0001f327",
)

INVALID_JSON_OBJECTS = (
    None,
    "",
    "null",
    "[]",
    '[{"id": "x"}]',
    "7",
    '"text"',
    "{",
    '{"id": "cut',
    "{'id': 'x'}",
    "{} {}",
)

EDGE_CASE_JSON_VALUES = (
    None,
    True,
    False,
    0,
    7,
    -3,
    2.5,
    4.0,
    1e-7,
    3e12,
    2**40,
    "7",
    "007",
    "-2.50",
    "1e3",
    " 4",
    "",
)
EDGE_CASE_JSON_VALUES += (
    "true",
    "null",
    "NaN",
    "text",
    '{"a": 1}',
    "[1]",
    [],
    [1, "a"],
    {"a": [1]},
)


def _pick(*values):
    return _random.choice(values)


def _pick_biased(default, *alternatives):
    return default if _random.random() < 0.8 else _pick(*alternatives)


def _corrupt_fields(record: dict) -> dict:
    fields = {
        name: _pick_biased(value, value, *EDGE_CASE_JSON_VALUES)
        for name, value in record.items()
    }
    return {name: value for name, value in fields.items() if _random.random() < 0.95}


def _make_accident(row_index: int) -> dict:
    edge_case_timestamps = (
        None,
        DST_GAP_TIMESTAMP,
        datetime(2022, 1, 1),
        datetime(2022, 12, 31, 23, 59, 59, 500_000),
        datetime(2023, 1, 1),
        datetime(2023, 9, 29, 23, 59, 59, 999_999),
        datetime(2023, 9, 30),
        datetime(2024, 2, 29),
        datetime(2024, 3, 31, 23, 59, 59, 500_000),
    )
    return {
        "accident_id": 2**33 + row_index,
        "severity": _pick_biased(_pick(1, 2, 2, 3), None, 0, 5, -1),
        "start_time": _pick_biased(
            datetime(2023, 4, 1) + timedelta(hours=_random.randrange(8760)),
            *edge_case_timestamps,
        ),
        **{
            name: _pick_biased(
                _random.randrange(160) / 4, 0.0, 1e6, 35.0, *NON_FINITE_VALUES
            )
            for name in COORDINATE_COLUMNS
        },
        "state": _pick(
            None, "", "aa", "AA", "AA", "BB", *(f"S{digit}" for digit in range(10))
        ),
        **{name: _pick(*EDGE_CASE_STRINGS) for name in ("city", "county")},
        **{
            name: _pick_biased(_random.randrange(-8, 400) / 4, *NON_FINITE_VALUES)
            for name in WEATHER_READING_COLUMNS
        },
        "pressure": _pick(*NON_FINITE_VALUES),
        "visibility": _pick(0.0, -0.1, 2.0, 10.0, None),
        "weather_condition": _pick(
            *EDGE_CASE_STRINGS, "Unknown", *(f"Kind {i}" for i in range(12))
        ),
        "sunrise_sunset": _pick(None, "Day", "Night", ""),
        **{flag: _pick(None, True, False) for flag in ROAD_FLAG_COLUMNS},
        "junction": _pick(None, False),
    }


def _make_class_scores() -> list[dict]:
    rows = [
        {
            "accident_id": 2**33 + id_offset,
            "class_index": class_index,
            "probability": _pick_biased(
                [0.5, _pick(0.0, 0.0, 0.25, 0.5)],
                None,
                [],
                [0.5],
                [0.5, None],
                [0.0, math.nan],
            ),
        }
        for id_offset in range(-5, 300)
        for class_index in (-1, 0, 1, 2, 3, 4)
    ]
    return rows + rows[::7]


def _make_factor() -> str | None:
    placeholders = (
        None,
        "",
        " \t",
        "Unspecified",
        "UNSPECIFIED\xa0",
        "None",
        "null",
        "NaN",
    )
    variants = (
        "Ice",
        "ice",
        "\tIce\u3000",
        "Ice  on road",
        "\U0001f697" * 21,
        "A very long factor " * 4,
    )
    return _pick(
        *placeholders, *variants, *(f"Factor {_random.randrange(60)}" for _ in range(8))
    )


def _make_collision(collision_id: int) -> dict:
    edge_case_dates = (
        None,
        "",
        "2021-02-30",
        "2021-2-3",
        " 2021-02-03",
        "2021-02-03 10:00",
        "2020-01-01",
        "2023-12-31T",
        "soon",
    )
    return {
        "collision_id": collision_id,
        "crash_date": _pick_biased(
            f"{_random.randint(2019, 2024)}-05-1{collision_id % 10}T00:00:00.000",
            *edge_case_dates,
        ),
        "crash_time": _pick(
            None,
            "",
            "0:05",
            "07:45",
            "23:59",
            "24:00",
            "9",
            ":30",
            "007:00",
            " 7:00",
            "noon",
        ),
        "borough": _pick(*EDGE_CASE_STRINGS),
        "latitude": _pick_biased(
            40.0 + _random.randrange(20) / 1000, 0.0, *NON_FINITE_VALUES
        ),
        "longitude": _pick_biased(
            -74.0 + _random.randrange(20) / 1000, 0.0, -214.0, *NON_FINITE_VALUES
        ),
        **{
            name: _pick(None, 0, 0, 1, 3, 2**31 - 1 if collision_id == 5 else 0)
            for name in CASUALTY_COUNT_COLUMNS
        },
        **{name: _make_factor() for name in FACTOR_COLUMNS},
    }


def _make_page_record() -> object:
    collision_id = _random.randint(280, 340)
    record = {
        name: value
        for name, value in _make_collision(collision_id).items()
        if isinstance(value, str)
    }
    record |= _corrupt_fields(
        {
            "latitude": "40.5",
            "longitude": -73.25,
            **dict.fromkeys(CASUALTY_COUNT_COLUMNS, "1"),
        }
    )
    edge_case_ids = (
        collision_id,
        f"00{collision_id}",
        f"{collision_id}.0",
        f"{collision_id}.5",
        "0",
        0,
        "",
        "tbd",
        None,
    )
    record |= {
        "collision_id": _pick_biased(str(collision_id), *edge_case_ids),
        "number_of_persons_killed": _pick(
            "1.0", "0.5", "007", "12-3", 2.0, "3000000000", "\xa0"
        ),
        _pick("on_street_name", "Borough", "location"): _pick(
            None, " ", "Mill Lane", 0, {"latitude": "40.5"}
        ),
    }
    return _pick_biased(
        {name: value for name, value in record.items() if _random.random() < 0.8},
        record,
        None,
        5,
        [],
        {},
    )


def _make_pages() -> list[dict]:
    bodies = [json.dumps([_make_page_record() for _ in range(12)]) for _ in range(15)]
    bodies += [
        "[]",
        "",
        "null",
        '{"error": true}',
        bodies[0][:-30],
        bodies[1] + "]",
        bodies[2],
    ]
    page_ids = _random.sample(range(2**33, 2**33 + 100), len(bodies))
    return [
        {"page_id": page_id, "fetched_at": DST_GAP_TIMESTAMP, "body": body}
        for page_id, body in zip(page_ids, bodies)
    ]


def _make_timestamp() -> datetime:
    return DST_GAP_TIMESTAMP + timedelta(
        seconds=150 * _random.randrange(-25, 25),
        microseconds=_pick(0, 0, 1, -1, 120_000),
    )


def _make_coordinates() -> dict:
    return {
        "latitude": _pick_biased(
            _pick(40.04, 40.044, 40.05, -0.04, 0.0), 40.1234565, *NON_FINITE_VALUES
        ),
        "longitude": _pick_biased(
            _pick(-74.0, -74.0, -74.05), -74.0, *NON_FINITE_VALUES
        ),
    }


def _make_report(row_index: int) -> dict:
    return {
        "report_id": 2**33 + row_index,
        "event_id": _pick(None, "E1", "E2", "12"),
        "event_time": _pick_biased(
            _make_timestamp(),
            None,
            DST_GAP_TIMESTAMP - timedelta(days=9),
            DST_GAP_TIMESTAMP + timedelta(hours=16),
        ),
        "state": _pick(None, "AA", "AA", "aa", "BB", "ZZ"),
        **{
            name: _pick(*EDGE_CASE_STRINGS)
            for name in ("city", "neighborhood", "street")
        },
        **_make_coordinates(),
        **{flag: _pick(None, True, False) for flag in ROAD_FLAG_COLUMNS},
    }


def _make_observation(row_index: int) -> dict:
    descriptions = (
        "HEAVY rain and snow",
        "heavy snow",
        "heavy overcast",
        "bright moonlight, partly",
        "light snow",
    )
    descriptions += (
        "slight rain",
        "overcast",
        "scattered",
        "partly sunny",
        "",
        None,
        5,
    )
    condition = {
        "main": _pick(
            "Clouds",
            "Drizzle",
            "Mist",
            "mist",
            "Rain",
            "Snow",
            "Ash",
            "",
            "12",
            12,
            None,
        )
    }
    payload = {
        "main": _pick_biased(
            {"temp": _random.randrange(9000) / 100, "humidity": 61, "pressure": 1013},
            {"temp": "55"},
        ),
        "wind": _pick_biased({"speed": 4.25}, {"speed": 0}, {}, [], None),
        "visibility": _pick(800, 20_000, 1609.34, "900", None),
        "clouds": _pick({"all": 40}, {"all": 40.5}, {"all": "40"}, 7, None),
        "weather": _pick_biased(
            [
                condition | {"description": _pick(*descriptions)},
                _pick({"main": "Fog"}, 5),
            ],
            [condition],
            [],
            condition,
        ),
    }
    return {
        "observation_id": 2**33 + row_index,
        "observed_at": _make_timestamp(),
        **_make_coordinates(),
        "payload": (
            json.dumps(payload) if row_index % 12 else _pick(*INVALID_JSON_OBJECTS)
        ),
    }


def _make_message(row_index: int) -> dict:
    topic = _pick(
        "accident-all",
        "accident-all",
        "accident-predictions",
        "accident-predictions",
        "accident-bv",
        "x",
    )
    defaults_by_type = {
        "string": "Word",
        "double": 12.5,
        "int": _random.randrange(8),
        "boolean": True,
        "array<double>": [1, 0.0],
    }
    fields = (
        PREDICTION_FIELDS if topic == "accident-predictions" else EVENT_FIELDS
    ) | ADDRESS_FIELDS
    edge_case_timestamps = (
        "2024-02-30T10:00:00",
        "2024-03-01 10:00:00",
        "2024-03-01T10:00:00Z",
        "2024-03-01T24:00:00",
        "2024-03-01",
    )
    payload = {
        name: defaults_by_type[data_type] for name, data_type in fields.items()
    } | {
        "timestamp": _pick_biased(
            _pick(DST_GAP_TIMESTAMP.isoformat(), "2023-12-31T23:59:59.123456789"),
            *edge_case_timestamps,
        ),
        "state": _pick("BV", "BV", "BV", "bv", "AA"),
        "city": _pick("Town", "", None),
        "sunrise_sunset": _pick("Day", "Night"),
        "visibility": _pick(10, 2.5, -0.1),
        "ID": "a field of another name",
    }
    return {
        "message_id": 2**33 + row_index,
        "topic": topic,
        "received_at": datetime(2024, 3, 4)
        + _pick(*map(timedelta, (-5, -1e-11, 0, 2))),
        "msg_value": (
            json.dumps(_corrupt_fields(payload))
            if row_index % 9
            else _pick("{}", *INVALID_JSON_OBJECTS)
        ),
    }


def _make_request(row_index: int) -> dict:
    body = {
        name: _pick_biased(value, *EDGE_CASE_JSON_VALUES)
        for name, value in REQUEST_DEFAULTS.items()
        if _random.random() < 0.4
    }
    body["note"] = "unknown fields are ignored"
    raw_body = json.dumps(body) if row_index % 9 else _pick("{}", *INVALID_JSON_OBJECTS)
    return {
        "request_id": 2**33 + row_index,
        "received_at": DST_GAP_TIMESTAMP,
        "body": raw_body,
    }


_observations = [_make_observation(i) for i in range(400)]

EDGE_CASE_TABLES = {
    "accidents": [_make_accident(i) for i in range(400)],
    "class_scores": _make_class_scores(),
    "prediction_requests": [_make_request(i) for i in range(400)],
    "collisions": [_make_collision(i) for i in range(300)],
    "collision_pages": _make_pages(),
    "incident_reports": [_make_report(i) for i in range(400)],
    "weather_observations": _observations + _observations[::5],
    "topic_messages": _random.sample([_make_message(i) for i in range(900)], 900),
    "state_names": [
        {"state": "AA", "state_name": "Aaland", "map_name": "District of Aaland"},
        {"state": "BB", "state_name": "Beeland", "map_name": "Beeland"},
        {"state": "CC", "state_name": "Ceeland", "map_name": "Ceeland"},
    ],
}
