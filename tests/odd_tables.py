"""Generate small random tables with far more data quality issues than real feeds.

Values are drawn from low-cardinality sets, so ties, duplicate keys and rounding midpoints are
common. All names and the malformed JSON and CSV are synthetic test data.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from lapledger.domain import SECTOR_COLUMNS, WEATHER_MEASURES
from lapledger.schemas import ENDPOINT_TABLES
from tests.rows import NAN, at, response

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEAMS = [
    "Red",
    "Red",
    "Red ",
    'Bleu, "Équipe"',
    "two\r\nlines",
    "",
    None,
    "Ａ",
    "\U0001f3ce",
]
COMPOUNDS = ["MEDIUM", "MEDIUM", "HARD", "HARD", "SOFT", "medium", "", None]
CARS = range(1, 9)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = Random(seed)
    sessions = [_random_session(rng, key) for key in range(1, 41)]
    # Keys 41 and 42 are missing from the sessions table, and session 40 has no child rows.
    session_keys = [*range(1, 40), 41, 42]
    session_driver_keys = [
        {"session_key": key, "driver_number": car + 10 * (key % 3)}
        for key in session_keys
        for car in CARS
    ]

    def generate_rows(
        row_factory, max_per_key: int, parent_keys=session_driver_keys
    ) -> list[dict]:
        rows = [
            {**parent_key, **row_factory(rng)}
            for parent_key in parent_keys
            for _ in range(rng.randint(0, max_per_key))
        ]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    tables = {
        "sessions": sessions,
        "meetings": [
            (key, 2022 + key % 3, rng.choice(TEAMS), "a,\n" * key) for key in range(9)
        ],
        "drivers": generate_rows(_random_entry, 2),
        "laps": generate_rows(_random_lap, 24),
        "positions": generate_rows(_random_position, 5),
        "stints": generate_rows(_random_stint, 4),
        "pit_stops": generate_rows(_random_pit_stop, 6),
        "weather": generate_rows(
            _random_weather_sample, 30, [{"session_key": key} for key in session_keys]
        ),
        "session_results": generate_rows(
            lambda r: {"position": r.choice([0, 1, 1, 2, 3, 4, None])}, 2
        ),
        "championship_drivers": generate_rows(_random_published_standing, 2),
        "standings_files": [
            _random_standings_file(rng, file_id) for file_id in range(14)
        ],
    }
    tables["feed_responses"] = [
        _random_response(rng, response_id, tables) for response_id in range(500)
    ]
    return tables


def _random_measurement(rng: Random, *values: float) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < 0.06 else rng.choice(values)


def _random_timestamp(rng: Random) -> datetime:
    return at(
        rng.choice([0, 299.999, 300, 300.000001, 390.5, 600, 1500, 4000, 90_000, -7000])
    )


def _random_session(rng: Random, session_key: int) -> dict:
    return {
        "session_key": session_key,
        "meeting_key": rng.choice([1, 2, 3, 4, None]),
        "year": rng.choice([2022, 2023, 2024, 2024, 2025, 2025, 2025, 2026]),
        "session_name": rng.choice(
            ["Race"] * 7 + ["Qualifying"] * 3 + ["Sprint", "Race ", None]
        ),
        "session_type": rng.choice(["Race", "Race", "Practice", None]),
        "location": rng.choice(["Monza"] * 4 + ["monza", "Ås", "Ås", "", None]),
        "circuit_short_name": rng.choice([*"ABCDEFG", None]),
        "date_start": rng.choice(
            [None, *(at(days=day) for day in (0, 0, 1, 2, 9, 40, 41, 400))]
        ),
    }


def _random_entry(rng: Random) -> dict:
    return {
        "meeting_key": rng.choice([1, 2, None]),
        "full_name": rng.choice(["Zoé", "Zoé", "Al", None]),
        "name_acronym": rng.choice(["ZOE", "ALA", None]),
        "team_name": rng.choice(TEAMS),
        "country_code": rng.choice(["ITA", "SWE", "ita", None]),
    }


def _random_lap(rng: Random) -> dict:
    segment_codes = [None, [], [None], [1, None, 2], [2048] * 3]
    return {
        "meeting_key": rng.choice([1, None]),
        "lap_number": rng.choice([1, 2, 3, 4, 5, 6, 63, 64, 300]),
        "date_start": None if rng.random() < 0.1 else _random_timestamp(rng),
        **{
            sector: _random_measurement(rng, 30.1, 30.2, 29.995)
            for sector in SECTOR_COLUMNS
        },
        **{
            speed: _random_measurement(rng, 300.0, 301.5)
            for speed in ("i1_speed", "i2_speed", "st_speed")
        },
        "is_pit_out_lap": rng.choice([False] * 8 + [True, None]),
        "lap_duration": _random_measurement(
            rng, 90.5, 90.501, 95.5, 95.501, 300.0, rng.randint(-2, 900) / 8
        ),
        **{f"segments_sector_{n}": rng.choice(segment_codes) for n in (1, 2, 3)},
    }


def _random_position(rng: Random) -> dict:
    return {
        "date": _random_timestamp(rng),
        "position": rng.choice([0, 1, 2, 3, 10, 11, None]),
    }


def _random_stint(rng: Random) -> dict:
    return {
        "stint_number": rng.randint(1, 4),
        "lap_start": rng.choice([-3, 1, 2, 2, 3, 3, 4, 64, None]),
        "lap_end": rng.choice([0, 3, 4, 6, 63, 64, 1_000_000, None]),
        "compound": rng.choice(COMPOUNDS),
    }


def _random_pit_stop(rng: Random) -> dict:
    durations = (24.125, 24.135, 24.12, 24.13, 1.005, 8.345, 900.0)
    return {
        "lap_number": rng.choice([1, 1, 2, 2, 3, 63, None]),
        "pit_duration": _random_measurement(rng, *durations),
        "lane_duration": _random_measurement(rng, *durations[:2]),
    }


def _random_weather_sample(rng: Random) -> dict:
    values = (0.0, 1.0, 0.05, -0.05, -0.25, 20.15, 350.0)
    return {
        "date": _random_timestamp(rng),
        **{name: _random_measurement(rng, *values) for name in WEATHER_MEASURES},
    }


def _random_published_standing(rng: Random) -> dict:
    return {
        "points_current": _random_measurement(rng, 0.5, 25.0),
        "position_current": rng.choice([1, None]),
    }


def _random_standings_file(rng: Random, file_id: int) -> dict:
    seasons = ["2023", "2024.0", '"2025"', "2024.00", " 2024", "2022", ""]
    fields = ["x", " y ", '"a, b"', '"say ""hi"""', "", '""', "NC", "back\\slash"]
    lines = [
        ",".join([rng.choice(seasons), *rng.choices(fields, k=rng.randint(0, 8))])
        for _ in range(rng.randint(0, 25))
    ]
    content = rng.choice(["\n", "\r\n"]).join(
        ["2024,header", *lines, '2025,"left open,1', ""]
    )
    kind = ["driver", "constructor", "Driver"][file_id % 3]
    return {
        "file_id": file_id,
        "kind": kind,
        "content": content if file_id > 1 else None,
    }


def _random_response(rng: Random, response_id: int, tables: dict) -> dict:
    endpoint = rng.choice([*ENDPOINT_TABLES, "laps", "weather", "Laps"])
    session_key = rng.randint(25, 42)
    table = tables[ENDPOINT_TABLES[endpoint.lower()]]
    rows = [row for row in table if row["session_key"] == session_key] or table
    omitted_field = rng.choice([None, None, *rows[0]])
    records = [
        _random_api_record(rng, row, omitted_field)
        for row in rng.choices(rows, k=rng.randint(1, 12))
    ]
    body = json.dumps(records, indent=rng.choice([None, 1]))
    edge_case_bodies = [
        *("[]", "", "7", "{}", None, body[:-2], body + "]", body + body),
        records[0],
        {"error": None},
        [1, None, "{}", [records[0]], {"error": "busy"}, *records],
    ]
    return response(
        response_id,
        endpoint,
        session_key,
        body if rng.random() < 0.6 else rng.choice(edge_case_bodies),
        fetched_at=at(rng.randint(0, 3)),
        status=rng.choice([200] * 7 + [429, 502, None]),
    )


def _random_api_record(rng: Random, row: dict, omitted_field: str | None) -> dict:
    """Convert a row to an API record, dropping ``omitted_field`` and randomly corrupting values."""
    record = {"origin": {"error": 1, "position": 5}} if rng.random() < 0.1 else {}
    for name, value in rng.sample(list(row.items()), len(row)):
        if isinstance(value, datetime):
            value = value.astimezone(
                timezone(timedelta(hours=rng.choice([0, 2, -5])))
            ).isoformat()
            value = rng.choice([value] * 8 + [value[:19], "2024-13-41T10:00:00Z"])
        elif value != value:
            value = "n/a"
        elif not isinstance(value, str | None) and rng.random() < 0.1:
            value = rng.choice(
                ["12", 7, 1.5, True, None, [1, "x", 3], {"lap_number": 9}]
            )
        if name != omitted_field:
            record[name] = value
    return record
