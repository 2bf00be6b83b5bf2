"""Test ingestion of saved responses. The malformed bodies are synthetic test data."""

import pytest

from lapledger.operators import responses
from lapledger.plans import ingest
from lapledger.schemas import BIGINT, ENDPOINT_TABLES, SCHEMAS, STRING, build_schema
from lapledger.sources.files import SharedPath
from lapledger.sources.keyed import KeyedTable
from lapledger.sources.tables import read_table
from tests.rows import (
    at,
    make_entry,
    list_data_files,
    make_lap,
    response,
    collect_sorted_rows,
    sample,
    session,
    write_tables,
)

EXPECTED_PARSE_RESULTS = {
    '[{"a": 1}, {"a": 1}]': ("ok", 2),
    ' \n{"a": {"error": 1}, "note": "error"}\t': ("ok", 1),
    '{"a": 1, "a": 2}': ("ok", 1),
    '[{}, 3, null, [{"a": 1}], {"error": "busy"}, "{}", {"a": "{"}]': ("ok", 2),
    "[]": ("no_records", 0),
    "null": ("no_records", 0),
    '"\\u007b}"': ("no_records", 0),
    '{"error": null}': ("no_records", 0),
    '{"\\u0065rror": 1}': ("no_records", 0),
    None: ("malformed", 0),
    "": ("malformed", 0),
    '[{"a": 1}, {"a"': ("malformed", 0),
    '[{"a": 1}': ("malformed", 0),
    '[{"a": 1}] trailing': ("malformed", 0),
    '[{"a": 1}], [1]]': ("malformed", 0),
    '{"a": 1}, {"a": 2}': ("malformed", 0),
    '[{"a": 1},]': ("malformed", 0),
    "{'a': 1}": ("malformed", 0),
    '{"a": NaN}': ("malformed", 0),
    "<html>Bad gateway</html>": ("malformed", 0),
}


def read_quarantined_rows(spark, output_dir, table_name, *columns):
    return collect_sorted_rows(
        read_table(spark, output_dir / "quarantine", table_name), *columns
    )


def keyless_laps(spark, output_dir):
    schema = build_schema(response_id=BIGINT, session_key=BIGINT, raw=STRING)
    path = SharedPath(spark, output_dir / "quarantine/keyless_laps")
    return collect_sorted_rows(KeyedTable(path, schema, ["response_id"]).read())


def test_response_bodies_are_validated_as_strict_json(spark, data, out):
    write_tables(
        data,
        feed_responses=[
            response(i, "laps", 1, b) for i, b in enumerate(EXPECTED_PARSE_RESULTS)
        ],
    )
    validation_df = ingest.response_validation(spark, data, out)
    assert (
        dict(
            zip(
                EXPECTED_PARSE_RESULTS,
                (row[3:] for row in collect_sorted_rows(validation_df)),
            )
        )
        == EXPECTED_PARSE_RESULTS
    )
    assert dict(
        read_quarantined_rows(spark, out, "unusable_responses", "body", "verdict")
    ) == {
        body: verdict
        for body, (verdict, _) in EXPECTED_PARSE_RESULTS.items()
        if verdict != "ok"
    }


def test_type_mismatch_nulls_only_affected_field(spark, data):
    body = """[
        {"segments_sector_1": [1, "x", {"lap_number": 9}], "lap_number": 1, "i1_speed": "n/a",
         "driver_number": {"lap_number": 8}, "lap_duration": 90, "session_key": 666},
        {"lap_number": 2, "driver_number": "7", "i1_speed": "NaN", "lap_duration": true,
         "segments_sector_1": [null, 2048], "date_start": 1725184800},
        {"lap_number": 3.5, "driver_number": 7, "date_start": "2024-09-01T12:00:00+02:00"}
    ]"""
    write_tables(data, feed_responses=[response(1, "laps", 5, body)])
    laps_df = ingest.ingest_lap_responses(spark, data)
    columns = (
        "lap_number",
        "driver_number",
        "i1_speed",
        "lap_duration",
        "segments_sector_1",
    )
    assert collect_sorted_rows(laps_df, "session_key", *columns, "date_start") == [
        (5, None, 7, None, None, None, at(0)),
        (5, 1, None, None, 90.0, None, None),
        (5, 2, None, None, None, [None, 2048], None),
    ]


def test_later_failure_does_not_supersede_valid_response(spark, data, out):
    feed_responses = [
        response(
            1,
            "session_result",
            5,
            {"driver_number": 7, "position": 2},
            fetched_at=at(9),
        ),
        response(
            2,
            "session_result",
            5,
            [{"driver_number": 7, "position": 1}],
            fetched_at=at(0),
        ),
        response(3, "session_result", 5, {"error": "busy"}, fetched_at=at(20)),
        response(4, "session_result", 6, None, status=429),
    ]
    write_tables(data, feed_responses=feed_responses)
    assert collect_sorted_rows(ingest.ingest_result_responses(spark, data, out)) == [
        (1, 5, 7, 2)
    ]
    missing_df = read_table(spark, out, "missing_results")
    assert collect_sorted_rows(missing_df, "session_key", "last_status") == [(6, 429)]


def test_entry_list_validation_rejects_missing_fields_but_allows_nulls(
    spark, data, out
):
    feed_responses = [
        response(1, "drivers", 5, [make_entry(5, 7, country_code="ITA")]),
        response(2, "drivers", 5, [make_entry(5, 7)]),
        response(
            3, "drivers", 6, [make_entry(6, 7), make_entry(6, 8, country_code=None)]
        ),
    ]
    write_tables(data, feed_responses=feed_responses)
    accepted_df = ingest.ingest_driver_responses(spark, data, out)
    assert collect_sorted_rows(accepted_df, "session_key", "driver_number") == [
        (6, 7),
        (6, 8),
    ]
    assert read_quarantined_rows(spark, out, "rejected_entry_lists") == [
        (2, 5, ["country_code"])
    ]


def test_string_columns_accept_only_json_strings(spark, data):
    body = """{"full_name": {"first": "A", "first": "B"}, "name_acronym": 12, "country_code": true,
        "team_name": "12", "driver_number": 7, "session_key": 5}"""
    write_tables(data, feed_responses=[response(1, "drivers", 5, body)])
    assert collect_sorted_rows(ingest.ingest_driver_responses(spark, data)) == [
        (5, 7, None, None, None, "12")
    ]
    rescued_df = ingest.ingest_rescued_fields(spark, data)
    assert collect_sorted_rows(
        rescued_df, "field_path", "text_value", "number_value"
    ) == [
        ("country_code", "true", None),
        ("full_name.first", "B", None),
        ("name_acronym", None, 12.0),
    ]


def test_samples_with_unparseable_dates_are_quarantined(spark, data, out):
    feed_responses = [response(1, "weather", 5, [sample(5, 0), {"date": "pending"}])]
    write_tables(data, sessions=[session(5)], feed_responses=feed_responses)
    assert collect_sorted_rows(
        ingest.ingest_weather_responses(spark, data, out), "date"
    ) == [(at(0),)]
    assert read_quarantined_rows(spark, out, "undated_samples") == [
        (1, 5, '{"date":"pending"}')
    ]


def test_ingest_all_feeds_is_idempotent(spark, data, out):
    write_tables(data, feed_responses=[response(1, "pit", 5, [{"lap_number": 3}] * 2)])
    for _ in range(2):
        assert collect_sorted_rows(ingest.ingest_all_feeds(spark, data, out)) == [
            ("pit", 5, 1, 2)
        ]
    for name in ENDPOINT_TABLES.values():
        df = read_table(spark, out, name, session_key=5)
        assert df.schema == SCHEMAS[name]
        assert df.count() == (2 if name == "pit_stops" else 0)


def test_lap_upsert_is_independent_of_arrival_order(spark, data, out):
    older = response(
        1,
        "laps",
        5,
        [make_lap(5, 7, 1, 81.0), make_lap(5, 7, 3, 83.0), make_lap(5, 7, 4, 84.0)],
    )
    newer = response(
        2,
        "laps",
        5,
        [make_lap(5, 7, 1, None), make_lap(5, 7, 3, 73.0), {"lap_number": 9}],
    )
    write_tables(
        data, laps=[make_lap(5, 7, 1), make_lap(5, 7, 2, 91.0), make_lap(5, 7, 2, 92.0)]
    )
    for name, feed_responses in {
        "in_order": [older, newer, newer],
        "reversed": [newer, older],
    }.items():
        for feed_response in feed_responses:
            write_tables(data, feed_responses=[feed_response])
            stored_df = ingest.lap_corrections_upsert(spark, data, out / name)
        assert collect_sorted_rows(
            stored_df, "lap_number", "lap_duration", "response_id", "outcome"
        ) == [
            (1, None, 2, "replaced"),
            (2, 92.0, None, "kept"),
            (3, 73.0, 2, "inserted"),
            (4, 84.0, 1, "inserted"),
        ]
    assert len(list((out / "in_order/lap_times").glob("*/change=*"))) == 2
    for name in ("in_order", "reversed"):
        assert keyless_laps(spark, out / name) == [(2, 5, '{"lap_number":9}')]


def test_lap_upsert_reflects_source_table_changes(spark, data, out):
    feed_responses = [
        response(1, "laps", 5, [make_lap(5, 7, 3, 83.0), make_lap(5, 7, 4, 84.0)])
    ]
    write_tables(
        data,
        laps=[make_lap(5, 7, 1, 99.0), make_lap(5, 7, 4), make_lap(5, 7, 5)],
        feed_responses=feed_responses,
    )
    ingest.lap_corrections_upsert(spark, data, out)
    write_tables(data, laps=[make_lap(5, 7, number) for number in (1, 2, 3, 4, 5)])
    stored_df = ingest.lap_corrections_upsert(spark, data, out)
    assert collect_sorted_rows(
        stored_df, "lap_number", "lap_duration", "response_id", "outcome"
    ) == [
        (1, 90.0, None, "kept"),
        (2, 90.0, None, "kept"),
        (3, 83.0, 1, "replaced"),
        (4, 84.0, 1, "replaced"),
        (5, 90.0, None, "kept"),
    ]


@pytest.mark.parametrize(
    "job", [ingest.lap_corrections_upsert, ingest.weather_store_incremental]
)
def test_incremental_run_parses_only_new_responses(spark, data, out, monkeypatch, job):
    parsed_batches = []
    original_validator = responses.judge_responses

    def validator_spy(responses_df):
        parsed_batches.append(
            {
                response_id // 10
                for (response_id,) in collect_sorted_rows(responses_df, "response_id")
            }
        )
        return original_validator(responses_df)

    def generate_responses(*batch_ids):
        for n in batch_ids:
            yield response(10 * n, "laps", 5, [make_lap(5, 7, n)])
            yield response(10 * n + 1, "weather", 5, [sample(5, n)])

    monkeypatch.setattr(responses, "judge_responses", validator_spy)
    for batch_ids in ([2], [2], [1, 2, 3]):
        write_tables(
            data,
            sessions=[session(5)],
            feed_responses=list(generate_responses(*batch_ids)),
        )
        job(spark, data, out)
    assert parsed_batches == [{2}, set(), {1, 3}]


def test_weather_store_reflects_source_changes_unless_overridden_by_response(
    spark, data, out
):
    feed_responses = [
        response(key, "weather", key, [sample(key, 0, 25.0)]) for key in (2, 5)
    ]
    weather_rows = [sample(key, 0) for key in (1, 2, 3)]
    write_tables(
        data,
        sessions=map(session, (1, 2, 3)),
        weather=weather_rows,
        feed_responses=feed_responses,
    )
    ingest.weather_store_incremental(spark, data, out)
    weather_rows = [sample(key, 300, 21.0) for key in (1, 2, 4, 5)]
    write_tables(data, sessions=map(session, (1, 2, 3, 4, 5)), weather=weather_rows)
    stored_df = ingest.weather_store_incremental(spark, data, out)
    assert collect_sorted_rows(stored_df, "session_key", "humidity") == [
        (1, 21.0),
        (2, 25.0),
        (4, 21.0),
        (5, 25.0),
    ]


def test_weather_refresh_updates_only_refetched_sessions(spark, data, out):
    weather_rows = [sample(key, second) for key in (1, 2, 3) for second in (0, 300)]
    write_tables(
        data, sessions=[session(key) for key in (1, 2, 3, 4)], weather=weather_rows
    )
    ingest.weather_store_incremental(spark, data, out)
    initial_files = list_data_files(out)

    latest_responses = [
        response(12, "weather", 2, [sample(2, 600, 25.0)]),
        response(13, "weather", 3, [{"date": "pending"}]),
        response(14, "weather", 4, [sample(4, 0, 30.0)]),
    ]
    stale_responses = [
        response(1, "weather", key, [sample(key, 0, -5.0)]) for key in (2, 3)
    ]
    for batch in (latest_responses, latest_responses, stale_responses):
        write_tables(data, feed_responses=batch)
        stored_df = ingest.weather_store_incremental(spark, data, out)
        assert collect_sorted_rows(
            stored_df, "session_key", "date", "humidity", "response_id"
        ) == [
            (1, at(0), 20.0, None),
            (1, at(300), 20.0, None),
            (2, at(600), 25.0, 12),
            (4, at(0), 30.0, 14),
        ]
    assert initial_files < list_data_files(out)
    assert len(list((out / "weather_buckets").glob("*/change=*"))) == 1
