"""Test batch job outputs and behaviour on rerun or interruption."""

import functools
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapledger import cli
from lapledger.operators.pits import pit_stats_by_team
from lapledger.operators.standings import select_season_standings
from lapledger.plans import overviews
from lapledger.sources.csv import read_csv
from lapledger.sources.tables import read_table
from tests.rows import (
    at,
    read_csv_records,
    make_entry,
    make_lap,
    collect_sorted_rows,
    sample,
    session,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def weekend(data):
    return write_tables(
        data,
        sessions=[session(1), session(2, location="Ås"), session(3, name="Sprint")],
        drivers=[make_entry(key, 7) for key in (1, 2, 3)],
        laps=[make_lap(1, 7, 1), make_lap(1, 7, 2, None), make_lap(2, 7, 1)],
        positions=[(1, 7, at(0), 5), (1, 7, at(9), 1), (2, 7, at(0), 2)],
        stints=[(1, 7, 2, 21, 53, "HARD")],
        pit_stops=[(1, 7, 20, 24.0, 24.0)],
        weather=[sample(1, 0)],
        standings_files=[(1, "driver", "season\n2024,a\n2021,b")],
    )


def numbers(directory, *columns):
    """Read columns from a CSV directory as floats in file order, mapping empty fields to infinity."""
    return [
        tuple(float(record[c] or "inf") for c in columns)
        for record in read_csv_records(directory)
    ]


def test_standings_with_arbitrary_schema_are_filtered_by_season(spark, tmp_path):
    csv_path = tmp_path / "standings.csv"
    csv_path.write_text("wins,season,note\n3,2024.0,kept\n1,2021,old\n2,,undated\n")
    standings_df = select_season_standings(read_csv(spark, str(csv_path)))
    assert standings_df.columns == ["wins", "year", "note"]
    assert collect_sorted_rows(standings_df) == [(3, 2024, "kept")]


def test_reports_accept_external_csv_exports(spark, weekend, tmp_path, out):
    laps_path = tmp_path / "laps.csv"
    profile_path = tmp_path / "profile.csv"
    laps_path.write_text(
        "session_key,driver_number,is_pit_out_lap,lap_duration,session_type\n"
        "1.0,9.0,False,81.5,Race\n1,8,True,70,Race\n1,8,False,71,\n2,8,False,72,Race\n"
    )
    report_df = overviews.circuit_report(spark, weekend, out, laps_csv=str(laps_path))
    assert collect_sorted_rows(report_df) == [(2024, 81.5, 9, 0.0, 1, 24.0, None, 20.0)]
    assert [row["n_stops"] for row in read_csv_records(out / "pit_stats_by_year")] == [
        "1"
    ]

    profile_path.write_text(
        "number,country,team,year,wins\n7,ITA,Red,2025,2.0\n8,,Red,2025,1.0\n"
    )
    rankings_df = overviews.driver_profile_report(
        spark, "", profile_csv=str(profile_path)
    )
    assert collect_sorted_rows(rankings_df) == [
        ("country_drivers", 1, "ITA", 1),
        ("team_wins", 1, "Red", 3),
    ]


def test_cli_filters_sorts_and_exports_report(spark, odd_dir, out):
    options = ["--years", "2024", "2025", "--n", "3", "--where", "location = 'Monza'"]
    cli.main(["slowest_stops", odd_dir, *options, "--csv", str(out)])
    exported_rows = [
        (record["location"], record["place"]) for record in read_csv_records(out)
    ]
    assert exported_rows == [("Monza", "1"), ("Monza", "2"), ("Monza", "3")]


def test_cli_runs_end_to_end_from_raw_files_to_report(spark, tmp_path, data, capsys):
    payloads = {
        "sessions/all.json": [{"session_key": 7, "year": 2025, "session_name": "Race"}],
        "session_result/session_key=7/first.json": {
            "driver_number": 4444,
            "position": 1,
        },
    }
    for name, payload in payloads.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True)
        (tmp_path / "raw" / name).write_text(json.dumps(payload))
    cli.main(["import_responses", str(data), "--files", str(tmp_path / "raw")])
    cli.main(["ingest_all_feeds", str(data), "--output-dir", str(data)])
    cli.main(["wins_and_podiums", str(data)])
    assert "4444|   1|      1|" in capsys.readouterr().out


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no table laps"):
        cli.main(["laps_per_driver", str(tmp_path)])
