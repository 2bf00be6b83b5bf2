"""Helpers for building small test tables and collecting results as Python values."""

import csv
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger.domain import WEATHER_MEASURES
from lapledger.schemas import SCHEMAS

NAN = float("nan")


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-09-01 10:00 UTC."""
    return datetime(2024, 9, 1, 10, tzinfo=timezone.utc) + timedelta(days, seconds)


def write_file(
    path: Path, table_name: str, rows: list, without: tuple[str, ...] = ()
) -> None:
    """Write rows (dicts, or tuples in column order) to Parquet using the table's schema."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema).drop_columns(list(without)), path
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write tables to ``data_dir``. Omitted tables are left as is, or created empty if missing."""
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            write_file(path, name, tables.get(name, []))
    return str(data_dir)


def read_csv_records(directory: Path) -> list[dict]:
    """Read the records of a CSV output directory in file order, without Spark."""
    records = []
    for file in sorted(directory.glob("part-*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def list_data_files(directory: Path) -> set[Path]:
    """Return the part files under a directory. Spark generates new file names on every write."""
    return set(directory.rglob("part-*"))


def in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    return sort_rows(in_order(df, *columns))


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        return value is not None, repr(value) if isinstance(value, list) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def session(key: int, year: int = 2024, name: str | None = "Race", **fields) -> dict:
    return {
        "session_key": key,
        "meeting_key": year,
        "year": year,
        "session_name": name,
        "session_type": "Race",
        "location": "Monza",
        "circuit_short_name": "Monza",
        "date_start": at(days=key),
        **fields,
    }


def make_lap(
    session_key: int, driver: int, number: int, seconds: float | None = 90.0, **fields
) -> dict:
    """Build a lap record that is clean by default. ``fields`` overrides the defaults."""
    return {
        "session_key": session_key,
        "driver_number": driver,
        "lap_number": number,
        "duration_sector_1": 30.0,
        "duration_sector_2": 30.0,
        "duration_sector_3": 30.0,
        "i1_speed": 300.0,
        "st_speed": 320.0,
        "is_pit_out_lap": False,
        "lap_duration": seconds,
        **fields,
    }


def make_entry(
    session_key: int, driver: int, team: str | None = "Red", **fields
) -> dict:
    return {
        "session_key": session_key,
        "driver_number": driver,
        "full_name": f"Name {driver}",
        "name_acronym": f"N{driver}",
        "team_name": team,
        **fields,
    }


def sample(session_key: int, seconds: float, value: float = 20.0, **fields) -> dict:
    """Build a weather sample with every measure set to ``value`` unless overridden in ``fields``."""
    measures = dict.fromkeys(WEATHER_MEASURES, value)
    return {"session_key": session_key, "date": at(seconds), **measures, **fields}


def response(response_id: int, endpoint: str, session_key: int, body, **fields) -> dict:
    """Build a saved response record. A non-null, non-string ``body`` is serialized to JSON."""
    if body is not None and not isinstance(body, str):
        body = json.dumps(body, default=datetime.isoformat)
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "session_key": session_key,
        "fetched_at": at(response_id),
        "status": 200,
        "body": body,
        **fields,
    }
