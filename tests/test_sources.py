import os
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull

from lapledger.operators.joins import build_key_range_filter
from lapledger.schemas import BIGINT, SCHEMAS, STRING, SchemaError, build_schema
from lapledger.session import overridden
from lapledger.sources.csv import export_csv, read_csv, write_csv
from lapledger.sources.files import SharedPath
from lapledger.sources.keyed import KeyedTable
from lapledger.sources.publish import publish, retire
from lapledger.sources.raw_files import read_response_files, read_standings_files
from lapledger.sources.scratch import materialize, create_scratch_folder
from lapledger.sources.tables import (
    TimingTables,
    read_table,
    read_whole_table,
    replace_table,
    get_table_version,
)
from tests.rows import (
    NAN,
    at,
    read_csv_records,
    make_lap,
    collect_sorted_rows,
    session,
    write_file,
    write_tables,
)

# Synthetic edge cases for CSV writers and readers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    "a\r\nb",
    "a\r",
    "\n",
    '"',
    '""',
    'a"b,c',
    "\\",
    "#",
    "é",
    "None",
]


def test_csv_round_trip_preserves_rows_and_types(spark, out):
    arrays = [None, [], [None], [1, None, 2]]
    doubles = [None, 0.1, 1e-7, -1e22]
    rows = [
        (
            text,
            2**62 + i,
            arrays[i % 4],
            doubles[i % 4],
            at(i + 0.000001),
            i % 2 == 0,
            text,
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 7]
    schema = "a string, k long, codes array<int>, x double, t timestamp, flag boolean, z string"
    df = spark.createDataFrame(rows, schema)
    reloaded = export_csv(df, str(out), "awkward")
    assert reloaded.dtypes == df.dtypes
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(df)


@pytest.fixture
def small_splits(spark):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2KB"}):
        yield


def test_csv_without_line_breaks_is_splittable(spark, out, small_splits):
    # Synthetic data: every string of up to three characters that a CSV parser might mishandle.
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in product('",\\ #\tÅ\u2028', repeat=n)
    ]
    rows = [(text, k, ["a\nb"], text) for k, text in enumerate([None, *texts])]
    df = spark.createDataFrame(
        rows, "a string, k int, notes array<string>, z string"
    ).coalesce(1)
    reloaded = export_csv(df, str(out), "texts")
    assert reloaded.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(df)
    assert collect_sorted_rows(reloaded, "k", "z") == collect_sorted_rows(df, "k", "z")


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n", "\0"])
def test_csv_with_line_breaks_or_nul_is_never_split(spark, out, small_splits, ending):
    rows = [(1, None, f"line,{ending}" * 1000), (2, "plain", "plain")]
    df = spark.createDataFrame(rows, "k int, a string, z string")
    assert collect_sorted_rows(export_csv(df, str(out), "texts")) == rows


def test_single_column_csv_preserves_whitespace_only_values(spark, out):
    df = spark.createDataFrame([(" ",), ("a",)], "text string")
    assert collect_sorted_rows(export_csv(df, str(out), "texts")) == [(" ",), ("a",)]


def test_read_csv_preserves_line_breaks_in_externally_added_files(spark, out):
    df = spark.createDataFrame([(1, "a")], "k int, text string")
    write_csv(df, str(out))
    (out / "more.csv").write_text('k,text\n2,"b\n3,c"\n')
    assert collect_sorted_rows(read_csv(spark, str(out), df.schema)) == [
        (1, "a"),
        (2, "b\n3,c"),
    ]


def test_csv_is_readable_by_other_tools(spark, out):
    texts = EDGE_CASE_TEXTS[1:]
    write_csv(
        spark.createDataFrame(list(enumerate(texts)), "k int, text string"),
        str(out),
        ["k"],
    )
    assert [record["text"] for record in read_csv_records(out)] == texts


def test_pandas_style_csv_is_read_by_column_name(spark, tmp_path):
    csv_path = tmp_path / "laps.csv"
    csv_path.write_bytes(
        b"extra,segments_sector_1,is_pit_out_lap,date_start,lap_number\r\n"
        b'x,"[2048, None]",False,2024-09-01 10:00:01.500000+00:00,3.0\r\n'
        b"y,,True,2024-09-01T12:00:00+02:00,\r\n"
    )
    columns = ("lap_number", "date_start", "is_pit_out_lap", "segments_sector_1")
    schema = build_schema(**{name: SCHEMAS["laps"][name].dataType for name in columns})
    assert collect_sorted_rows(read_csv(spark, str(csv_path), schema)) == [
        (None, at(0), True, None),
        (3, at(1.5), False, [2048, None]),
    ]
    assert dict(read_csv(spark, str(csv_path)).dtypes)["lap_number"] == "double"
    with pytest.raises(SchemaError, match="session_key"):
        read_csv(spark, str(csv_path), build_schema(session_key=BIGINT))


def test_read_table_converts_nan_to_null_and_applies_null_safe_filters(spark, data):
    sessions = [session(1), session(2, location="Ås"), session(3, location=None)]
    write_tables(
        data, laps=[make_lap(1, 1, 1, NAN), make_lap(2, 1, 1)], sessions=sessions
    )
    assert collect_sorted_rows(
        read_table(spark, data, "laps", session_key=1), "lap_duration"
    ) == [(None,)]
    assert collect_sorted_rows(
        read_table(spark, data, "sessions", location="Ås"), "session_key"
    ) == [(2,)]
    assert collect_sorted_rows(
        read_table(spark, data, "sessions", location=None), "session_key"
    ) == [(3,)]


def test_missing_column_is_not_added_on_read(spark, data):
    write_file(
        data / "laps.parquet", "laps", [make_lap(1, 1, 1)], without=("i2_speed",)
    )
    assert "i2_speed" not in TimingTables(spark, data).laps.columns
    with pytest.raises(SchemaError, match="laps lacks the columns i2_speed"):
        TimingTables(spark, data).complete("laps")
    with pytest.raises(FileNotFoundError, match="no table stints"):
        read_table(spark, data, "stints")


@pytest.mark.parametrize("narrow_file", ["a", "z"])
def test_read_table_merges_schemas_across_files(spark, data, narrow_file):
    partition_dir = data / "laps.parquet/delivery=1"
    write_file(
        partition_dir / f"{narrow_file}.parquet",
        "laps",
        [make_lap(1, 7, 1)],
        without=("st_speed",),
    )
    initial_version = get_table_version(spark, data, "laps")
    assert "st_speed" not in read_table(spark, data, "laps").columns
    write_file(partition_dir / "m.parquet", "laps", [make_lap(1, 7, 2)])
    laps = read_table(spark, data, "laps")
    assert laps.columns == SCHEMAS["laps"].names
    assert collect_sorted_rows(laps, "lap_number", "st_speed") == [
        (1, None),
        (2, 320.0),
    ]
    assert read_whole_table(spark, data, "laps").columns == [*laps.columns, "delivery"]
    assert (
        initial_version
        != get_table_version(spark, data, "laps")
        == get_table_version(spark, data, "laps")
    )


def test_read_table_casts_compatible_types_and_rejects_incompatible_types(
    spark, tmp_path
):
    column_values = {
        "session_key": [7],
        "driver_number": pa.array([44], pa.int32()),
        "date_start": [at(0).replace(tzinfo=None)],
        "i1_speed": pa.array([300], pa.int16()),
    }
    pq.write_to_dataset(
        pa.table(column_values), tmp_path / "laps.parquet", ["session_key"]
    )
    pq.write_table(pa.table({"session_key": ["7"]}), tmp_path / "stints.parquet")
    laps = read_table(spark, tmp_path, "laps")
    assert [dtype for _, dtype in laps.dtypes] == [
        "bigint",
        "bigint",
        "timestamp",
        "double",
    ]
    assert collect_sorted_rows(laps) == [(7, 44, at(0), 300.0)]
    with pytest.raises(SchemaError, match="stints.session_key is stored as string"):
        read_table(spark, tmp_path, "stints")


def test_replace_table_archives_previous_version(spark, out):
    replace_table(spark.range(3), out, "numbers")
    replace_table(spark.range(1), out, "numbers")
    (archived_path,) = (out / "_replaced").iterdir()
    assert read_table(spark, out, "numbers").count() == 1
    assert pq.read_table(archived_path).num_rows == 3


def test_skip_empty_preserves_existing_table(spark, out):
    replace_table(spark.range(3), out, "numbers")
    assert replace_table(spark.range(0), out, "numbers", skip_empty=True).isEmpty()
    assert read_table(spark, out, "numbers").count() == 3


def test_failed_write_preserves_existing_table_and_cleans_up_staging(spark, out):
    replace_table(spark.range(3), out, "numbers")
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(9).where("assert_true(id < 8) IS NULL"), out, "numbers"
        )
    assert read_table(spark, out, "numbers").count() == 3
    assert not list((out / "_drafts").iterdir())


def test_output_is_not_visible_until_published(spark, out):
    def write(staging_path):
        spark.range(1).write.parquet(staging_path)
        assert not (out / "table").exists()

    assert publish(SharedPath(spark, out / "table"), write)
    assert (out / "table" / "_SUCCESS").exists()


def test_next_run_recovers_from_crash_between_publish_renames(spark, out, monkeypatch):
    def retire_and_crash(target):
        retire(target)
        raise InterruptedError

    replace_table(spark.range(3), out, "numbers")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("lapledger.sources.publish.retire", retire_and_crash)
        replace_table(spark.range(5), out, "numbers")
    assert not (out / "numbers.parquet").exists()
    replace_table(spark.range(0), out, "numbers", skip_empty=True)
    assert read_table(spark, out, "numbers").count() == 5


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


class TestKeyedTable:
    schema = build_schema(k=BIGINT, v=STRING)

    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: spark.createDataFrame(list(rows), self.schema)

    @pytest.fixture
    def table(self, spark, out):
        return KeyedTable(SharedPath(spark, out), self.schema, ["k"], compact_after=3)

    def test_upsert_replaces_all_rows_with_matching_keys(self, table, rows):
        assert table.read().isEmpty()
        table.create(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
        table.create(rows((9, "ignored")))
        table.upsert(rows((1, "A"), (3, None), (4, "E")), delete_where=isnull("v"))
        assert collect_sorted_rows(table.read()) == [(1, "A"), (2, "c"), (4, "E")]

    def test_upsert_is_idempotent_on_replay(self, table, rows):
        table.upsert(rows((1, "first")), 0)
        table.upsert(rows((1, "second")), 1)
        table.upsert(rows((1, "first")), 0)
        table.upsert(rows((1, "second")), 1)
        assert collect_sorted_rows(table.read()) == [(1, "second")]

    def test_compaction_preserves_rows_and_reduces_directories_read(self, table, rows):
        for i in range(7):
            table.upsert(rows((0, f"v{i}"), (i + 1, "new")))
        current = table.read()
        assert collect_sorted_rows(current) == [
            (0, "v6"),
            *((k, "new") for k in range(1, 8)),
        ]
        assert len({os.path.dirname(file) for file in current.inputFiles()}) <= 3

    def test_point_lookup_avoids_full_snapshot_scan(self, spark, table, rows):
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            table.create(
                spark.range(80_000).selectExpr("id * 7919 % 80000 AS k", "'old' AS v")
            )
            result = table.read(build_key_range_filter(rows((4242, "new")), "k"))
            assert result.collect() == [(4242, "old")]
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 80_000 / 4

    def test_small_upserts_do_not_rewrite_large_snapshot(
        self, spark, table, rows, out, monkeypatch
    ):
        monkeypatch.setattr("lapledger.sources.keyed.CHANGE_SET_OVERHEAD", 1000)
        table.create(spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v"))
        for key in range(4):
            table.upsert(rows((key, "new")))
        assert [snapshot_dir.name for snapshot_dir in out.glob("snapshot-*")] == [
            "snapshot-0"
        ]


def test_raw_response_and_standings_files_are_read_as_rows(spark, tmp_path):
    files = {
        "laps/session_key=7/a.json": "[]",
        "sessions/all.json": '[{"location": "Ås"}]',
        "driver/2024.csv": "season\n2024",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    responses = read_response_files(spark, str(tmp_path))
    standings = read_standings_files(spark, str(tmp_path))
    assert responses.schema.simpleString() == SCHEMAS["feed_responses"].simpleString()
    assert collect_sorted_rows(responses, "endpoint", "session_key", "body") == [
        ("laps", 7, "[]"),
        ("sessions", None, '[{"location": "Ås"}]'),
    ]
    assert collect_sorted_rows(standings, "kind", "content") == [
        ("driver", "season\n2024")
    ]
