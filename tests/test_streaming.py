"""Test streaming jobs across restarts and with late-arriving data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from lapledger.plans import live
from lapledger.session import overridden
from lapledger.sources.files import SharedPath
from lapledger.sources.keyed import KeyedTable
from lapledger.sources.tables import read_table
from lapledger.streaming.feeds import FeedRewrittenError
from lapledger.streaming.sinks import BatchTable
from tests.rows import (
    NAN,
    at,
    make_lap,
    collect_sorted_rows,
    sample,
    write_file,
    write_tables,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(data):
    """Return a function that writes rows to a new Parquet file in a feed's directory."""

    def append_file(table_name, *rows):
        feed_dir = data / f"{table_name}.parquet"
        write_file(
            feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet",
            table_name,
            list(rows),
        )

    return append_file


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit log entry to simulate a crash between a batch's write and commit."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for file in (checkpoint_dir / "commits").iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def test_late_samples_update_and_complete_existing_buckets(spark, data, out, deliver):
    columns = ("date", "n_samples", "humidity")
    deliver(
        "weather",
        sample(1, 0, 10.0),
        sample(1, 300, humidity=NAN),
        sample(1, 9_000_000),
    )
    assert live.stream_weather_buckets(spark, data, out).count() == 2
    deliver("weather", sample(1, 1, 10.1), sample(1, 301, 50.0))
    assert collect_sorted_rows(
        live.stream_weather_buckets(spark, data, out), *columns
    ) == [
        (at(0), 2, 10.0),
        (at(300), 2, 50.0),
        (at(9_000_000), 1, 20.0),
    ]


@pytest.mark.parametrize("written", [False, True])
def test_rows_are_processed_exactly_once_despite_crash_before_or_after_upsert(
    spark, data, out, deliver, monkeypatch, written
):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, rows, number):
        if written:
            original_upsert(table, rows, number)
        raise InterruptedError

    deliver("positions", (1, 7, at(60), 2), (1, 8, at(0), 1))
    live.stream_live_positions(spark, data, out)
    deliver("positions", (1, 7, at(0), 9), (1, 8, at(5), None))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        with pytest.raises(StreamingQueryException):
            live.stream_live_positions(spark, data, out)
    deliver("positions", (1, 7, at(60), 1))
    assert collect_sorted_rows(live.stream_live_positions(spark, data, out)) == [
        (1, 7, at(60), 2, 3),
        (1, 8, at(5), None, 2),
    ]


def test_redelivered_lap_is_deduplicated_after_restart(spark, data, out, deliver):
    segment_fields = {"segments_sector_1": [1, None]}
    deliver(
        "laps",
        make_lap(1, 7, 1, i2_speed=NAN, **segment_fields),
        make_lap(1, 7, 2, None),
    )
    live.stream_clean_laps(spark, data, out)
    for commits_dir in out.glob("checkpoints/**/commits"):
        delete_last_commit(commits_dir.parent)
    deliver(
        "laps",
        make_lap(1, 7, 1, i2_speed=None, **segment_fields),
        make_lap(1, 7, 1, 91.0, **segment_fields),
    )
    assert collect_sorted_rows(
        live.stream_clean_laps(spark, data, out), "lap_duration"
    ) == [(90.0,), (91.0,)]
    quarantined = read_table(spark, out / "quarantine", "rejected_laps")
    assert collect_sorted_rows(quarantined, "lap_number", "rule_name") == [
        (2, "lap_timing")
    ]
    assert len(list(out.glob("checkpoints/*"))) == 1 and not list(
        out.glob("checkpoints/*/state")
    )


def test_stops_and_stints_join_regardless_of_arrival_order(spark, data, out, deliver):
    deliver("pit_stops", (1, 7, 20, 24.0))
    deliver("stints", (1, 8, 2, 31, 53, "SOFT"))
    assert live.stream_pit_compounds(spark, data, out).isEmpty()
    deliver("pit_stops", (1, 8, 30, 25.0), (1, 8, 30, 25.0))
    deliver("stints", (1, 7, 2, 21, 53, "HARD"))
    matched = live.stream_pit_compounds(spark, data, out)
    assert collect_sorted_rows(matched, "driver_number", "compound") == [
        (7, "HARD"),
        (8, "SOFT"),
        (8, "SOFT"),
    ]


def test_hot_key_in_later_batch_joins_exactly_once_after_crash(
    spark, data, out, deliver
):
    deliver("pit_stops", (1, 8, 30, 25.0))
    deliver("stints", (1, 7, 2, 21, 53, "HARD"))
    live.stream_pit_compounds(spark, data, out)
    deliver("pit_stops", *((1, 7, 20, n / 1000) for n in range(60_000)))
    live.stream_pit_compounds(spark, data, out)
    delete_last_commit(out / "checkpoints/live_pit_compounds")
    deliver("stints", (1, 7, 3, 21, 53, "SOFT"))
    matched = live.stream_pit_compounds(spark, data, out)
    assert matched.count() == matched.distinct().count() == 120_000
    assert not list(out.glob("checkpoints/*/state"))


def test_history_reads_compacted_batches_and_falls_back_when_missing(spark, out):
    def get_input_dir_names(df):
        return sorted({file.split("/")[-2] for file in df.inputFiles()})

    table = BatchTable(SharedPath(spark, out), merge_every=2)
    expected = []
    for batch_id in range(7):
        keys = [(batch_id % 3,), (5,)] if batch_id != 2 else []
        batch = spark.createDataFrame(keys, "session_key long")
        assert collect_sorted_rows(table.history(batch.schema, batch_id)) == sorted(
            expected
        )
        table.append(batch, batch_id)
        expected += [(*key, batch_id) for key in keys]
    history = table.history(batch.schema, 7)
    assert get_input_dir_names(history) == ["0-3", "4-5", "batch=6"]
    assert (
        collect_sorted_rows(history)
        == collect_sorted_rows(table.read(batch.schema))
        == sorted(expected)
    )

    (out / "_merged/0-3").rename(out / "_expired")
    history = table.history(batch.schema, 7)
    assert get_input_dir_names(history) == [
        "0-1",
        "4-5",
        "batch=2",
        "batch=3",
        "batch=6",
    ]
    assert collect_sorted_rows(history) == sorted(expected)


@pytest.mark.parametrize("job", [live.stream_clean_laps, live.stream_pit_compounds])
def test_history_compaction_does_not_change_results(
    spark, odd_dir, out, monkeypatch, job
):
    baseline = job(spark, odd_dir, out / "plain")
    monkeypatch.setattr(
        "lapledger.streaming.sinks.BatchTable", partial(BatchTable, merge_every=2)
    )
    compacted = job(spark, odd_dir, out / "merged")
    assert list(out.glob("merged/*/_merged/0-1"))
    assert (
        compacted.count() == baseline.count() > 0
        and compacted.exceptAll(baseline).isEmpty()
    )


def test_single_file_feed_accepts_added_rows_and_raises_on_removed_rows(
    spark, data, out
):
    rows = [(1, 7, at(0), 5)]
    write_tables(data, positions=rows)
    live.stream_live_positions(spark, data, out)
    write_tables(data, positions=[(1, 7, at(9), 2), *rows, *rows])
    assert collect_sorted_rows(live.stream_live_positions(spark, data, out)) == [
        (1, 7, at(9), 2, 3)
    ]
    write_tables(data, positions=rows)
    with pytest.raises(FeedRewrittenError, match="positions"):
        live.stream_live_positions(spark, data, out)


def test_single_file_feed_is_read_in_multiple_micro_batches(spark, odd_dir, out):
    original_conf = spark.conf.getAll
    first_run_rows = collect_sorted_rows(
        live.stream_live_positions(spark, odd_dir, out)
    )
    assert (
        collect_sorted_rows(live.stream_live_positions(spark, odd_dir, out))
        == first_run_rows
    )
    assert len(list((out / "checkpoints/live_positions/commits").glob("[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf
