"""Streaming jobs over the feeds.

Each job processes all available data and returns its output table. When rerun with the same
``output_dir``, it resumes from its checkpoint and processes only new files. If ``every`` is set,
for example to ``"10 seconds"``, it keeps running and polls for new files at that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import RUN_KEY
from lapledger.operators.laps import filter_clean_laps, rejected_laps
from lapledger.operators.positions import latest_positions
from lapledger.operators.weather import resample_weather
from lapledger.session import run_concurrently
from lapledger.sources.files import SharedPath
from lapledger.sources.scratch import cached, resolve_output_folder
from lapledger.streaming.feeds import BACKLOG_BATCHES, stream_table
from lapledger.streaming.increments import (
    deduplicate_batch,
    new_pairs,
    join_stops_to_stints,
    stops_and_stints,
)
from lapledger.streaming.sinks import StreamingSink, await_termination


def stream_weather_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert five-minute weather averages. A late-arriving sample updates its existing bucket."""
    sink, (samples,) = _open_streams(spark, data_dir, output_dir, every, "weather")
    buckets = resample_weather(samples)
    keys = ["session_key", "date"]
    await_termination(sink.start_upserting(buckets, "live_weather", keys))
    return sink.read_upserted(buckets, "live_weather", keys)


def stream_live_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Upsert each car's latest position. A late-arriving update never overwrites a newer one."""
    sink, (position_updates,) = _open_streams(
        spark, data_dir, output_dir, every, "positions"
    )
    current_positions = latest_positions(position_updates)
    await_termination(
        sink.start_upserting(current_positions, "live_positions", RUN_KEY)
    )
    return sink.read_upserted(current_positions, "live_positions", RUN_KEY)


def stream_clean_laps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Filter and deduplicate incoming laps, appending clean laps and quarantining rejected ones."""
    sink, (laps,) = _open_streams(spark, data_dir, output_dir, every, "laps")
    clean_table = sink.table("live_laps")
    quarantine_table = sink.table("quarantine/rejected_laps")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            new_laps = deduplicate_batch(
                filter_clean_laps(batch),
                clean_table.history(laps.schema, batch_id).drop("batch"),
            )
            run_concurrently(
                spark,
                lambda: clean_table.append(new_laps, batch_id),
                lambda: quarantine_table.append(rejected_laps(batch), batch_id),
            )

    await_termination(sink.start(laps, "live_laps", write_batch))
    return clean_table.read(laps.schema).drop("batch")


def stream_pit_compounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Join the pit stop and stint streams to find the tyre fitted, regardless of arrival order.

    Both feeds are persisted in ``stops_and_stints`` so each micro-batch can be joined against all
    records received so far.
    """
    sink, streams = _open_streams(
        spark, data_dir, output_dir, every, "pit_stops", "stints"
    )
    events = stops_and_stints(*streams)
    events_table = sink.table("stops_and_stints")
    matched_table = sink.table("live_pit_compounds")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        events_table.append(batch, batch_id)
        matched_table.append(
            new_pairs(events_table.history(events.schema, batch_id + 1), batch_id),
            batch_id,
        )

    await_termination(sink.start(events, "live_pit_compounds", write_batch))
    return matched_table.read(join_stops_to_stints(events, events).schema).drop("batch")


def _open_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
    *feeds: str
) -> tuple[StreamingSink, list[DataFrame]]:
    """Return the job's output sink and a streaming DataFrame for each feed."""
    folder = resolve_output_folder(spark, output_dir)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    n_batches = None if every else BACKLOG_BATCHES
    streams = [stream_table(spark, data_dir, feed, folder, n_batches) for feed in feeds]
    return StreamingSink(SharedPath(spark, folder), trigger), streams
