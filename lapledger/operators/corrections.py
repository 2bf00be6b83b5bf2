"""Change detection between re-fetched responses and stored tables.

Each stored row tracks its source response and is only replaced by a newer one, so applying
responses is idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from lapledger.domain import LAP_KEY, SECTOR_COLUMNS
from lapledger.operators.frames import union_batches
from lapledger.operators.responses import (
    RECENCY,
    filter_endpoints,
    get_latest_usable_responses,
    parse_records,
    filter_usable_responses,
)
from lapledger.operators.sessions import filter_by_sessions
from lapledger.operators.weather import is_complete_bucket, resample_weather

LAP_TIME_COLUMNS = ("lap_duration", *SECTOR_COLUMNS)


def mark_as_initial_load(df: DataFrame) -> DataFrame:
    """Set the response metadata to null so that any response supersedes these rows."""
    return df.withColumns(
        {
            "fetched_at": lit(None).cast("timestamp"),
            "response_id": lit(None).cast("long"),
        }
    )


def _deduplicate_laps(laps: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Keep the maximum row per lap key, ordered by ``order_columns`` with nulls lowest."""
    return (
        laps.groupBy(*LAP_KEY)
        .agg(F.max(struct(*order_columns)).alias("row"))
        .select(*LAP_KEY, "row.*")
    )


def _filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep incoming rows whose key is new or was last written by an older response.

    Both inputs must have one row per key. The result includes the other columns of ``stored``.
    """
    recency = struct(*RECENCY)
    stored = stored.withColumn("_stored", recency).drop(*RECENCY)
    is_newer = isnull("_stored") | (recency > col("_stored"))
    return incoming.join(stored, list(keys), "left").where(is_newer).drop("_stored")


def build_initial_lap_times(laps: DataFrame) -> DataFrame:
    """Deduplicate the lap feed for the initial load, keeping the slowest row per key."""
    return mark_as_initial_load(_deduplicate_laps(laps, LAP_TIME_COLUMNS)).withColumn(
        "outcome", lit("kept")
    )


def get_lap_feed_upserts(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return upserts for changes in ``build_initial_lap_times`` output since the store was built.

    New laps are inserted, and laps that no response has revised are updated from the feed. A lap
    inserted by a response is marked as replaced once it appears in the feed. No rows are deleted.
    """
    value_columns = [column for column in feed.columns if column not in LAP_KEY]
    joined = feed.select(*LAP_KEY, struct(*value_columns).alias("fed")).join(
        stored.select(*LAP_KEY, struct(*value_columns).alias("stored")),
        list(LAP_KEY),
        "left",
    )
    use_feed_row = expr("stored IS NULL OR stored.outcome = 'kept' AND stored != fed")
    upsert_row = when(use_feed_row, col("fed")).when(
        col("stored.outcome") == "inserted",
        col("stored").withField("outcome", lit("replaced")),
    )
    return (
        joined.withColumn("row", upsert_row)
        .where("row IS NOT NULL")
        .select(*LAP_KEY, "row.*")
    )


def parse_refetched_laps(responses: DataFrame) -> DataFrame:
    """Parse lap times from all usable responses, keeping ``raw`` text where the key is incomplete."""
    usable_responses = filter_usable_responses(filter_endpoints(responses, "laps"))
    raw_record = when(isnull("driver_number") | isnull("lap_number"), col("record"))
    records = parse_records(usable_responses, "laps", keep=[*RECENCY, "record"])
    return records.select(
        *LAP_KEY, *LAP_TIME_COLUMNS, *RECENCY, raw_record.alias("raw")
    )


def get_lap_upserts(refetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stored lap times, marked ``inserted`` or ``replaced``.

    The outcome records whether the lap was in the original feed, so later revisions preserve it.
    """
    incoming = _deduplicate_laps(
        refetched.dropna(subset=LAP_KEY), [*RECENCY, *LAP_TIME_COLUMNS]
    )
    outcome = when(col("outcome") != "inserted", "replaced").otherwise("inserted")
    upserts = _filter_newer_than_stored(
        incoming, stored.select(*LAP_KEY, *RECENCY, "outcome"), LAP_KEY
    )
    return upserts.withColumn("outcome", outcome)


def get_weather_changes(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new weather buckets for sessions with a usable response newer than the stored data.

    Incomplete buckets are included so that a session appears in the result even when its response
    yields no usable buckets.
    """
    applied = (
        stored.where("response_id IS NOT NULL")
        .select("session_key", *RECENCY)
        .distinct()
    )
    latest = get_latest_usable_responses(filter_endpoints(responses, "weather"))
    pending = _filter_newer_than_stored(latest, applied, ["session_key"])
    samples = parse_records(pending, "weather", keep=RECENCY)
    return resample_weather(samples, ["session_key", *RECENCY], keep_incomplete=True)


def get_weather_feed_changes(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the feed's buckets for changed sessions that no response has overwritten.

    Each such session also gets a placeholder row, so it is cleared even if it has no buckets left.
    """
    stored_feed = stored.where(isnull("response_id") & is_complete_bucket())
    changed_rows = feed.exceptAll(stored_feed).union(stored_feed.exceptAll(feed))
    replaced_sessions = (
        stored.where("response_id IS NOT NULL").select("session_key").distinct()
    )
    stale_sessions = (
        changed_rows.select("session_key")
        .distinct()
        .join(replaced_sessions, "session_key", "anti")
    )
    return union_batches([filter_by_sessions(feed, stale_sessions), stale_sessions])
