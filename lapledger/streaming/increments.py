"""Incremental transformations that compare each micro-batch with previously stored rows.

These are ordinary batch joins, so adaptive query execution handles key skew as it arises, and only
the stored sessions that the batch touches are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapledger.domain import LAP_KEY, RUN_KEY
from lapledger.operators.frames import union_batches
from lapledger.operators.joins import build_key_range_filter
from lapledger.operators.pits import get_tyre_changes

_STOP_COLUMNS = (*LAP_KEY, "pit_duration")
_STINT_COLUMNS = (*RUN_KEY, "stint_number", "lap_start", "compound")


def deduplicate_batch(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch's distinct rows that are not yet stored, using null-safe equality."""
    return batch_df.distinct().subtract(
        stored_df.where(build_key_range_filter(batch_df, "session_key"))
    )


def stops_and_stints(pit_stops: DataFrame, stints: DataFrame) -> DataFrame:
    """Union pit stops with a known duration and stints with a known compound into one feed."""
    timed_stops = pit_stops.where("pit_duration IS NOT NULL").select(*_STOP_COLUMNS)
    return union_batches(
        [timed_stops, stints.where("compound IS NOT NULL").select(*_STINT_COLUMNS)]
    )


def join_stops_to_stints(stops: DataFrame, stints: DataFrame) -> DataFrame:
    """Join pit stops to the tyres fitted. Both inputs are subsets of ``stops_and_stints``."""
    tyre_changes = get_tyre_changes(
        stops.select(*_STOP_COLUMNS), stints.select(*_STINT_COLUMNS)
    )
    return tyre_changes.select(*_STOP_COLUMNS, "stint_number", "compound")


def new_pairs(stored_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the matches in stored ``stops_and_stints`` rows completed by batch ``batch_id``."""
    batch_col = col("batch")
    batch_df = stored_df.where(batch_col == batch_id)
    candidates = stored_df.where(build_key_range_filter(batch_df, "session_key"))
    new_stop_pairs = join_stops_to_stints(
        batch_df, candidates.where(batch_col <= batch_id)
    )
    return new_stop_pairs.union(
        join_stops_to_stints(candidates.where(batch_col < batch_id), batch_df)
    )
