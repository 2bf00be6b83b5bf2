"""Filter sessions and join their attributes to feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapledger.domain import DEFAULT_CIRCUIT, LAST_SEASON, RACE, SEASONS
from lapledger.functions.racing import session_order
from lapledger.operators.joins import join_on
from lapledger.operators.ranking import asc_nulls_last, get_first_per_key


def filter_years(df: DataFrame, years: Sequence[int] | None = SEASONS) -> DataFrame:
    """Keep rows from the given seasons, or all rows if ``years`` is ``None``."""
    return df if years is None else df.where(col("year").isin(*years))


def filter_races(df: DataFrame, column: str = "session_name") -> DataFrame:
    """Keep rows from full races. Sprints have the same session type but a different name."""
    return df.where(col(column) == RACE)


def filter_known_locations(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null ``location``."""
    return sessions.where("location IS NOT NULL")


def select_circuit_races(
    sessions: DataFrame, years: Sequence[int] | None = SEASONS
) -> DataFrame:
    """Select the races covered by the per-circuit reports."""
    return filter_known_locations(filter_races(filter_years(sessions, years)))


def select_sessions(
    sessions: DataFrame,
    location: str = DEFAULT_CIRCUIT,
    session_names: Sequence[str] = (RACE,),
    last_year: int = LAST_SEASON,
) -> DataFrame:
    """Select one circuit's sessions with the given names, up to and including ``last_year``."""
    return sessions.where(
        (col("location") == location)
        & col("session_name").isin(*session_names)
        & (col("year") <= last_year)
    )


def filter_by_sessions(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep the feed rows whose ``session_key`` is in ``sessions``."""
    return join_on(feed, sessions.select("session_key"), ["session_key"], "left_semi")


def join_session_attributes(
    feed: DataFrame, sessions: DataFrame, columns: Sequence[str] = ("year",)
) -> DataFrame:
    """Inner join session attributes to a feed, dropping rows with no matching session."""
    return join_on(feed, sessions.select("session_key", *columns), ["session_key"])


def with_session_order(sessions: DataFrame) -> DataFrame:
    """Add each session's position in the race weekend, used as a sort key by dashboards."""
    return sessions.withColumn("session_order", session_order("session_name"))


def get_first_race_per_year(
    sessions: DataFrame, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Return the first race of each season, omitting seasons with no races."""
    races = filter_races(filter_years(sessions, years))
    return get_first_per_key(
        races, ["year"], asc_nulls_last("date_start", "session_key")
    )
