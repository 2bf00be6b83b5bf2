"""Denormalized tables that combine several feeds for dashboards that read a single table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, isnotnull, when

from lapledger.domain import LAP_KEY, RUN_KEY
from lapledger.functions.exact import subtract_exact, from_thousandths, thousandths
from lapledger.functions.racing import driver_session_key
from lapledger.operators.frames import fill_counts, union_batches
from lapledger.operators.joins import join_on
from lapledger.operators.laps import is_flying
from lapledger.operators.ranking import get_first_per_key
from lapledger.operators.sessions import filter_by_sessions, join_session_attributes
from lapledger.operators.strategies import build_strategy_sequences


def race_facts(
    races: DataFrame,
    drivers: DataFrame,
    session_results: DataFrame,
    laps: DataFrame,
    pit_stops: DataFrame,
    stints: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Build a fact table of entry, result, pace, pit stop, tyre and rain data per race and car.

    A car is included if it appears in any feed. Conflicting values resolve to the minimum. The
    feeds are unioned and aggregated once instead of being joined one by one.
    """

    def min_per_key(
        feed: DataFrame, keys: tuple[str, ...], **values: Column
    ) -> DataFrame:
        min_exprs = (F.min(value).alias(name) for name, value in values.items())
        return filter_by_sessions(feed, races).groupBy(*keys).agg(*min_exprs)

    pit_millis = when(isnotnull("lap_number"), thousandths("pit_duration"))
    stops = min_per_key(pit_stops, LAP_KEY, pit_millis=pit_millis)
    unioned = union_batches(
        [
            filter_by_sessions(drivers, races).select(
                *RUN_KEY, "full_name", "team_name"
            ),
            filter_by_sessions(session_results, races).select(*RUN_KEY, "position"),
            min_per_key(laps, LAP_KEY, best_lap=when(is_flying(), col("lap_duration"))),
            stops.withColumnRenamed("lap_number", "pit_lap"),
            build_strategy_sequences(
                min_per_key(
                    stints, (*RUN_KEY, "stint_number"), compound=col("compound")
                )
            ),
        ]
    )
    runs = unioned.groupBy(*RUN_KEY).agg(
        *(F.min(name).alias(name) for name in ("full_name", "team_name", "position")),
        count("lap_number").alias("n_laps"),
        F.min("best_lap").alias("best_lap"),
        count("pit_lap").alias("n_stops"),
        from_thousandths("sum(pit_millis)").alias("pit_seconds"),
        F.min("strategy").alias("strategy"),
    )
    rain_flags = weather.groupBy("session_key").agg(
        (F.max("rainfall") > 0).alias("rained")
    )
    sessions = join_on(races, rain_flags, ["session_key"], "left")
    return join_session_attributes(
        runs, sessions, ["year", "location", "rained"]
    ).select(
        *RUN_KEY,
        driver_session_key().alias("driver_session_key"),
        "year",
        "location",
        *runs.columns[len(RUN_KEY) :],
        "rained",
    )


def summarize_circuit_seasons(
    races: DataFrame,
    lap_records: DataFrame,
    pit_stats: DataFrame,
    strategy_counts: DataFrame,
    temperatures: DataFrame,
) -> DataFrame:
    """Combine a single circuit's yearly reports into one row per season.

    ``improvement`` is how much faster the season's lap record is than the earliest known record.
    """
    strategy_totals = (
        strategy_counts.dropna(subset=["strategy"])
        .groupBy("year", "strategy")
        .sum("drivers")
    )
    top_strategies = get_first_per_key(
        strategy_totals, ["year"], [desc("sum(drivers)"), "strategy"]
    )
    first_record = first("fastest_lap").over(
        Window.partitionBy("location").orderBy("year")
    )
    lap_records = lap_records.withColumn("first_record", first_record)
    improvement = subtract_exact("first_record", "fastest_lap").alias("improvement")
    unioned = union_batches(
        [
            races.select("year"),
            lap_records.select("year", "fastest_lap", "driver_number", improvement),
            pit_stats.selectExpr("year", "n_stops", "median AS median_stop"),
            top_strategies.selectExpr("year", "strategy AS top_strategy"),
            temperatures.select("year", "avg_track_temperature"),
        ]
    )
    seasons = unioned.groupBy("year").agg(
        *(F.max(c).alias(c) for c in unioned.columns[1:])
    )
    return fill_counts(seasons, ["n_stops"])
