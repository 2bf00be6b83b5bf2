"""On-track battle metrics: gaps, overtakes and undercuts.

The number of cars in a mass-entry race grows with the data, so no step sorts all cars on a lap in
a single task or builds every pair of cars.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    try_subtract,
)

from lapledger.domain import LAP_KEY, RUN_KEY
from lapledger.operators.frames import union_batches
from lapledger.operators.joins import join_on
from lapledger.operators.positions import lap_end
from lapledger.operators.ranking import with_running_totals, with_row_numbers
from lapledger.operators.sessions import join_session_attributes
from lapledger.sources.scratch import Materializer, materialize

SESSION_LAP_KEY = ("session_key", "lap_number")

# Cars whose positions differ only in this many low-order bits are compared directly.
_NEAR_BITS = 5


def race_gaps(laps: DataFrame) -> DataFrame:
    """Return each car's end-of-lap position and gaps in seconds to the leader and the car ahead.

    A lap's end time is the minimum start plus duration across its rows, falling back to the start
    of the next lap. Cars are compared at the same lap number, even if they have been lapped.
    """
    timed_ends = laps.select(*LAP_KEY, lap_end().alias("timed"), lit(True).alias("run"))
    previous_lap = try_subtract("lap_number", lit(1)).alias("lap_number")
    lap_ends = (
        timed_ends.unionByName(
            laps.select(*RUN_KEY, previous_lap, "date_start"), allowMissingColumns=True
        )
        .groupBy(*LAP_KEY)
        .agg(
            expr("IF(max(run), coalesce(min(timed), min(date_start)), NULL)").alias(
                "date_end"
            )
        )
        .where("date_end IS NOT NULL")
    )
    return with_row_numbers(
        lap_ends, SESSION_LAP_KEY, ["date_end", "driver_number"]
    ).selectExpr(
        *LAP_KEY,
        "date_end",
        "int(place) AS place",
        "(unix_micros(date_end) - unix_micros(first.date_end)) / 1e6 AS gap_to_leader",
        "ahead.driver_number AS driver_ahead",
        "(unix_micros(date_end) - unix_micros(ahead.date_end)) / 1e6 AS gap_to_ahead",
    )


def get_racing_laps(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Return the ``began`` and ``ended`` timestamps of each lap, excluding pit in and out laps."""

    def shift_laps(df: DataFrame, offset: int, *exprs: str) -> DataFrame:
        return df.selectExpr(*RUN_KEY, f"lap_number + {offset}L AS lap_number", *exprs)

    lap_events = [
        shift_laps(laps, 0, "date_start AS began", "is_pit_out_lap AS pitted"),
        shift_laps(laps, -1, "date_start AS ended"),
        shift_laps(pit_stops, 0, "true AS pitted"),
        shift_laps(pit_stops, 1, "true AS pitted"),
    ]
    return (
        union_batches(lap_events)
        .groupBy(*LAP_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("began", "ended")),
            F.max("pitted").alias("pitted"),
        )
        .where("began IS NOT NULL AND ended IS NOT NULL AND pitted IS NOT TRUE")
        .drop("pitted")
    )


def count_on_track_overtakes(
    laps: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Count overtakes made and suffered per run, given the output of ``get_racing_laps``.

    A car overtakes another when it starts a lap later and finishes it earlier. The start and finish
    orders use each other as tiebreakers, so equal timestamps never count as an overtake. Overtakes
    are the inversions between the two orders, counted as in merge sort: within each aligned block
    of start positions, each car in the rear half counts the front-half cars that finished behind it.
    """
    start_order = with_row_numbers(
        laps, SESSION_LAP_KEY, ["began", "ended", "driver_number"]
    )
    start_order = materializer(
        start_order.selectExpr(*laps.columns, "place - 1 AS start")
    )
    finish_order = with_row_numbers(
        start_order, SESSION_LAP_KEY, ["ended", "began", "driver_number"]
    )
    positions = materializer(
        finish_order.selectExpr(*LAP_KEY, "start", "place - 1 AS finish", "n_rows")
    )

    block_window = Window.partitionBy(
        *SESSION_LAP_KEY, shiftright("start", _NEAR_BITS)
    ).orderBy("start")
    within_block = positions.withColumn(
        "in_front", collect_list("finish").over(block_window)
    ).selectExpr(
        *RUN_KEY,
        "size(filter(in_front, other -> other > finish)) AS passes",
        "start - finish AS gain",
    )
    in_rear = expr("shiftright(start, level) % 2")
    merge_levels = (
        positions.where(col("n_rows") > 1 << _NEAR_BITS)
        .selectExpr(
            "*",
            f"explode(sequence({_NEAR_BITS}, length(bin(n_rows - 1)) - 1)) AS level",
        )
        .selectExpr("*", "shiftright(start, level + 1) AS block")
    )
    keys = [*SESSION_LAP_KEY, "level", "block"]
    finish_desc = -col("finish")
    cross_block = with_running_totals(
        merge_levels,
        keys,
        shiftright(finish_desc, 12),
        [finish_desc],
        passes=1 - in_rear,
    )
    return (
        union_batches(
            [within_block, cross_block.where(in_rear == 1).select(*RUN_KEY, "passes")]
        )
        .groupBy(*RUN_KEY)
        .agg(
            count("gain").alias("n_racing_laps"),
            F.sum("passes").alias("passes_made"),
            (F.sum("passes") - F.sum("gain")).alias("passes_suffered"),
        )
    )


def compute_undercut_outcomes(
    laps: DataFrame, pit_stops: DataFrame, races: DataFrame, within_laps: int = 5
) -> DataFrame:
    """Compute undercut attempts, outcomes and success rate per circuit.

    A pit stop is an attempt when the car ahead stays out and then pits within ``within_laps`` laps.
    The outcome is the order in which the two cars start the second lap after the rival's stop.
    """
    lap_starts = laps.groupBy(*LAP_KEY).agg(F.min("date_start").alias("began")).dropna()
    stops = pit_stops.select(*LAP_KEY).dropna().distinct()
    start_order = with_row_numbers(
        lap_starts, SESSION_LAP_KEY, ["began", "driver_number"]
    )
    candidates = join_on(
        start_order.selectExpr(*LAP_KEY, "ahead.driver_number AS rival"),
        stops,
        LAP_KEY,
        "semi",
    )
    lookahead_laps = explode(
        expr(f"sequence(bigint(lap_number), lap_number + {within_laps}L)")
    )
    rival_stops = stops.toDF("session_key", "rival", "answer")
    attempts = (
        join_on(
            candidates.withColumn("answer", lookahead_laps),
            rival_stops,
            rival_stops.columns,
            "semi",
        )
        .groupBy(*LAP_KEY, "rival")
        .agg(F.min("answer").alias("answer"))
        .where("answer > lap_number")
        .selectExpr(*RUN_KEY, "rival", "answer + 2 AS lap_number")
    )
    for driver_col in ("driver_number", "rival"):
        join_keys = ["session_key", driver_col, "lap_number"]
        driver_starts = lap_starts.select(
            *LAP_KEY, struct("began", "driver_number")
        ).toDF(*join_keys, f"of_{driver_col}")
        attempts = join_on(attempts, driver_starts, join_keys, "left")
    gained_position = col("of_driver_number") < col("of_rival")
    return (
        join_session_attributes(attempts, races, ["location"])
        .groupBy("location")
        .agg(
            count("*").alias("n_attempts"),
            count_if(gained_position).alias("n_gained"),
            count_if(~gained_position).alias("n_failed"),
            count_if(gained_position.isNull()).alias("n_undecided"),
        )
        .withColumn("success_rate", expr("try_divide(n_gained, n_gained + n_failed)"))
    )
