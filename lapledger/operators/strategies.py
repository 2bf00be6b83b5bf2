"""Tyre strategies: the sequence of compounds that a car used during a race."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    format_string,
    lit,
    repeat,
    row_number,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
)

from lapledger.domain import RUN_KEY, SEASONS
from lapledger.functions.columns import sum_or_zero
from lapledger.functions.exact import SCALE, from_thousandths
from lapledger.operators.frames import fill_counts
from lapledger.operators.standings import PODIUM_PLACES, get_official_positions
from lapledger.operators.statistics import build_histogram, quartile

# Report labels: the compound separator, the usual one-stop strategy, and the one-off category.
STRATEGY_SEPARATOR = " → "
MEDIUM_THEN_HARD = "MEDIUM → HARD"
ONE_OFF_LABEL = "Other (one-off strategies)"


def build_strategy_sequences(
    stints: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Build each run's ``strategy`` and ``n_stints``. Null compounds count only in ``n_stints``.

    Duplicate rows are pre-aggregated before ``collect_list``, so the array size is bounded by the
    run's number of distinct stints.
    """
    stint_counts = stints.groupBy(*keys, "stint_number", "compound").agg(
        count("*").alias("n")
    )
    segment_text = repeat(
        concat(lit(STRATEGY_SEPARATOR), "compound"), col("n").cast("int")
    )
    segment = struct("stint_number", "compound", segment_text.alias("text"))
    sequence_text = array_join(sort_array(collect_list(segment))["text"], "")
    strategy = when(
        count("compound") > 0, substr(sequence_text, lit(len(STRATEGY_SEPARATOR) + 1))
    )
    return stint_counts.groupBy(*keys).agg(
        strategy.alias("strategy"), F.sum("n").alias("n_stints")
    )


def _filter_multi_stint_runs(sequences: DataFrame) -> DataFrame:
    """Exclude runs with no pit stops, which are mostly early retirements."""
    return sequences.where("n_stints > 1")


def strategy_counts(sequences: DataFrame) -> DataFrame:
    """Count ``drivers`` per circuit, year, strategy and number of ``stops``."""
    stops = (col("n_stints") - 1).alias("stops")
    grouped = _filter_multi_stint_runs(sequences).groupBy(
        "location", "year", "strategy", stops
    )
    return grouped.agg(count("*").alias("drivers"))


def pivot_strategies_by_year(
    sequences: DataFrame, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Pivot run counts per circuit and strategy into ``drivers_<year>`` columns."""
    yearly_counts = [
        count_if(col("year") == year).alias(f"drivers_{year}") for year in years
    ]
    return (
        _filter_multi_stint_runs(sequences)
        .groupBy("location", "strategy")
        .agg(*yearly_counts)
    )


def strategy_totals(sequences: DataFrame) -> DataFrame:
    """Count ``drivers`` per circuit and strategy across all years."""
    return (
        _filter_multi_stint_runs(sequences)
        .groupBy("location", "strategy")
        .agg(count("*").alias("drivers"))
    )


def group_one_off_strategies(totals: DataFrame) -> DataFrame:
    """Rank ``strategy_totals`` per circuit, grouping those used once into one row ranked last."""
    is_one_off = col("drivers") == 1
    strategy_label = when(is_one_off, ONE_OFF_LABEL).otherwise(col("strategy"))
    rank_window = Window.partitionBy("location").orderBy(
        "one_off", desc("drivers"), asc_nulls_last("strategy")
    )
    return (
        totals.groupBy(
            "location", is_one_off.alias("one_off"), strategy_label.alias("strategy")
        )
        .agg(F.sum("drivers").alias("drivers"))
        .select(
            "location",
            row_number().over(rank_window).alias("place"),
            "strategy",
            "drivers",
            format_string("%d drivers", "drivers").alias("label"),
        )
    )


def compute_strategy_dominance(
    totals: DataFrame, target: str = MEDIUM_THEN_HARD
) -> DataFrame:
    """Compute each circuit's ratio of ``target`` runs to runs of the second-ranked strategy.

    Falls back to the most used strategy if the target has no runs. Ranks come from
    ``group_one_off_strategies``, so second place can be the one-off category or the target itself.
    The ratio is 0 if there is no second place.
    """
    target_runs = F.max(when(col("strategy") == target, col("drivers")))
    target_totals = totals.groupBy("location").agg(
        coalesce(target_runs, F.max("drivers")).alias("target_total")
    )
    second_ranked = group_one_off_strategies(totals).where("place = 2")
    joined = target_totals.join(
        second_ranked.selectExpr("location", "drivers AS next_total"),
        "location",
        "left",
    )
    ratio = coalesce(try_divide("target_total", "next_total"), lit(0.0))
    return fill_counts(joined, ["next_total"]).withColumn("ratio", ratio)


def summarize_strategy_outcomes(
    sequences: DataFrame, session_results: DataFrame
) -> DataFrame:
    """Summarize official finishing positions per circuit and strategy."""
    group_cols = ("location", "strategy")
    finishes = _filter_multi_stint_runs(sequences).join(
        get_official_positions(session_results), list(RUN_KEY), "left"
    )
    finish_position = col("value") / SCALE
    run_count = col("n_rows")
    return (
        build_histogram(finishes, "position", group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(run_count).alias("n_runs"),
            F.sum("n").alias("n_classified"),
            sum_or_zero(when(finish_position == 1, run_count)).alias("wins"),
            sum_or_zero(when(finish_position <= PODIUM_PLACES, run_count)).alias(
                "podiums"
            ),
            quartile(2).alias("median_finish"),
        )
        .withColumn("median_finish", from_thousandths("median_finish", 4))
    )
