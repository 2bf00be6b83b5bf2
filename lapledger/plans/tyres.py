"""Reports on tyre usage and strategy, per circuit.

All reports use race stints from the given seasons with non-null ``lap_start`` and ``lap_end``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CIRCUIT_YEAR_KEY, RUN_KEY, SEASONS
from lapledger.operators import strategies, tyres
from lapledger.operators.sessions import select_circuit_races, join_session_attributes
from lapledger.sources.tables import TimingTables


def _get_race_stints(tables: TimingTables, years: Sequence[int]) -> DataFrame:
    races = select_circuit_races(tables.sessions, years)
    return join_session_attributes(
        tyres.filter_bounded_stints(tables.stints), races, CIRCUIT_YEAR_KEY
    )


def _get_strategy_sequences(tables: TimingTables, years: Sequence[int]) -> DataFrame:
    return strategies.build_strategy_sequences(
        _get_race_stints(tables, years), (*CIRCUIT_YEAR_KEY, *RUN_KEY)
    )


def stint_length_by_compound(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return summary statistics for stint length in laps, per circuit and compound."""
    tables = TimingTables(spark, data_dir, location)
    return tyres.describe_stint_lengths(_get_race_stints(tables, years))


def avg_stint_length(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return the mean stint length per circuit, year and compound."""
    tables = TimingTables(spark, data_dir, location)
    return tyres.avg_stint_length(_get_race_stints(tables, years))


def compound_share(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return the percentage of stints on each compound, per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return tyres.compound_share(_get_race_stints(tables, years))


def starting_compounds(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Count the drivers starting on each compound, per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return tyres.starting_compounds(_get_race_stints(tables, years))


def pit_stops_per_driver(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return pit stop counts per driver and race, ranked within each circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    pit_stop_counts = tyres.count_pit_stops_per_driver(_get_race_stints(tables, years))
    return tyres.rank_pit_stops(pit_stop_counts)


def pit_stop_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return summary statistics for pit stops per driver and race, by circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return tyres.describe_pit_stop_counts(_get_race_stints(tables, years))


def most_pit_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
    max_rank: int = 2,
) -> DataFrame:
    """List the drivers with the most pit stops in a race, per circuit and year, including ties."""
    tables = TimingTables(spark, data_dir, location)
    return tyres.most_pit_stops(
        _get_race_stints(tables, years), tables.drivers, max_rank
    )


def strategy_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return each driver's strategy per race as an ordered sequence of compounds."""
    tables = TimingTables(spark, data_dir, location)
    return _get_strategy_sequences(tables, years)


def strategy_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Count how many drivers ran each strategy, per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return strategies.strategy_counts(_get_strategy_sequences(tables, years))


def strategy_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Pivot driver counts per circuit and strategy into one column per season."""
    tables = TimingTables(spark, data_dir, location)
    return strategies.pivot_strategies_by_year(
        _get_strategy_sequences(tables, years), years
    )


def strategy_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Rank each circuit's strategies by usage across seasons, grouping one-offs in a final row."""
    tables = TimingTables(spark, data_dir, location)
    totals = strategies.strategy_totals(_get_strategy_sequences(tables, years))
    return strategies.group_one_off_strategies(totals)


def strategy_dominance(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
    target: str = strategies.MEDIUM_THEN_HARD,
) -> DataFrame:
    """Return the usage ratio of the target strategy to the second-ranked strategy, per circuit."""
    tables = TimingTables(spark, data_dir, location)
    totals = strategies.strategy_totals(_get_strategy_sequences(tables, years))
    return strategies.compute_strategy_dominance(totals, target)


def strategy_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Summarize finishing positions per circuit and strategy."""
    tables = TimingTables(spark, data_dir, location)
    return strategies.summarize_strategy_outcomes(
        _get_strategy_sequences(tables, years), tables.session_results
    )
