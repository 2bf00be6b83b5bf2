"""Data quality reports on feed completeness and consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import SECTOR_COLUMNS
from lapledger.operators import laps, profiling
from lapledger.operators.statistics import describe_columns
from lapledger.operators.tyres import has_lap_bounds
from lapledger.schemas import FEED_KEYS
from lapledger.sources.tables import TimingTables, read_whole_table

MAIN_FEEDS = ("laps", "pit_stops", "stints", "weather")
LAP_MEASURES = (
    "lap_number",
    *SECTOR_COLUMNS,
    "i1_speed",
    "i2_speed",
    "lap_duration",
    "st_speed",
)


def _read_whole_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_whole_table(spark, data_dir, name) for name in names}


def lap_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing lap times, missing sector times and pit-out laps in the raw lap data."""
    return laps.summarize_lap_quality(TimingTables(spark, data_dir).laps)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule removes from laps and stints."""
    tables = TimingTables(spark, data_dir)
    lap_audit = profiling.audit_cleaning_rules(tables.laps, laps.cleaning_rules())
    return lap_audit.union(
        profiling.audit_cleaning_rules(
            tables.stints, {"stint_bounds": has_lap_bounds()}
        )
    )


def column_profile(
    spark: SparkSession, data_dir: str, *, table_names: Sequence[str] = MAIN_FEEDS
) -> DataFrame:
    """Profile each column of the given tables: data type and present, missing and distinct counts."""
    return profiling.profile_columns(_read_whole_tables(spark, data_dir, table_names))


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate rows, conflicting keys and orphan rows, which distort downstream joins."""
    feeds = _read_whole_tables(spark, data_dir, list(FEED_KEYS))
    return profiling.audit_keys(
        feeds, FEED_KEYS, TimingTables(spark, data_dir).sessions
    )


def clean_lap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for lap numbers, times and speeds over all clean laps."""
    return describe_columns(
        laps.filter_clean_laps(TimingTables(spark, data_dir).laps), LAP_MEASURES
    )


def clean_lap_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean laps per driver, per session and per pit-out flag to check for imbalance."""
    clean_laps = laps.filter_clean_laps(TimingTables(spark, data_dir).laps)
    counts = profiling.value_counts(
        clean_laps, ["driver_number", "session_key", "is_pit_out_lap"]
    )
    return counts.withColumnRenamed("n_rows", "n_laps")


def sector_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each clean lap's time and the sum of its sector times."""
    return laps.compute_sector_residuals(
        laps.filter_clean_laps(TimingTables(spark, data_dir).laps)
    )


def lap_preview(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` laps deterministically, regardless of the table's file layout."""
    return laps.preview_laps(TimingTables(spark, data_dir).laps, n)
