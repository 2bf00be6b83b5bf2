"""Weather resampling and aggregates by session, circuit and season."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    get,
    lit,
    pmod,
    radians,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from lapledger.domain import WEATHER_MEASURES
from lapledger.functions.exact import (
    SCALE,
    Rounding,
    fraction_sort_key,
    from_thousandths,
    half_even,
    thousandths,
)
from lapledger.operators.ranking import top_per_group
from lapledger.operators.sessions import filter_by_sessions, join_session_attributes

BUCKET_SECONDS = 300
SESSION_LABELS = ("session_type", "session_name", "year", "circuit_short_name")

# Polar plot marker size per m/s of wind speed.
WIND_MARKER_SCALE = 30
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

Precision = Mapping[str, Rounding | None]

STORE_PRECISION: Precision = dict.fromkeys(WEATHER_MEASURES, half_even(1))
# Dashboards show wind direction in whole degrees and treat rainfall as a fraction of time.
DASHBOARD_PRECISION: Precision = {
    **STORE_PRECISION,
    "wind_direction": half_even(0),
    "rainfall": None,
}


def _sum_measures(
    weather: DataFrame, group_cols: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``n_samples`` and each measure's sum in thousandths and non-null count per group."""
    readings = weather.withColumns({name: thousandths(name) for name in measures})
    return readings.groupBy(*group_cols).agg(
        count("*").alias("n_samples"),
        *(F.sum(name).alias(name) for name in measures),
        *(count(name).alias(f"n_{name}") for name in measures),
    )


def _mean_from_sums(measure: str, rounding: Rounding | None = None) -> Column:
    return from_thousandths(measure, f"n_{measure}", rounding)


def is_complete_bucket() -> Column:
    """Return a predicate that is true when the bucket start and every measure are non-null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("date", *WEATHER_MEASURES))
    )


def resample_weather(
    weather: DataFrame,
    keys: Sequence[str] = ("session_key",),
    bucket_seconds: int = BUCKET_SECONDS,
    precision: Precision = STORE_PRECISION,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Average the seven measures over UTC-aligned time buckets, labelled by their start time.

    Buckets missing a measure are dropped unless ``keep_incomplete`` is set, and gaps are not
    filled. Wind direction uses an arithmetic mean, so 350 and 10 degrees give 180; use
    ``build_wind_rose`` when the true bearing matters. Streaming DataFrames are also supported.
    """
    bucket_start = timestamp_seconds(
        floor(unix_seconds("date") / bucket_seconds) * bucket_seconds
    )
    sums = _sum_measures(weather, [*keys, bucket_start.alias("date")], WEATHER_MEASURES)
    if not keep_incomplete:
        sums = sums.where(is_complete_bucket())
    means = (
        _mean_from_sums(name, precision[name]).alias(name) for name in WEATHER_MEASURES
    )
    return sums.select(*keys, "date", "n_samples", *means)


def weather_with_session(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Enrich samples or buckets with their session's circuit, season, type and name."""
    return join_session_attributes(weather, sessions, ["location", *SESSION_LABELS])


def build_weather_store(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the five-minute means for ``sessions`` in the storage schema."""
    return filter_by_sessions(resample_weather(weather).drop("n_samples"), sessions)


def build_dashboard_weather(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build five-minute means for dashboards, excluding sessions with any null label."""
    buckets = resample_weather(weather, precision=DASHBOARD_PRECISION)
    labelled = join_session_attributes(
        buckets, sessions.dropna(subset=SESSION_LABELS), SESSION_LABELS
    )
    return labelled.select("session_key", *SESSION_LABELS, "date", *WEATHER_MEASURES)


def compute_session_means(weather: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's mean per session, or null if it has no readings."""
    sums = _sum_measures(weather, ["session_key"], measures)
    return sums.select(
        "session_key", *(_mean_from_sums(name).alias(name) for name in measures)
    )


def rain_share(weather: DataFrame) -> DataFrame:
    """Compute the fraction of each session's samples that recorded rain."""
    return compute_session_means(weather, ["rainfall"]).withColumnRenamed(
        "rainfall", "rain_share"
    )


def _sum_by_session_attributes(
    weather: DataFrame,
    sessions: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Roll up ``_sum_measures`` by non-null session attributes, pre-aggregating before the join."""
    session_sums = _sum_measures(weather, ["session_key"], measures)
    totals = (F.sum(name).alias(name) for m in measures for name in (m, f"n_{m}"))
    return (
        join_session_attributes(
            session_sums, sessions.dropna(subset=group_cols), group_cols
        )
        .groupBy(*group_cols)
        .agg(*totals)
    )


def compute_mean_reading(
    weather: DataFrame, sessions: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Compute ``avg_<measure>`` per group of sessions, weighting all readings equally."""
    sums = _sum_by_session_attributes(weather, sessions, group_cols, [measure])
    return sums.select(*group_cols, _mean_from_sums(measure).alias(f"avg_{measure}"))


def rank_years_by_air_temp(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank seasons by mean air temperature, hottest first.

    The unpartitioned window is safe because it holds only one row per year.
    """
    sort_key = fraction_sort_key("air_temperature", "n_air_temperature")
    return _sum_by_session_attributes(
        weather, sessions, ["year"], ["air_temperature"]
    ).select(
        "year",
        _mean_from_sums("air_temperature").alias("avg_air_temperature"),
        row_number().over(Window.orderBy(sort_key.desc(), "year")).alias("place"),
    )


def circuit_temperatures(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute mean air and track temperature per circuit, and their ``gap`` (track minus air)."""
    measures = ("air_temperature", "track_temperature")
    return (
        _sum_by_session_attributes(weather, sessions, ["circuit_short_name"], measures)
        .select(
            "circuit_short_name",
            *(_mean_from_sums(name).alias(f"avg_{name}") for name in measures),
        )
        .withColumn("gap", col("avg_track_temperature") - col("avg_air_temperature"))
    )


def get_hottest_circuits(
    weather: DataFrame, sessions: DataFrame, n: int = 5
) -> DataFrame:
    """Return the ``n`` circuits with the highest mean track temperature."""
    sums = _sum_by_session_attributes(
        weather, sessions, ["circuit_short_name"], ["track_temperature"]
    )
    sort_key = fraction_sort_key("track_temperature", "n_track_temperature")
    return top_per_group(sums, [], [sort_key.desc(), "circuit_short_name"], n).select(
        "place",
        "circuit_short_name",
        _mean_from_sums("track_temperature").alias("avg_track_temperature"),
    )


def build_wind_polar(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Convert each sample from ``sessions`` to a polar plot angle, radius and marker size."""
    return join_session_attributes(weather, sessions, ["location"]).select(
        "location",
        "session_key",
        "date",
        radians("wind_direction").alias("angle_rad"),
        "wind_speed",
        (col("wind_speed") * WIND_MARKER_SCALE).alias("weight"),
    )


def build_wind_rose(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute wind frequency and mean speed per circuit and compass point.

    Unlike ``build_wind_polar``, the output stays small enough to plot with millions of samples.
    """
    sector_width = 360 / len(COMPASS_POINTS)
    sector_index = pmod(
        floor(col("wind_direction") / sector_width + 0.5), lit(len(COMPASS_POINTS))
    )
    valid_samples = weather.dropna(subset=["wind_direction", "wind_speed"])
    session_sums = _sum_measures(
        valid_samples, ["session_key", sector_index.alias("point")], ["wind_speed"]
    )
    share = from_thousandths(f"n_samples * 100 * {SCALE}", "all_samples", half_even(1))
    return (
        join_session_attributes(session_sums, sessions, ["location"])
        .groupBy("location", "point")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum("wind_speed").alias("wind_speed"),
        )
        .withColumn(
            "all_samples", F.sum("n_samples").over(Window.partitionBy("location"))
        )
        .select(
            "location",
            get(lit(list(COMPASS_POINTS)), col("point").cast("int")).alias("direction"),
            "n_samples",
            share.alias("share_pct"),
            from_thousandths("wind_speed", "n_samples").alias("avg_wind_speed"),
        )
    )
