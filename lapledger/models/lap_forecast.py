"""Forecast race lap times without using timing data from the race itself.

A weekend's dry practice and qualifying sessions set the expected race pace. A log-linear model
then adjusts each lap for driver form, fuel burn, tyres and rain.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
)

from lapledger.domain import LAP_KEY, QUALIFYING, RUN_KEY
from lapledger.operators.joins import join_on
from lapledger.operators.laps import with_tyre
from lapledger.operators.sessions import select_circuit_races, join_session_attributes
from lapledger.operators.statistics import median
from lapledger.operators.weather import rain_share
from lapledger.session import map_concurrently
from lapledger.sources.scratch import Materializer, cached, materialize

PRE_RACE_SESSIONS = ("Practice 1", "Practice 2", "Practice 3", QUALIFYING)

# Default lap time when there are no training laps and no pre-race sessions.
FALLBACK_SECONDS = 90.0
# Maximum fraction of rainy samples for a pre-race session to count as dry.
MAX_DRY_RAIN_SHARE = 0.1
# The following limits are on a log scale, so 0.02 is about 2% of a lap time.
MAX_FORM = 0.02
MAX_ADJUSTMENT = 0.5
# Cautions and stoppages are unpredictable, so each fit excludes laps whose absolute residual from
# the previous fit exceeds its limit.
TRIM_LIMITS = (0.2, 0.03)

FEATURES = {
    "pull_to_history": "IF(circuit_seen, ln(baseline) - pace, 0)",
    "driver_form": "form",
    "laps_run": "lap_number",
    "standing_start": "lap_number = 1",
    "rain": "rain_share",
    "on_soft": "compound = 'SOFT'",
    "on_hard": "compound = 'HARD'",
    "on_intermediate": "compound = 'INTERMEDIATE'",
    "on_wet": "compound = 'WET'",
    "wear": "tyre_age",
    "soft_wear": "IF(compound = 'SOFT', tyre_age, 0)",
    "hard_wear": "IF(compound = 'HARD', tyre_age, 0)",
}


def forecast_lap_times(
    laps: DataFrame,
    stints: DataFrame,
    weather: DataFrame,
    sessions: DataFrame,
    last_training_year: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return ``actual``, ``predicted`` and ``baseline`` race lap times for the held-out seasons.

    Seasons after ``last_training_year`` are held out. The baseline is the circuit's median training
    lap time, or the global median for an unseen circuit. ``materializer`` persists the intermediate
    DataFrames that are read more than once.
    """
    is_training = col("year") <= last_training_year
    rain = rain_share(weather)
    race_laps, pre_race_runs = map_concurrently(
        laps.sparkSession,
        materializer,
        [
            _prepare_race_laps(laps, stints, sessions),
            _get_dry_pre_race_runs(laps, sessions, rain),
        ],
    )
    training_filter = is_training & (col("actual") > 0)
    circuit_medians = materializer(
        _compute_median_lap_times(race_laps.where(training_filter))
    )
    weekend_pace = _estimate_weekend_pace(pre_race_runs, circuit_medians, is_training)
    race_features = materializer(
        _build_race_features(sessions, circuit_medians, weekend_pace, rain)
    )
    form = pre_race_runs.groupBy("meeting_key", "driver_number").agg(
        avg("gap").alias("form")
    )
    features = (
        join_on(race_laps, race_features, ["session_key"])
        .transform(join_on, form, ["meeting_key", "driver_number"], "left")
        .selectExpr(
            "*",
            *(
                f"coalesce(double({sql}), 0) AS {name}"
                for name, sql in FEATURES.items()
            ),
        )
    )
    adjustment = _clip(
        _fit_trimmed_least_squares(features.where(training_filter)), MAX_ADJUSTMENT
    )
    predicted = exp(col("pace") + adjustment).alias("predicted")
    return features.where(~is_training).select(
        *LAP_KEY, "actual", predicted, "baseline"
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the median absolute error of the model and the baseline, in seconds."""

    def median_absolute_error(column: str) -> Column:
        return percentile_approx(F.abs(col(column) - col("actual")), 0.5)

    return forecast.agg(
        count("*").alias("n_laps"),
        median_absolute_error("predicted").alias("model_error"),
        median_absolute_error("baseline").alias("baseline_error"),
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _prepare_race_laps(
    laps: DataFrame, stints: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Deduplicate race laps, keeping the minimum time, and add session attributes and tyre data."""
    session_cols = ["location", "year", "meeting_key"]
    races = select_circuit_races(sessions, years=None)
    race_laps = join_session_attributes(
        laps.select(*LAP_KEY, "lap_duration"), races, session_cols
    )
    deduplicated = race_laps.groupBy(*LAP_KEY, *session_cols).agg(
        F.min("lap_duration").alias("actual")
    )
    return with_tyre(deduplicated, stints)


def _compute_median_lap_times(train_df: DataFrame) -> DataFrame:
    """Compute the median lap time, ``usual``, per circuit, plus a global row with null location."""
    rollup_location = explode(array("location", lit(None)))
    return median(
        train_df.withColumn("location", rollup_location),
        "actual",
        ["location"],
        "usual",
    )


def _get_dry_pre_race_runs(
    laps: DataFrame, sessions: DataFrame, rain: DataFrame
) -> DataFrame:
    """Return the runs from dry pre-race sessions.

    ``level`` is the session's median best lap time, and ``gap`` is the clipped log ratio of the
    run's best lap time to it.
    """
    dry_sessions = sessions.where(col("session_name").isin(*PRE_RACE_SESSIONS)).join(
        rain.where(col("rain_share") > MAX_DRY_RAIN_SHARE), "session_key", "left_anti"
    )
    runs = (
        laps.where("lap_duration > 0")
        .groupBy(*RUN_KEY)
        .agg(F.min("lap_duration").alias("best"))
    )
    medians = median(runs, "best", ["session_key"], "level")
    medians = join_session_attributes(
        medians, dry_sessions, ["meeting_key", "location", "year", "session_name"]
    )
    gap = _clip(expr("ln(best / level)"), MAX_FORM)
    return join_on(runs, medians, ["session_key"]).withColumn("gap", gap).drop("best")


def _estimate_weekend_pace(
    pre_race_runs: DataFrame, circuit_medians: DataFrame, is_training: Column
) -> DataFrame:
    """Estimate each weekend's log race ``pace`` from its pre-race session medians.

    Each median is corrected for the typical offset between that session type and race pace.
    """
    session_medians = pre_race_runs.drop("driver_number", "gap").distinct()
    train_df = join_on(
        session_medians.where(is_training), circuit_medians, ["location"]
    )
    median_offsets = median(
        train_df, "100 * ln(level / usual)", ["session_name"], "lead_pct"
    )
    return (
        join_on(session_medians, median_offsets, ["session_name"], "left")
        .groupBy("meeting_key")
        .agg(expr("avg(ln(level) - coalesce(lead_pct, 0) / 100) AS pace"))
    )


def _build_race_features(
    sessions: DataFrame,
    circuit_medians: DataFrame,
    weekend_pace: DataFrame,
    rain: DataFrame,
) -> DataFrame:
    """Build race-level features. Pace falls back to the baseline if there is no pre-race data."""
    global_median = circuit_medians.where("location IS NULL").select("usual").scalar()
    return (
        select_circuit_races(sessions, years=None)
        .transform(join_on, circuit_medians, ["location"], "left")
        .transform(join_on, weekend_pace, ["meeting_key"], "left")
        .join(rain, "session_key", "left")
        .withColumn("baseline", coalesce("usual", global_median, lit(FALLBACK_SECONDS)))
        .select(
            "session_key",
            "baseline",
            "rain_share",
            isnotnull("usual").alias("circuit_seen"),
            coalesce("pace", log("baseline")).alias("pace"),
        )
    )


def _fit_trimmed_least_squares(train_df: DataFrame) -> Column:
    """Fit trimmed least squares and return the model as an expression, or 0 if there is no data."""
    target = log("actual") - col("pace")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LinearRegression(solver="normal", regParam=1e-5)
    prediction = lit(0.0)
    with cached(train_df.select(*FEATURES, target.alias("label"))) as labelled_df:
        for limit in TRIM_LIMITS:
            inliers = labelled_df.where(F.abs(col("label") - prediction) <= limit)
            if inliers.isEmpty():
                break
            model = regression.fit(assembler.transform(inliers))
            terms = (
                col(name) * float(coef)
                for name, coef in zip(FEATURES, model.coefficients)
            )
            prediction = sum(terms, lit(model.intercept))
    return prediction
