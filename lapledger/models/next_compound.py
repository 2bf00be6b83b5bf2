"""Predict a driver's next tyre compound from historical choices in the same context."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from lapledger.domain import RUN_KEY
from lapledger.operators.joins import join_on
from lapledger.operators.sessions import filter_races, join_session_attributes
from lapledger.operators.weather import rain_share
from lapledger.sources.scratch import Materializer, materialize

# Context features of a tyre choice, ordered from most to least predictive.
CONTEXT_COLUMNS = ("previous", "wetness", "before_previous")
# Minimum number of training examples for a context's most common compound to be used.
MIN_SUPPORT = 20
WETNESS_LEVELS = 3


def build_tyre_choices(
    stints: DataFrame, weather: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each race stint that follows another, with its ``actual`` compound and context.

    Each stint is also exploded to the next two stint numbers, so a single aggregation both resolves
    conflicting rows (keeping the alphabetically first compound) and computes the lagged compounds.
    """

    def lagged_compound(steps_back: int) -> Column:
        return F.min(when(col("steps_back") == steps_back, col("compound")))

    with_lags = (
        stints.where("compound IS NOT NULL")
        .withColumn("steps_back", explode(expr("array(0L, 1L, 2L)")))
        .groupBy(
            *RUN_KEY, (col("stint_number") + col("steps_back")).alias("stint_number")
        )
        .agg(
            lagged_compound(0).alias("actual"),
            lagged_compound(1).alias("previous"),
            lagged_compound(2).alias("before_previous"),
        )
        .dropna(subset=["actual", "previous"])
        .withColumn("stint_number", col("stint_number").cast("int"))
    )
    races = (
        filter_races(sessions)
        .join(rain_share(weather), "session_key", "left")
        .withColumn("wetness", ceil(coalesce("rain_share", lit(0.0)) * WETNESS_LEVELS))
    )
    return join_session_attributes(with_lags, races, ["year", "wetness"])


def predict_next_compound(
    choices: DataFrame,
    last_training_year: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the ``predicted`` and ``baseline`` compounds for seasons after ``last_training_year``.

    ``choices`` is the output of ``build_tyre_choices``. The prediction is the most common compound
    in the most specific context with enough training examples, backing off one column at a time.
    The baseline is the most common compound overall. ``materializer`` persists the intermediate
    DataFrames that are read more than once.
    """
    choices = materializer(choices)
    is_training = col("year") <= last_training_year
    modes = materializer(_find_most_common_compounds(choices.where(is_training)))
    global_mode = modes.where("depth = 0").select("favourite").scalar()
    predictions = choices.where(~is_training).withColumns(
        {"baseline": global_mode, "predicted": global_mode}
    )
    for depth in range(1, len(CONTEXT_COLUMNS) + 1):
        supported_modes = modes.where(
            (col("depth") == depth) & (col("support") >= MIN_SUPPORT)
        )
        predictions = (
            predictions.withColumn("situation", _context_key(depth))
            .transform(
                join_on,
                supported_modes.select("situation", "favourite"),
                ["situation"],
                "left",
            )
            .withColumn("predicted", coalesce("favourite", "predicted"))
            .drop("situation", "favourite")
        )
    return predictions.select(
        *RUN_KEY, "stint_number", "actual", "predicted", "baseline"
    )


def compute_prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS n_stints",
        "avg(int(predicted <=> actual)) AS model_accuracy",
        "avg(int(baseline <=> actual)) AS baseline_accuracy",
    )


def _context_key(depth: int) -> Column:
    """Build a null-safe array join key from the first ``depth`` context columns."""
    return F.slice(
        array(*(col(name).cast("string") for name in CONTEXT_COLUMNS)), 1, depth
    )


def _find_most_common_compounds(train_df: DataFrame) -> DataFrame:
    """Return the most common compound per context and depth, breaking ties alphabetically."""
    context_keys = array(*map(_context_key, range(len(CONTEXT_COLUMNS) + 1)))
    return (
        train_df.select(posexplode(context_keys).alias("depth", "situation"), "actual")
        .groupBy("depth", "situation", "actual")
        .agg(count("*").alias("n"))
        .groupBy("depth", "situation")
        .agg(
            F.min(struct(-col("n"), "actual"))["actual"].alias("favourite"),
            F.sum("n").alias("support"),
        )
    )
