"""Driver race pace adjusted for circuit and conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log

from lapledger.domain import RUN_KEY
from lapledger.operators.joins import join_on
from lapledger.operators.sessions import filter_by_sessions
from lapledger.sources.scratch import materialize, scratch_tables

N_ITERATIONS = 10
# Iterations in one query plan reuse the shuffles of the runs, but longer plans optimize slowly.
CHECKPOINT_INTERVAL = 4


def adjusted_driver_pace(
    laps: DataFrame, races: DataFrame, n_iterations: int = N_ITERATIONS
) -> DataFrame:
    """Estimate each driver's ``pace_factor`` over ``n_races``; below 1 is faster than their rivals.

    The log of a run's best lap time is modelled as a race effect plus a driver effect. Driver
    effects start at 0, and each iteration refits the race effects and then the driver effects.
    """
    best_laps = (
        laps.where("lap_duration > 0")
        .groupBy(*RUN_KEY)
        .agg(log(F.min("lap_duration")).alias("y"))
    )
    with scratch_tables(laps.sparkSession) as materializer:
        runs = materializer(filter_by_sessions(best_laps, races))
        race_effects = _compute_mean_effects(runs, "session_key", col("y"))
        for iteration in range(1, n_iterations):
            driver_effects = _refit_effects(
                runs, "driver_number", race_effects, "session_key"
            )
            if iteration % CHECKPOINT_INTERVAL == 0:
                driver_effects = materializer(driver_effects)
            race_effects = _refit_effects(
                runs, "session_key", driver_effects, "driver_number"
            )
        driver_effects = materialize(
            _refit_effects(runs, "driver_number", race_effects, "session_key")
        )
    return driver_effects.selectExpr(
        "driver_number", "n AS n_races", "exp(effect) AS pace_factor"
    )


def _refit_effects(
    runs: DataFrame, key: str, other_effects: DataFrame, other_key: str
) -> DataFrame:
    """Estimate the effects of ``key`` as the mean residual after subtracting ``other_effects``."""
    with_effects = join_on(runs, other_effects.select(other_key, "effect"), [other_key])
    return _compute_mean_effects(with_effects, key, col("y") - col("effect"))


def _compute_mean_effects(runs: DataFrame, key: str, residual: Column) -> DataFrame:
    return runs.groupBy(key).agg(avg(residual).alias("effect"), count("*").alias("n"))
