"""Test approximations against exact results and evaluate trained models on held-out seasons."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lapledger.models.regimes import FEATURES
from lapledger.plans import modelling, pace
from lapledger.plans.common_sql import IS_CIRCUIT_RACE, CLEAN_LAPS
from tests.compare import run_duckdb_query
from tests.rows import make_lap, collect_sorted_rows, sample, session, write_tables

parametrize_table_sets = pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])

RACE_LAPS_SQL = f"""
WITH {CLEAN_LAPS}
SELECT session_key, driver_number, lap_number, min(lap_duration) AS actual, location, year
FROM clean JOIN sessions USING (session_key) WHERE {IS_CIRCUIT_RACE} GROUP BY ALL ORDER BY ALL
"""

TYRE_CHOICES_SQL = """
WITH known AS (
    SELECT session_key, driver_number, stint_number, min(compound) AS actual, year
    FROM stints JOIN sessions USING (session_key)
    WHERE session_name = 'Race' AND compound IS NOT NULL GROUP BY ALL
)
SELECT * FROM known
SEMI JOIN (SELECT * REPLACE (stint_number + 1 AS stint_number) FROM known)
    USING (session_key, driver_number, stint_number)
ORDER BY ALL
"""


def load_train_test_split(data_dir, query):
    """Run a query and split its rows into training (through 2024) and test (later) seasons."""
    df = run_duckdb_query(data_dir, query).to_pandas()
    return df[df.year <= 2024], df[df.year > 2024]


def get_validated_predictions(test_df, result_df):
    """Assert that the result contains exactly the test examples, then return its predictions."""
    rows = collect_sorted_rows(result_df)
    assert [row[:4] for row in rows] == list(
        test_df.iloc[:, :4].itertuples(index=False)
    )
    return np.array([row[4] for row in rows])


def read_sample_tables(sample_dir, *names):
    return {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in names
    }


@parametrize_table_sets
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""WITH {CLEAN_LAPS} SELECT location, year, list(lap_duration) AS times FROM clean
        JOIN sessions USING (session_key) WHERE location IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    groups = run_duckdb_query(data_dir, query).to_pylist()
    estimates = collect_sorted_rows(pace.approx_lap_quantiles(spark, data_dir))
    for group, (location, year, n, *quartiles) in zip(groups, estimates, strict=True):
        lap_times = np.array(group["times"])
        assert (location, year, n) == (group["location"], group["year"], len(lap_times))
        for probability, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert estimate in lap_times
            assert (lap_times < estimate).sum() <= (probability + 0.01) * n + 1
            assert (lap_times <= estimate).sum() >= (probability - 0.01) * n - 1


def test_approx_driver_counts_deduplicate_drivers_across_sessions(spark, data):
    sessions = [
        session(1, 2023),
        session(2),
        session(3, location="Ås"),
        session(4, location=None),
    ]
    drivers_by_session = {
        1: range(30_000),
        2: range(20_000, 45_000),
        3: [1, 1, -5],
        4: [-9],
    }
    laps = [
        (key, None, driver, 1)
        for key, drivers in drivers_by_session.items()
        for driver in drivers
    ]
    write_tables(data, sessions=sessions, laps=laps)
    assert collect_sorted_rows(pace.approx_driver_counts(spark, data)) == [
        (None, None, 55_003, pytest.approx(45_001, rel=0.05)),
        ("Monza", None, 55_000, pytest.approx(45_000, rel=0.05)),
        ("Monza", 2023, 30_000, pytest.approx(30_000, rel=0.05)),
        ("Monza", 2024, 25_000, pytest.approx(25_000, rel=0.05)),
        ("Ås", None, 3, 2),
        ("Ås", 2024, 3, 2),
    ]


def test_pace_factors_adjust_for_circuit_effects(spark, data):
    true_factors = {1: 0.99, 2: 1.0, 3: 1.01}
    base_lap_times = {1: 100, 2: 70}
    entries = [(1, 1), (1, 2), (2, 2), (2, 3)]
    laps = [
        make_lap(key, driver, 1, true_factors[driver] * base_lap_times[key])
        for key, driver in entries
    ]
    write_tables(data, sessions=[session(1), session(2)], laps=laps)
    factors = dict(
        collect_sorted_rows(modelling.adjusted_driver_pace(spark, data).drop("n_races"))
    )
    assert {driver: f / factors[2] for driver, f in factors.items()} == pytest.approx(
        true_factors, abs=1e-4
    )


def test_degradation_fit_is_robust_to_starts_cautions_and_slow_cars(spark, data):
    delay_by_lap = {1: 4, 5: 30}
    laps = [
        make_lap(1, driver, n, driver + n / 8 + delay_by_lap.get(n, 0))
        for driver in (80, 95)
        for n in range(1, 11)
    ]
    stints = [
        (1, 80, 1, 1, 9, "SOFT"),
        (1, 95, 1, 1, 6, "SOFT"),
        (1, 80, 2, 10, 10, "HARD"),
    ]
    write_tables(data, sessions=[session(1)], laps=laps, stints=stints * 2)
    assert collect_sorted_rows(modelling.tyre_degradation_fit(spark, data)) == [
        ("Monza", "HARD", 1, 1, None),
        ("Monza", "SOFT", 2, 11, 0.125),
    ]


def test_lap_forecast_outperforms_circuit_median_baseline(spark, sample_dir, out):
    train_df, test_df = load_train_test_split(sample_dir, RACE_LAPS_SQL)
    predicted = get_validated_predictions(
        test_df, modelling.lap_time_forecast(spark, sample_dir, out)
    )
    medians = train_df.groupby("location").actual.median()
    baseline = test_df.location.map(medians).fillna(train_df.actual.median())
    errors = [
        (test_df.actual - y_pred).abs().median() for y_pred in (predicted, baseline)
    ]
    assert errors[0] <= 0.85 * errors[1]
    summary = json.loads((out / "summaries/lap_time_forecast.json").read_text())
    assert [summary["model_error"], summary["baseline_error"]] == pytest.approx(
        errors, rel=0.01
    )


def test_lap_forecast_has_no_target_leakage(spark, sample_dir, data):
    tables = read_sample_tables(sample_dir, "sessions", "laps", "stints", "weather")
    test_session_keys = {
        s["session_key"]
        for s in tables["sessions"]
        if s["year"] > 2024 and s["session_name"] in ("Race", "Sprint")
    }
    for row in tables["laps"]:
        if row["session_key"] in test_session_keys and row["lap_duration"]:
            row.update(lap_duration=row["lap_duration"] + 40, date_start=None)
    before, after = (
        [
            row[4]
            for row in collect_sorted_rows(modelling.lap_time_forecast(spark, data_dir))
        ]
        for data_dir in (sample_dir, write_tables(data, **tables))
    )
    assert after == pytest.approx(before, rel=1e-10)


def test_lap_forecasts_are_positive_and_finite_on_dirty_tables(spark, odd_dir):
    _, test_df = load_train_test_split(odd_dir, RACE_LAPS_SQL)
    predicted = get_validated_predictions(
        test_df, modelling.lap_time_forecast(spark, odd_dir)
    )
    assert len(predicted) and all(0 < time < math.inf for time in predicted)


@pytest.mark.parametrize("history", [[], [make_lap(1, 7, 2, 80.0)]])
def test_lap_forecast_handles_little_or_no_history(spark, data, history):
    sessions = [session(1), session(2, 2025, location="Ås")]
    write_tables(data, sessions=sessions, laps=[*history, make_lap(2, 7, 2)])
    expected = pytest.approx(80.0 if history else 90.0)
    assert collect_sorted_rows(
        modelling.lap_time_forecast(spark, data), "predicted"
    ) == [(expected,)]


def test_tyre_prediction_outperforms_majority_class_baseline(spark, sample_dir, out):
    train_df, test_df = load_train_test_split(sample_dir, TYRE_CHOICES_SQL)
    result_df = modelling.next_compound_prediction(spark, sample_dir, out)
    predictions = (
        get_validated_predictions(test_df, result_df),
        train_df.actual.mode()[0],
    )
    model_accuracy, baseline_accuracy = (
        (test_df.actual == y_pred).mean() for y_pred in predictions
    )
    assert model_accuracy >= baseline_accuracy + 0.05
    summary = json.loads((out / "summaries/next_compound.json").read_text())
    assert summary == pytest.approx(
        {
            "n_stints": len(test_df),
            "model_accuracy": model_accuracy,
            "baseline_accuracy": baseline_accuracy,
        }
    )


def test_only_compounds_seen_in_training_are_predicted(spark, odd_dir):
    train_df, test_df = load_train_test_split(odd_dir, TYRE_CHOICES_SQL)
    predicted = get_validated_predictions(
        test_df, modelling.next_compound_prediction(spark, odd_dir)
    )
    assert set(predicted) <= set(train_df.actual)
    untrained_df = modelling.next_compound_prediction(
        spark, odd_dir, last_training_year=2000
    )
    assert set(collect_sorted_rows(untrained_df, "predicted")) == {(None,)}


def test_tyre_prediction_uses_only_previous_stints(spark, data):
    train_sequences = [("SOFT", "HARD")] * 30 + [("HARD", "MEDIUM")] * 25
    test_sequences = [("SOFT", "WET"), ("HARD", "WET"), ("NEW", "WET")] * 40
    stints = [
        (key, driver, stint_number, None, None, compound)
        for key, sequences in {1: train_sequences, 2: test_sequences}.items()
        for driver, compounds in enumerate(sequences)
        for stint_number, compound in enumerate(compounds, start=1)
    ]
    write_tables(data, sessions=[session(1), session(2, 2025)], stints=stints)
    predicted = [
        row[4]
        for row in collect_sorted_rows(modelling.next_compound_prediction(spark, data))
    ]
    assert predicted == ["HARD", "MEDIUM", "HARD"] * 40


@parametrize_table_sets
def test_regimes_are_converged_clusters_ordered_by_track_temperature(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    weather_df = pd.read_parquet(f"{data_dir}/weather.parquet")
    means = weather_df.groupby("session_key")[list(FEATURES)].mean().dropna()
    keys, track_temperatures, regimes = map(
        np.array, zip(*collect_sorted_rows(modelling.weather_regimes(spark, data_dir)))
    )
    assert list(keys) == list(means.index)
    assert track_temperatures == pytest.approx(means.track_temperature.to_numpy())

    scaled_features = (means - means.mean()) / means.std(ddof=0)
    centroids = scaled_features.groupby(regimes).mean()
    assert list(centroids.sort_values("track_temperature").index) == [1, 2, 3, 4]
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) + 1 == regimes).mean() >= 0.98
    if len(scaled_features) >= 100:
        assert (
            np.choose(regimes - 1, distances.T).sum()
            <= 0.6 * (scaled_features**2).to_numpy().sum()
        )


@pytest.mark.parametrize(
    ("values", "regimes"),
    [
        ([20.0, 20.0], [1, 1]),
        ([30.0, 20.0, 30.0], [2, 1, 2]),
        ([20.0] * 200 + [20.001, 20.1, 900.0], [1] * 200 + [2, 3, 4]),
    ],
)
def test_regime_count_adapts_to_distinct_feature_vectors(spark, data, values, regimes):
    write_tables(
        data, weather=[sample(k, 0, v, rainfall=0.0) for k, v in enumerate(values)]
    )
    assert [
        row[2] for row in collect_sorted_rows(modelling.weather_regimes(spark, data))
    ] == regimes


@pytest.mark.parametrize(
    "plan",
    [
        modelling.lap_time_forecast,
        modelling.next_compound_prediction,
        modelling.weather_regimes,
        pace.approx_driver_counts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert collect_sorted_rows(plan(spark, empty_dir)) == []
