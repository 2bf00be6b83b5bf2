"""Test that each plan with a DuckDB reference query matches its columns, types and rows."""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lapledger.plans import adhoc_sql
from lapledger.plans.catalog import PLAN_MODULES, PLANS, DISPLAY_ORDER, discover_plans
from tests.compare import assert_matches_sql, run_duckdb_query

STATEMENTS = {
    name: statement
    for module in PLAN_MODULES
    for name in discover_plans(module)
    if (
        statement := getattr(
            import_module(f"{module.__name__}_sql"), name.upper(), None
        )
    )
} | {"adhoc_sql": adhoc_sql.RACE_OVERVIEW}

TABLE_SETS = ["odd_dir", "sample_dir"] if "TEST_DATA_DIR" in os.environ else ["odd_dir"]
CASES = [(name, tables) for tables in TABLE_SETS for name in STATEMENTS]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected cases, run concurrently since one leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(PLANS[name](spark, data_dir), data_dir, STATEMENTS[name])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_plan_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_display_order_references_valid_report_columns(empty_dir):
    for name, order in DISPLAY_ORDER.items():
        run_duckdb_query(
            empty_dir, f"SELECT * FROM ({STATEMENTS[name]}) ORDER BY {order}"
        )


def test_only_approximate_and_ml_plans_lack_reference_sql():
    assert set(PLANS) - set(STATEMENTS) == {
        "approx_lap_quantiles",
        "approx_driver_counts",
        "lap_time_forecast",
        "next_compound_prediction",
        "weather_regimes",
    }
