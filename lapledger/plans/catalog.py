"""Registry of all entry points by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lapledger.plans import (
    adhoc,
    extracts,
    ingest,
    live,
    modelling,
    overviews,
    pace,
    pits,
    quality,
    refresh,
    results,
    stores,
    tyres,
    weather,
)

Plan = Callable[..., DataFrame]

PLAN_MODULES = (
    ingest,
    extracts,
    stores,
    overviews,
    refresh,
    live,
    quality,
    pace,
    pits,
    tyres,
    results,
    weather,
    modelling,
    adhoc,
)


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Find a module's public functions that accept ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
        and "data_dir" in inspect.signature(function).parameters
    }


PLANS = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in discover_plans(module).items()
}

# Sort order for display only. Reports are returned unsorted to avoid an unnecessary sort before
# downstream processing.
DISPLAY_ORDER = {
    "championship_standings": "year, points DESC",
    "championship_progression": "year, driver_number, race_number",
    "clean_lap_value_counts": "column_name, n_laps DESC",
    "laps_per_driver": "lap_count DESC",
    "avg_lap_by_driver": "location, avg_lap",
    "regular_driver_pace": "location, avg_lap",
    "lap_stats_by_session": "location, year, session_name NULLS LAST",
    "driver_fastest_laps": "location, year, fastest_lap",
    "fastest_drivers_gap": "location, place",
    "mean_fastest_lap_by_year": "location, year",
    "yearly_fastest_lap": "location, year",
    "pit_data_check": "location, year",
    "pit_stats_by_year": "location, year",
    "pit_stats_by_team": "location, median",
    "pit_consistency": "location, median_s",
    "pit_window_by_compound": "location, avg_pit_lap",
    "pit_crew_ranking": "location, place",
    "slowest_stops": "location, place",
    "avg_stint_length": "location, year, avg_stint_length DESC",
    "compound_share": "location, year, share_pct DESC",
    "starting_compounds": "location, year, freq DESC",
    "most_pit_stops": "location, year, rank, name_acronym",
    "strategy_counts": "location, year, drivers DESC",
    "strategy_totals": "location, place",
    "wins_and_podiums": "wins DESC, podiums DESC",
    "drivers_per_country": "n_drivers DESC, country",
    "race_track_temp_by_year": "location, year",
    "rainfall_by_session": "location, year, session_name",
    "circuit_temperatures": "avg_track_temperature",
    "weather_with_session": "date",
    "adjusted_driver_pace": "pace_factor",
    "driver_profile_report": "ranking DESC, place",
    "race_gaps": "session_key, lap_number, place",
    "teammate_head_to_head": "year, team_name, driver_a, driver_b",
}
