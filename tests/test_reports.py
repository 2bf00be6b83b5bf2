"""Test each report's business rules on small, hand-verifiable datasets."""

from random import Random

import numpy as np
import pytest

from lapledger.functions.exact import half_even
from lapledger.operators import pits as pit_operators
from lapledger.operators.laps import filter_clean_laps, rejected_laps
from lapledger.operators.tyres import avg_stint_length
from lapledger.plans import adhoc, pace, pits, results, tyres, weather
from lapledger.sources.tables import TimingTables
from tests.rows import (
    NAN,
    at,
    make_entry,
    in_order,
    make_lap,
    collect_sorted_rows,
    sample,
    session,
    write_tables,
)


def write_race_with_stops(data, stops):
    """Write a race with one driver per ``(team, duration)`` pair in ``stops``."""
    driver_stops = list(enumerate(stops))
    return write_tables(
        data,
        sessions=[session(1)],
        drivers=[make_entry(1, driver, team) for driver, (team, _) in driver_stops],
        pit_stops=[
            (1, driver, 20, seconds, seconds) for driver, (_, seconds) in driver_stops
        ],
        stints=[(1, driver, 2, 21, 53, "HARD") for driver, _ in driver_stops],
    )


def write_race_with_strategies(data, strategies):
    """Write a race with one driver per list of compounds in ``strategies``."""
    stints = [
        (1, driver, stint_number, stint_number, stint_number, compound)
        for driver, compounds in enumerate(strategies)
        for stint_number, compound in enumerate(compounds, start=1)
    ]
    drivers = [make_entry(1, driver) for driver in range(len(strategies))]
    return write_tables(
        data, sessions=[session(1)], stints=stints[::-1], drivers=drivers
    )


def test_every_lap_is_either_clean_or_rejected_by_a_named_rule(spark, data):
    invalid_fields = [
        {"duration_sector_2": NAN},
        {"is_pit_out_lap": None},
        {"i1_speed": None},
    ]
    rows = [
        make_lap(1, 1, n, **fields)
        for n, fields in enumerate([*invalid_fields, {"i2_speed": None}])
    ]
    laps = TimingTables(spark, write_tables(data, laps=rows)).laps
    assert collect_sorted_rows(filter_clean_laps(laps), "lap_number") == [(3,)]
    assert collect_sorted_rows(
        filter_clean_laps(laps, require_speeds=False), "lap_number"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(rejected_laps(laps), "lap_number", "rule_name") == [
        (0, "lap_timing"),
        (1, "lap_timing"),
        (2, "lap_speeds"),
    ]


def test_regular_driver_pace_requires_more_than_twenty_laps(spark, data):
    laps = [
        make_lap(1, lap_count, lap_number)
        for lap_count in (20, 21)
        for lap_number in range(lap_count)
    ]
    write_tables(data, sessions=[session(1)], laps=laps)
    assert collect_sorted_rows(pace.regular_driver_pace(spark, data)) == [
        ("Monza", 21, 21, 90.0)
    ]


def test_fastest_lap_does_not_require_sector_times_or_driver_entry(spark, data):
    write_tables(
        data,
        sessions=[session(1, 2022), session(2, 2025)],
        laps=[
            make_lap(1, 7, 1, 81.046, duration_sector_1=None),
            make_lap(1, 8, 1, 70.0, is_pit_out_lap=True),
            make_lap(2, 9, 1, 82.0),
            make_lap(2, 8, 1, 82.0),
        ],
        drivers=[make_entry(2, 8)],
    )
    assert collect_sorted_rows(
        pace.yearly_fastest_lap(spark, data), "year", "driver", "laptime_text"
    ) == [
        (2022, "7", "1:21.046"),
        (2025, "N8", "1:22.000"),
    ]
    with_acronyms = pace.yearly_fastest_lap(spark, data, acronyms={7: "SEV"})
    assert collect_sorted_rows(with_acronyms, "driver") == [("N8",), ("SEV",)]
    assert collect_sorted_rows(pace.lap_record_improvement(spark, data)) == [
        ("Monza", 2022, 2025, -0.954, 1)
    ]


def test_caution_periods_require_most_drivers_to_be_slow(spark, data):
    slow_laps = {80: {2, 4, 5, 8}, 90: {4, 5, 8}, 200: {5}}
    laps = [
        make_lap(1, driver, n, driver * (1.5 if n in slow_laps[driver] else 1))
        for driver in slow_laps
        for n in range(9)
    ]
    write_tables(data, sessions=[session(1)], laps=laps)
    assert collect_sorted_rows(
        pace.caution_periods(spark, data), "first_lap", "last_lap"
    ) == [(4, 5), (8, 8)]


def test_ideal_lap_combines_best_sectors_across_laps(spark, data):
    laps = [
        make_lap(1, 7, 1, 89.9, duration_sector_1=29.9),
        make_lap(1, 7, 2, 89.8, duration_sector_3=29.8),
    ]
    write_tables(data, laps=[*laps, make_lap(1, 8, 1, 89.0)])
    assert collect_sorted_rows(pace.ideal_lap_gap(spark, data)) == [
        (1, 7, 89.8, 89.7, 0.1, True),
        (1, 8, 89.0, 90.0, -1.0, False),
    ]


def test_later_overlapping_stint_takes_precedence_only_within_its_lap_range(
    spark, data
):
    write_tables(
        data,
        laps=[make_lap(1, 1, lap_number) for lap_number in (1, 3, 5, 70, 71)],
        stints=[
            (1, 1, 1, 1, 70, "SOFT"),
            (1, 1, 2, 2, 4, "HARD"),
            (1, 1, 3, 71, None, "WET"),
        ],
    )
    assert collect_sorted_rows(
        pace.lap_conditions(spark, data), "lap_number", "compound", "tyre_age"
    ) == [
        (1, "SOFT", 0),
        (3, "HARD", 1),
        (5, "SOFT", 4),
        (70, "SOFT", 69),
        (71, None, None),
    ]


def test_pit_stop_joins_to_stint_starting_on_next_lap(spark, data):
    write_tables(
        data,
        sessions=[session(1)],
        pit_stops=[(1, 1, 20, 24.0), (1, 1, 53, 25.0), (1, 1, None, 26.0)],
        stints=[
            (1, 1, 1, 1, 20, "MEDIUM"),
            (1, 1, 2, 21, 53, "HARD"),
            (1, 1, 3, None, 9, "WET"),
        ],
    )
    tables = TimingTables(spark, data)
    joined = pit_operators.join_next_stint(tables.pit_stops, tables.stints)
    assert collect_sorted_rows(joined, "lap_number", "compound") == [
        (None, None),
        (20, "HARD"),
        (53, None),
    ]
    assert collect_sorted_rows(pits.stops_without_stint(spark, data), "lap_number") == [
        (None,),
        (53,),
    ]


def test_two_null_durations_count_as_mismatch(spark):
    durations = [(24.0, 24.0), (24.0, 25.0), (None, None)]
    stops = spark.createDataFrame(
        durations, "pit_duration double, lane_duration double"
    )
    assert collect_sorted_rows(pit_operators.find_duration_mismatches(stops)) == [
        (None, None),
        (24.0, 25.0),
    ]


def test_pit_crew_reports_differ_on_null_teams_min_stops_and_rounding(spark, data):
    stops = [
        ("A", 24.0),
        ("A", 24.125),
        ("A", 38.8),
        ("B", 20.0),
        ("B", 60.0),
        *[(None, 30.0)] * 3,
    ]
    write_race_with_stops(data, stops)
    assert collect_sorted_rows(
        pits.pit_stats_by_team(spark, data), "team_name", "median"
    ) == [
        ("A", 24.12),
        ("B", 40.0),
    ]
    consistency = pits.pit_consistency(spark, data)
    assert collect_sorted_rows(
        consistency, "team_name", "median_s", "worst_vs_median_gap"
    ) == [
        (None, 30.0, 0.0),
        ("A", 24.13, 14.67),
    ]
    assert collect_sorted_rows(
        pits.pit_crew_ranking(spark, data), "place", "label"
    ) == [(1, "24.12s  (3 stops)")]
    assert collect_sorted_rows(pits.pit_crew_headline(spark, data)) == [
        ("Monza", "A", 24.125, 0.0, 60.0, "B", 2024)
    ]


def test_null_compound_counts_as_stop_but_is_omitted_from_strategy_label(spark, data):
    write_race_with_strategies(
        data, [["MEDIUM", None, "HARD"], [None, None], ["", ""], ["SOFT"]]
    )
    assert collect_sorted_rows(
        tyres.strategy_counts(spark, data), "strategy", "stops", "drivers"
    ) == [
        (None, 1, 1),
        (" → ", 1, 1),
        ("MEDIUM → HARD", 2, 1),
    ]


def test_one_off_strategies_rank_last_regardless_of_count(spark, data):
    one_offs = [["WET", compound] for compound in ("SOFT", "MEDIUM", "HARD")]
    write_race_with_strategies(
        data, [["MEDIUM", "HARD"]] * 6 + [["HARD", "SOFT"]] * 2 + one_offs
    )
    assert collect_sorted_rows(
        tyres.strategy_totals(spark, data), "place", "strategy", "label"
    ) == [
        (1, "MEDIUM → HARD", "6 drivers"),
        (2, "HARD → SOFT", "2 drivers"),
        (3, "Other (one-off strategies)", "3 drivers"),
    ]
    assert collect_sorted_rows(tyres.strategy_dominance(spark, data)) == [
        ("Monza", 6, 2, 3.0)
    ]
    one_off_dominance = tyres.strategy_dominance(spark, data, target="WET → SOFT")
    assert collect_sorted_rows(one_off_dominance) == [("Monza", 1, 2, 0.5)]


def test_avg_stint_length_supports_half_up_and_half_even_rounding(spark):
    schema = "location string, year int, compound string, stint_length int"
    stints = spark.createDataFrame(
        [("Ås", 2024, "SOFT", n) for n in (12, 12, 12, 13)], schema
    )
    assert collect_sorted_rows(avg_stint_length(stints), "avg_stint_length") == [
        (12.3,)
    ]
    assert collect_sorted_rows(
        avg_stint_length(stints, half_even(1)), "avg_stint_length"
    ) == [(12.2,)]


def test_tie_for_most_pit_stops_skips_second_rank(spark, data):
    write_race_with_strategies(data, [["SOFT"] * 4, ["SOFT"] * 4, ["SOFT"] * 3])
    assert collect_sorted_rows(tyres.pit_stops_per_driver(spark, data), "rank") == [
        (1,),
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        tyres.most_pit_stops(spark, data), "driver_number", "pit_stops"
    ) == [
        (0, 3),
        (1, 3),
    ]


def test_drivers_per_country_uses_earliest_entry_even_if_country_is_null(spark, data):
    write_tables(
        data,
        sessions=[session(2, 2023), session(1, 2024)],
        drivers=[
            make_entry(2, 7),
            make_entry(1, 7, country_code="GBR"),
            make_entry(1, 8, country_code="ITA"),
        ],
    )
    assert collect_sorted_rows(results.drivers_per_country(spark, data)) == [
        ("ITA", 1, True)
    ]


def test_team_history_starts_new_period_on_team_change_but_not_after_gap(spark, data):
    team_by_day = {1: "Red", 300: "Red", 301: "Blue", 302: None, 303: "Red", 600: "Red"}
    drivers = [make_entry(day, 7, team) for day, team in team_by_day.items()]
    write_tables(data, sessions=[session(day) for day in team_by_day], drivers=drivers)
    assert collect_sorted_rows(results.driver_team_history(spark, data)) == [
        (7, 1, "Red", at(days=1), at(days=301), 2),
        (7, 2, "Blue", at(days=301), at(days=303), 1),
        (7, 3, "Red", at(days=303), None, 2),
    ]


def test_air_temp_by_year_averages_buckets_rather_than_samples(spark, data):
    samples = [sample(1, second, 10.0) for second in (0, 60, 299.999)] + [
        sample(1, 300, 30.0)
    ]
    incomplete_sample = sample(1, 900, 50.0, humidity=NAN)
    write_tables(data, sessions=[session(1)], weather=[*samples, incomplete_sample])
    assert collect_sorted_rows(weather.air_temp_by_year(spark, data)) == [
        (2024, 20.0, 1)
    ]
    assert collect_sorted_rows(weather.race_track_temp_by_year(spark, data)) == [
        ("Monza", 2024, 22.0)
    ]


def test_wind_rose_north_sector_wraps_around_zero_degrees(spark, data):
    samples = [
        sample(1, 0, 2.0, wind_direction=degrees) for degrees in (350.0, 10.0, 22.5)
    ]
    write_tables(data, sessions=[session(1)], weather=samples)
    assert collect_sorted_rows(weather.race_wind_rose(spark, data)) == [
        ("Monza", "N", 2, 66.7, 2.0),
        ("Monza", "NE", 1, 33.3, 2.0),
    ]


def test_adhoc_sql_reads_raw_and_derived_tables_with_parameters(spark, data):
    write_race_with_stops(data, [("A", 24.0), ("B", 31.0)])
    query = """
        WITH slow AS (SELECT * FROM Pit_With_Compound WHERE pit_duration > :seconds)
        SELECT chief, compound, circuit_short_name
        FROM slow JOIN sessions USING (session_key) JOIN chiefs USING (team_name)
    """
    extra_frames = {
        "chiefs": spark.createDataFrame(
            [("A", "Al"), ("B", "Bo")], ["team_name", "chief"]
        )
    }
    result = adhoc.adhoc_sql(
        spark, data, sql=query, args={"seconds": 30}, frames=extra_frames
    )
    assert collect_sorted_rows(result) == [("Bo", "HARD", "Monza")]


def test_adhoc_sql_does_not_modify_session_temp_views(spark, data):
    write_tables(data, sessions=[session(1), session(2)], laps=[make_lap(1, 7, 1)])
    spark.range(5).createOrReplaceTempView("laps")
    query = """SELECT session_key, '{' AS brace, (SELECT count(*) FROM laps) AS n_laps
        FROM sessions ORDER BY session_key DESC -- the end;"""
    try:
        assert in_order(adhoc.adhoc_sql(spark, data, sql=query)) == [
            (2, "{", 1),
            (1, "{", 1),
        ]
        assert spark.table("laps").count() == 5 and not spark.catalog.tableExists(
            "sessions"
        )
        assert adhoc.register_views(spark, data / "nowhere", ["laps"]) == []
        assert spark.table("laps").count() == 5
        assert adhoc.register_views(spark, data, ["laps"]) == ["laps"]
        assert spark.table("laps").count() == 1
    finally:
        spark.catalog.dropTempView("laps")


def test_overtake_counts_match_pairwise_position_swaps_at_scale(spark, data):
    rng = Random(1)
    start_times = (
        np.array([(rng.randrange(900), rng.randrange(900, 1800)) for _ in range(5000)])
        / 8
    )
    laps = [
        make_lap(1, driver, n, date_start=at(start_times[driver, n]))
        for driver in range(len(start_times))
        for n in (0, 1)
    ]
    write_tables(data, sessions=[session(1)], laps=laps)
    overtake_matrix = (start_times[:, :1] > start_times[:, 0]) & (
        start_times[:, 1:] < start_times[:, 1]
    )
    overtakes = results.on_track_overtakes(spark, data)
    assert collect_sorted_rows(
        overtakes, "driver_number", "passes_made", "passes_suffered"
    ) == list(
        zip(
            range(len(start_times)),
            overtake_matrix.sum(axis=1),
            overtake_matrix.sum(axis=0),
        )
    )


@pytest.mark.parametrize(
    "report", [pits.pit_crew_ranking, tyres.strategy_outcomes, pace.driver_fastest_laps]
)
def test_location_filter_returns_matching_subset_of_full_report(spark, odd_dir, report):
    all_rows = collect_sorted_rows(report(spark, odd_dir))
    monza_rows = collect_sorted_rows(report(spark, odd_dir, location="Monza"))
    assert (
        monza_rows
        and monza_rows == [row for row in all_rows if row[0] == "Monza"] != all_rows
    )


@pytest.mark.parametrize("name", adhoc.DERIVED_TABLES)
def test_each_derived_table_can_be_queried(spark, odd_dir, name):
    assert collect_sorted_rows(
        adhoc.adhoc_sql(spark, odd_dir, sql=f"SELECT * FROM {name} LIMIT 1")
    )
