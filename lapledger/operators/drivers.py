"""Driver rosters, team assignments and statistics derived from session entry lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    unix_seconds,
)

from lapledger.domain import LAST_SEASON, QUALIFYING, RACE, RUN_KEY, SEASONS
from lapledger.functions.columns import normalize_name, sum_or_zero
from lapledger.functions.racing import driver_session_key, points_for
from lapledger.operators.frames import fill_counts
from lapledger.operators.joins import join_on
from lapledger.operators.ranking import (
    asc_nulls_last,
    get_first_per_key,
    flag_group_minimums,
    top_per_group,
)
from lapledger.operators.sessions import (
    filter_years,
    get_first_race_per_year,
    filter_by_sessions,
    filter_races,
    join_session_attributes,
)
from lapledger.operators.standings import (
    get_latest_standings,
    get_official_positions,
    wins_and_podiums,
)

IDENTITY_COLUMNS = ("name_acronym", "full_name", "team_name")

# Entry list columns required to build a roster.
ROSTER_FIELDS = (
    "full_name",
    "name_acronym",
    "driver_number",
    "country_code",
    "team_name",
    "session_key",
)

# Short aliases for roster columns in the driver profile.
PROFILE_COLUMN_ALIASES = {
    "full_name": "name",
    "driver_number": "number",
    "country_code": "country",
    "team_name": "team",
}


def get_session_drivers(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the entries for ``sessions`` with session name, year and ``driver_session_key``."""
    enriched = join_session_attributes(drivers, sessions, ["session_name", "year"])
    return enriched.withColumn("driver_session_key", driver_session_key())


def build_roster(drivers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of acronym, name and team for each key."""
    return drivers.select(*keys, *IDENTITY_COLUMNS).distinct()


def with_driver(
    df: DataFrame, drivers: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Left join driver acronym, name and team, repeating a row for each distinct match.

    Joining on ``("driver_number", "year")`` uses the season roster, which also covers cars missing
    from a session's entry list, but a mid-season team change duplicates their rows.
    """
    return join_on(df, build_roster(drivers, keys), keys, "left")


def get_run_teams(drivers: DataFrame) -> DataFrame:
    """Return the alphabetically first ``team_name`` for each run that has one."""
    entries_with_team = drivers.where("team_name IS NOT NULL")
    return entries_with_team.groupBy(*RUN_KEY).agg(
        F.min("team_name").alias("team_name")
    )


def compute_constructor_points(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Sum points per season and team, attributing each result to the car's team in that session.

    Results with no known team are grouped under a null team so that season totals reconcile.
    """
    return (
        results.join(get_run_teams(drivers), list(RUN_KEY), "left")
        .groupBy("year", "team_name")
        .agg(
            count("*").alias("n_starts"), F.sum(points_for("position")).alias("points")
        )
    )


def get_opening_rosters(
    drivers: DataFrame, sessions: DataFrame, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Return the distinct entries for each season's opening race."""
    opening_races = get_first_race_per_year(sessions, years)
    session_columns = ["year", "session_name", "session_type"]
    return join_session_attributes(
        drivers.select(*ROSTER_FIELDS), opening_races, session_columns
    ).distinct()


def build_driver_profile(
    rosters: DataFrame,
    sessions: DataFrame,
    championship_drivers: DataFrame,
    session_results: DataFrame,
    stats_year: int = LAST_SEASON,
) -> DataFrame:
    """Enrich ``get_opening_rosters`` output with one season's points, rank, wins and podiums.

    Statistics are joined on driver number only, so rows from every year get the ``stats_year``
    values. Filter by year before aggregating them.
    """
    standings = get_latest_standings(championship_drivers, sessions, stats_year).select(
        "driver_number",
        col("points_current").alias(f"current_points_{stats_year}"),
        col("position_current").alias(f"championship_position_{stats_year}"),
    )
    finish_counts = wins_and_podiums(session_results, sessions, stats_year)
    with_standings = join_on(rosters, standings, ["driver_number"], "left")
    profile = join_on(with_standings, finish_counts, ["driver_number"], "left")
    return fill_counts(profile, ["wins", "podiums"]).withColumnsRenamed(
        PROFILE_COLUMN_ALIASES
    )


def compute_profile_rankings(
    profile: DataFrame, year: int = LAST_SEASON, n_teams: int = 3
) -> DataFrame:
    """Rank the top teams by wins in ``year``, and countries by distinct driver numbers.

    ``profile`` comes from ``build_driver_profile``. Each driver number takes its country from its
    earliest row. Empty strings are treated as null. The unpartitioned window holds only one row
    per country.
    """
    profile = profile.replace("", None, ["team", "country"])
    order_by = [desc("total"), "label"]
    teams = (
        filter_years(profile, [year])
        .groupBy(col("team").alias("label"))
        .agg(sum_or_zero("wins").alias("total"))
        .dropna()
        .transform(top_per_group, [], order_by, n_teams)
    )
    countries = (
        get_first_per_key(profile, ["number"], asc_nulls_last("year", "country"))
        .groupBy(col("country").alias("label"))
        .agg(count("*").alias("total"))
        .dropna()
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )
    output_columns = ("place", "label", "total")
    return teams.selectExpr("'team_wins' AS ranking", *output_columns).union(
        countries.selectExpr("'country_drivers'", *output_columns)
    )


def compute_teammate_head_to_head(
    drivers: DataFrame, session_results: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count qualifying and race matchups and wins per season and teammate pair.

    The lower position number wins, and any non-null position beats a null.
    """
    scored_sessions = sessions.where(col("session_name").isin(QUALIFYING, RACE))
    results = get_official_positions(
        filter_by_sessions(session_results, scored_sessions)
    )
    entries = get_run_teams(filter_by_sessions(drivers, scored_sessions)).join(
        results, list(RUN_KEY), "left"
    )
    left, right = (
        entries.toDF("session_key", f"driver_{side}", "team_name", side)
        for side in "ab"
    )
    left = join_session_attributes(left, scored_sessions, ["year", "session_name"])
    teammate_pairs = join_on(
        left, right, ["session_key", "team_name"], where="driver_a < driver_b"
    )

    def build_aggs(
        session_name: str, count_alias: str, wins_prefix: str
    ) -> list[Column]:
        matches_session = col("session_name") == session_name
        return [
            count_if(matches_session).alias(count_alias),
            count_if(
                matches_session & expr("a < b OR a IS NOT NULL AND b IS NULL")
            ).alias(f"{wins_prefix}_a"),
            count_if(
                matches_session & expr("b < a OR b IS NOT NULL AND a IS NULL")
            ).alias(f"{wins_prefix}_b"),
        ]

    return teammate_pairs.groupBy("year", "team_name", "driver_a", "driver_b").agg(
        *build_aggs(QUALIFYING, "n_qualifying", "qualifying_wins"),
        *build_aggs(RACE, "n_races", "race_wins"),
    )


def match_series(
    sessions: DataFrame, drivers: DataFrame, standings: DataFrame
) -> DataFrame:
    """Match each session to the ``series`` with the most of its drivers in that year's standings.

    The series is null unless more than half of the drivers match. Ties are broken by series name
    in code point order.
    """
    standings_names = standings.select(
        "year", normalize_name("driver").alias("name"), "series"
    )
    entry_names = join_session_attributes(drivers, sessions).select(
        "session_key", "year", normalize_name("full_name").alias("name")
    )
    entry_names, standings_names = (
        df.dropna().distinct() for df in (entry_names, standings_names)
    )
    match_counts = (
        join_on(entry_names, standings_names, ["name", "year"])
        .groupBy("session_key", "series")
        .agg(count("*").alias("n_matched"))
    )
    best_matches = get_first_per_key(
        match_counts, ["session_key"], [desc("n_matched"), "series"]
    )
    driver_counts = entry_names.groupBy("session_key").agg(
        count("*").alias("n_drivers")
    )
    joined = sessions.join(driver_counts, "session_key", "left").join(
        best_matches, "session_key", "left"
    )
    count_columns = ("n_drivers", "n_matched")
    series_expr = "IF(2 * n_matched > n_drivers, series, NULL) AS series"
    return fill_counts(joined, count_columns).selectExpr(
        "session_key", "year", series_expr, *count_columns
    )


def _get_first_known_value(
    drivers: DataFrame, sessions: DataFrame, years: Sequence[int], column: str
) -> DataFrame:
    """Return ``column`` from each driver number's first race, omitting drivers where it is null."""
    races = filter_races(filter_years(sessions, years))
    entries = join_session_attributes(drivers, races, ["year", "date_start"])
    order_by = asc_nulls_last("year", "date_start", "session_key", column)
    return (
        get_first_per_key(entries, ["driver_number"], order_by)
        .select("driver_number", column)
        .dropna()
    )


def get_top_teams_by_wins(
    drivers: DataFrame,
    sessions: DataFrame,
    session_results: DataFrame,
    year: int = LAST_SEASON,
    n: int = 3,
) -> DataFrame:
    """Return the top ``n`` teams by wins, crediting wins to a driver's first team of the season."""
    teams = _get_first_known_value(drivers, sessions, [year], "team_name")
    team_wins = (
        teams.join(
            wins_and_podiums(session_results, sessions, year), "driver_number", "left"
        )
        .groupBy(col("team_name").alias("team"))
        .agg(sum_or_zero("wins").alias("wins"))
    )
    return top_per_group(team_wins, [], [desc("wins"), "team"], n).select(
        "place", "team", "wins"
    )


def drivers_per_country(
    drivers: DataFrame, sessions: DataFrame, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Count driver numbers by the country of their first race entry, and flag the top country."""
    counts = (
        _get_first_known_value(drivers, sessions, years, "country_code")
        .groupBy(col("country_code").alias("country"))
        .agg(count("*").alias("n_drivers"))
    )
    return flag_group_minimums(counts, [], "country", is_leader=-col("n_drivers"))


def build_driver_team_history(
    drivers: DataFrame, sessions: DataFrame, period_days: int = 7
) -> DataFrame:
    """Build an SCD Type 2 team history per driver number, with one row per continuous team spell.

    To avoid sorting a driver's full history in one task, same-team segments are found within short
    periods. One summary row per period then determines which segments continue across periods.
    """
    period = floor(unix_seconds("date_start") / (period_days * 86_400))
    dated_sessions = sessions.withColumn("period", period).where("period IS NOT NULL")
    segments = _find_team_segments(
        join_session_attributes(
            get_run_teams(drivers), dated_sessions, ["date_start", "period"]
        )
    )
    spell_number = (col("spells_before") + col("stretch")).cast("int").alias("spell")
    segment_end = coalesce("next_stretch_from", "next_period_from")
    return (
        segments.join(_compute_period_offsets(segments), ["driver_number", "period"])
        .groupBy("driver_number", spell_number, "team_name")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(segment_end, "period").alias("valid_to"),
            F.sum("n_sessions").alias("n_sessions"),
        )
    )


def _find_team_segments(entries: DataFrame) -> DataFrame:
    """Group consecutive same-team entries per driver and period, numbering ``stretch`` from 1."""
    period_window = Window.partitionBy("driver_number", "period")
    ordered_window = period_window.orderBy("date_start", "session_key")
    return (
        entries.withColumn(
            "moved", ~equal_null("team_name", lag("team_name").over(ordered_window))
        )
        .withColumn("stretch", count_if("moved").over(ordered_window))
        .groupBy("driver_number", "period", "stretch", "team_name")
        .agg(F.min("date_start").alias("valid_from"), count("*").alias("n_sessions"))
        .withColumn(
            "next_stretch_from",
            lead("valid_from").over(period_window.orderBy("stretch")),
        )
    )


def _compute_period_offsets(segments: DataFrame) -> DataFrame:
    """Compute the spell number offset and the next period's start time per driver and period."""
    driver_window = Window.partitionBy("driver_number").orderBy("period")
    is_continuation = equal_null("first_team", lag("last_team").over(driver_window))
    return (
        segments.groupBy("driver_number", "period")
        .agg(
            F.max("stretch").alias("n_stretches"),
            min_by("team_name", "stretch").alias("first_team"),
            max_by("team_name", "stretch").alias("last_team"),
            F.min("valid_from").alias("begins"),
        )
        .withColumn("n_new", col("n_stretches") - is_continuation.cast("int"))
        .select(
            "driver_number",
            "period",
            (F.sum("n_new").over(driver_window) - col("n_stretches")).alias(
                "spells_before"
            ),
            lead("begins").over(driver_window).alias("next_period_from"),
        )
    )
