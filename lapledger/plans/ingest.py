"""Jobs that ingest saved timing API responses into typed tables and keep them up to date.

Tables are written under the names that downstream jobs read, so an ingest's output directory can
be used as a data directory. Data that cannot be loaded is written to ``quarantine``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from lapledger.domain import LAP_KEY, RUN_KEY, SEASONS, WEATHER_MEASURES
from lapledger.operators import corrections, responses
from lapledger.operators.drivers import ROSTER_FIELDS
from lapledger.operators.joins import build_key_range_filter
from lapledger.operators.rescue import rescued_fields
from lapledger.operators.responses import (
    REQUEST,
    filter_endpoints,
    get_latest_usable_responses,
    read_feed,
)
from lapledger.operators.sessions import filter_years, filter_by_sessions
from lapledger.operators.weather import is_complete_bucket, build_weather_store
from lapledger.schemas import ENDPOINT_TABLES
from lapledger.session import map_concurrently, run_concurrently
from lapledger.sources.files import SharedPath
from lapledger.sources.keyed import KeyedTable
from lapledger.sources.progress import changed_inputs, new_responses
from lapledger.sources.scratch import (
    cached,
    resolve_output_folder,
    create_scratch_folder,
    scratch_tables,
)
from lapledger.sources.tables import TimingTables, replace_table, get_table_version


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a typed table for each of the nine feeds and return a load summary per session.

    A single pass selects the latest usable responses and stages them partitioned by endpoint, so
    each table reads only its own partition. A feed with no data produces an empty table with the
    expected schema.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_responses = filter_endpoints(
        TimingTables(spark, data_dir).feed_responses, *ENDPOINT_TABLES
    )
    latest = get_latest_usable_responses(raw_responses).select(
        *REQUEST, "response_id", "n_records", "records"
    )
    staging_dir = create_scratch_folder(spark, "responses")
    try:
        latest.write.partitionBy("endpoint").parquet(str(staging_dir))
        latest = spark.read.schema(latest.schema).parquet(str(staging_dir))

        def load_endpoint(endpoint: str) -> None:
            records = responses.parse_records(
                filter_endpoints(latest, endpoint), endpoint
            )
            replace_table(records, folder, ENDPOINT_TABLES[endpoint])

        map_concurrently(spark, load_endpoint, ENDPOINT_TABLES)
        load_summary = latest.select(*REQUEST, "response_id", "n_records")
        return replace_table(load_summary, folder, "loaded_responses")
    finally:
        staging_dir.discard()


def ingest_lap_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed ``laps`` table from each session's latest usable lap response."""
    laps = read_feed(TimingTables(spark, data_dir).feed_responses, "laps")
    return replace_table(laps, resolve_output_folder(spark, output_dir), "laps")


def ingest_result_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``session_results``; list requests with no usable response in ``missing_results``."""
    folder = resolve_output_folder(spark, output_dir)
    raw_responses = filter_endpoints(
        TimingTables(spark, data_dir).feed_responses, "session_result"
    )
    with cached(responses.judge_responses(raw_responses).drop("body")) as validated:
        failed_requests = (
            responses.summarize_request_history(validated)
            .where("NOT answered")
            .drop("answered")
        )
        replace_table(failed_requests, folder, "missing_results")
        latest = responses.get_latest_per_request(validated.where("n_records > 0"))
        results = responses.parse_records(
            latest, "session_result", keep=["response_id"]
        )
        stored = replace_table(results, folder, "session_results")
    return stored.select("response_id", *RUN_KEY, "position")


def ingest_driver_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``drivers`` table, rejecting an entire entry list if it lacks a roster field.

    A rejected response is quarantined with its ``missing_fields``, and its session gets no rows.
    There is no fallback to an older entry list because it may be stale.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_responses = filter_endpoints(
        TimingTables(spark, data_dir).feed_responses, "drivers"
    )
    missing_fields = responses.missing_fields(ROSTER_FIELDS)
    with cached(
        get_latest_usable_responses(raw_responses)
        .drop("body")
        .withColumn("missing_fields", missing_fields)
    ) as validated:
        field_checks = validated.select("response_id", "session_key", "missing_fields")
        _write_quarantine(
            field_checks.where("size(missing_fields) > 0"),
            folder,
            "rejected_entry_lists",
        )
        drivers = responses.parse_records(
            validated.where("size(missing_fields) = 0"), "drivers"
        )
        stored = replace_table(drivers, folder, "drivers")
    return stored.select(
        *RUN_KEY, "full_name", "name_acronym", "country_code", "team_name"
    )


def ingest_weather_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Write ``weather`` samples for ``years``, quarantining records without a parseable date."""
    folder = resolve_output_folder(spark, output_dir)
    raw_responses = _get_season_weather_responses(TimingTables(spark, data_dir), years)
    records = read_feed(raw_responses, "weather", keep=["response_id", "record"])
    raw_record = when(isnull("date"), col("record"))
    with cached(records.withColumn("raw", raw_record).drop("record")) as samples:
        invalid_samples = samples.where("date IS NULL").select(
            "response_id", "session_key", "raw"
        )
        _write_quarantine(invalid_samples, folder, "undated_samples")
        valid_samples = samples.where("date IS NOT NULL").drop("response_id", "raw")
        stored = replace_table(valid_samples, folder, "weather")
    return stored.select("session_key", "date", *WEATHER_MEASURES)


def ingest_rescued_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write values with an undeclared field or a mismatched type to ``rescued_fields``."""
    raw_responses = filter_endpoints(
        TimingTables(spark, data_dir).feed_responses, *ENDPOINT_TABLES
    )
    with scratch_tables(spark) as materialize:
        rescued = rescued_fields(
            get_latest_usable_responses(raw_responses), materialize
        )
        return replace_table(
            rescued, resolve_output_folder(spark, output_dir), "rescued_fields"
        )


def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every saved response and quarantine those that are not ``ok``, with their bodies."""
    folder = resolve_output_folder(spark, output_dir)
    validated = responses.judge_responses(TimingTables(spark, data_dir).feed_responses)
    is_invalid = col("verdict") != "ok"
    pruned = validated.drop("records").withColumn("body", when(is_invalid, col("body")))
    with cached(pruned) as validation_results:
        _write_quarantine(
            validation_results.where(is_invalid).drop("n_records"),
            folder,
            "unusable_responses",
        )
        report = validation_results.select(
            "response_id", *REQUEST, "verdict", "n_records"
        )
        return replace_table(report, folder, "response_verdicts")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in each feed, distinguishing absent fields from null values."""
    return responses.detect_schema_drift(TimingTables(spark, data_dir).feed_responses)


def pending_requests(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """List requests with no usable response yet, so an interrupted download can resume."""
    tables = TimingTables(spark, data_dir)
    return responses.find_pending_requests(
        tables.feed_responses, filter_years(tables.sessions, years)
    )


def lap_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-fetched laps into ``lap_times``, updating revised laps and inserting new ones.

    The initial load stores the lap feed deduplicated by key. Later runs parse only new responses,
    read only the affected sessions from the table, and write only changed laps. The lap feed is
    reconciled with the table again when its files change. Records without a driver or lap number
    are upserted into the keyed table ``quarantine/keyless_laps``.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = TimingTables(spark, data_dir)
    root = SharedPath(spark, folder)
    input_versions = {"laps": get_table_version(spark, data_dir, "laps")}
    initial_laps = corrections.build_initial_lap_times(tables.laps)
    target = KeyedTable(root / "lap_times", initial_laps.schema, LAP_KEY)

    def sync_lap_feed() -> None:
        with changed_inputs(spark, folder, "lap_times", input_versions) as changed:
            if not target.create(initial_laps) and changed:
                target.upsert(
                    corrections.get_lap_feed_upserts(initial_laps, target.read())
                )

    def quarantine_keyless_laps() -> None:
        keyless_laps = refetched.where("raw IS NOT NULL").select(
            "response_id", "session_key", "raw"
        )
        quarantine_table = KeyedTable(
            root / "quarantine/keyless_laps", keyless_laps.schema, ["response_id"]
        )
        quarantine_table.upsert(keyless_laps)

    with (
        new_responses(
            filter_endpoints(tables.feed_responses, "laps"), folder, "lap_times"
        ) as raw_responses,
        cached(corrections.parse_refetched_laps(raw_responses)) as refetched,
    ):
        _, session_filter = run_concurrently(
            spark,
            sync_lap_feed,
            lambda: build_key_range_filter(refetched, "session_key"),
        )
        changes = corrections.get_lap_upserts(refetched, target.read(session_filter))
        run_concurrently(spark, lambda: target.upsert(changes), quarantine_keyless_laps)
    return target.read().drop("fetched_at")


def weather_store_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Incrementally refresh ``weather_buckets`` for re-fetched sessions.

    The initial load builds the table from the weather feed. After that, a session's latest usable
    response replaces all of its buckets without rewriting other sessions' files. Each response is
    parsed by only one run. If the feed or the selected seasons change, sessions that have not been
    overwritten by a response are resynced from the feed.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = TimingTables(spark, data_dir)
    table_name = "weather_buckets"
    input_versions = {
        feed: get_table_version(spark, data_dir, feed)
        for feed in ("weather", "sessions")
    }
    buckets = build_weather_store(tables.weather, filter_years(tables.sessions, years))
    initial_buckets = corrections.mark_as_initial_load(buckets)
    target = KeyedTable(
        SharedPath(spark, folder) / table_name, initial_buckets.schema, ["session_key"]
    )
    with changed_inputs(
        spark, folder, table_name, {**input_versions, "years": [*years]}
    ) as changed:
        if not target.create(initial_buckets) and changed:
            changes = corrections.get_weather_feed_changes(
                initial_buckets, target.read(with_deleted=True)
            )
            target.upsert(changes, delete_where=~is_complete_bucket())
    with new_responses(
        _get_season_weather_responses(tables, years), folder, table_name
    ) as raw_responses:
        existing_buckets = target.read(
            build_key_range_filter(raw_responses, "session_key"), with_deleted=True
        )
        target.upsert(
            corrections.get_weather_changes(raw_responses, existing_buckets),
            delete_where=~is_complete_bucket(),
        )
    return target.read().drop("fetched_at")


def _get_season_weather_responses(
    tables: TimingTables, years: Sequence[int]
) -> DataFrame:
    raw_responses = filter_endpoints(tables.feed_responses, "weather")
    return filter_by_sessions(raw_responses, filter_years(tables.sessions, years))


def _write_quarantine(rows: DataFrame, folder: str, name: str) -> None:
    replace_table(rows, f"{folder}/quarantine", name)
