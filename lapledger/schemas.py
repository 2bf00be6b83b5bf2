"""Schema definitions for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lapledger.domain import LAP_KEY, RUN_KEY, SECTOR_COLUMNS, WEATHER_MEASURES

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "sessions": build_schema(
        session_key=BIGINT,
        meeting_key=BIGINT,
        year=INT,
        session_name=STRING,
        session_type=STRING,
        location=STRING,
        circuit_short_name=STRING,
        date_start=TIMESTAMP,
    ),
    "meetings": build_schema(
        meeting_key=BIGINT, year=INT, meeting_name=STRING, meeting_official_name=STRING
    ),
    "drivers": build_schema(
        session_key=BIGINT,
        meeting_key=BIGINT,
        driver_number=BIGINT,
        full_name=STRING,
        name_acronym=STRING,
        team_name=STRING,
        country_code=STRING,
    ),
    "laps": build_schema(
        session_key=BIGINT,
        meeting_key=BIGINT,
        driver_number=BIGINT,
        lap_number=INT,
        date_start=TIMESTAMP,
        **dict.fromkeys(SECTOR_COLUMNS, DOUBLE),
        i1_speed=DOUBLE,
        i2_speed=DOUBLE,
        is_pit_out_lap=BOOLEAN,
        lap_duration=DOUBLE,
        segments_sector_1=ArrayType(INT),
        segments_sector_2=ArrayType(INT),
        segments_sector_3=ArrayType(INT),
        st_speed=DOUBLE,
    ),
    "positions": build_schema(
        session_key=BIGINT, driver_number=BIGINT, date=TIMESTAMP, position=INT
    ),
    "stints": build_schema(
        session_key=BIGINT,
        driver_number=BIGINT,
        stint_number=INT,
        lap_start=INT,
        lap_end=INT,
        compound=STRING,
    ),
    "pit_stops": build_schema(
        session_key=BIGINT,
        driver_number=BIGINT,
        lap_number=INT,
        pit_duration=DOUBLE,
        lane_duration=DOUBLE,
    ),
    "weather": build_schema(
        session_key=BIGINT,
        meeting_key=BIGINT,
        date=TIMESTAMP,
        **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
    ),
    "session_results": build_schema(
        session_key=BIGINT, driver_number=BIGINT, position=INT
    ),
    "championship_drivers": build_schema(
        session_key=BIGINT,
        driver_number=BIGINT,
        points_current=DOUBLE,
        position_current=INT,
    ),
    "standings_files": build_schema(file_id=BIGINT, kind=STRING, content=STRING),
    "feed_responses": build_schema(
        response_id=BIGINT,
        endpoint=STRING,
        session_key=BIGINT,
        fetched_at=TIMESTAMP,
        status=INT,
        body=STRING,
    ),
}

# Expected primary key of each feed. The feeds violate these keys, so no code assumes they hold.
FEED_KEYS = {
    "drivers": RUN_KEY,
    "laps": LAP_KEY,
    "positions": (*RUN_KEY, "date"),
    "stints": (*RUN_KEY, "stint_number"),
    "pit_stops": LAP_KEY,
    "weather": ("session_key", "date"),
    "session_results": RUN_KEY,
    "championship_drivers": RUN_KEY,
}

# Maps each timing API endpoint to its target table.
ENDPOINT_TABLES = {
    "sessions": "sessions",
    "drivers": "drivers",
    "laps": "laps",
    "position": "positions",
    "stints": "stints",
    "pit": "pit_stops",
    "weather": "weather",
    "session_result": "session_results",
    "championship_drivers": "championship_drivers",
}


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing all columns missing from ``source_name``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")
    return df
