"""Read and write folders of CSV files with headers, in a format that round-trips losslessly.

Null is an empty field and an empty string is ``""``. Quotes are escaped by doubling, whitespace is
preserved, arrays are JSON, and timestamps are ISO-8601 in UTC with microsecond precision.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collate,
    concat_ws,
    count,
    count_if,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    split_part,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lapledger.schemas import require_columns
from lapledger.sources.files import SharedPath
from lapledger.sources.publish import publish
from lapledger.sources.scratch import resolve_output_folder
from lapledger.sources.tables import replace_nan_with_null

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    # Cap the file size, since a file with multiline fields cannot be split across read tasks.
    "maxRecordsPerFile": 1_000_000,
}
_RECORD_COUNT = "_n_records"
# Characters that require multiLine mode. The line-based parser drops NUL from a final quoted field.
_UNSPLITTABLE_PATTERN = r"[\r\n\x00]"

# The reader substitutes ``nullValue`` for an unquoted empty field and then maps it to null. With
# the default value, quoted empty strings would also become null.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0null",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Overwrite a CSV folder. Sort order is preserved when part files are read in name order."""
    if order_by:
        # A low-cardinality sort key, such as year, would send all tied rows to one task. The source
        # partition ID is a tiebreaker that avoids this skew and is stable across task retries.
        df = df.orderBy(*order_by, spark_partition_id())
    json_columns = {
        f.name: to_json(f.name) for f in df.schema if isinstance(f.dataType, ArrayType)
    }

    def write(staging_path: str) -> None:
        observation = Observation()
        _observe_row_counts(df, observation).withColumns(json_columns).write.options(
            **_WRITE_OPTIONS
        ).csv(staging_path)
        folder = SharedPath(df.sparkSession, staging_path)
        counts = observation.get
        (folder / _RECORD_COUNT).write_text(str(counts.get("n", 0)))
        header = ",".join(df.columns)
        is_splittable = counts.get("n_unsplittable") == 0 and not re.search(
            _UNSPLITTABLE_PATTERN, header
        )
        # The line-based parser skips blank lines, so it would drop whitespace-only single-column rows.
        if is_splittable and len(df.columns) > 1:
            _get_splittable_marker(folder).write_text("")

    publish(SharedPath(df.sparkSession, path), write)


def _observe_row_counts(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach metrics for total rows (``n``) and rows needing multiLine mode (``n_unsplittable``)."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    string_columns = (
        f.name for f in renamed_df.schema if isinstance(f.dataType, StringType)
    )
    row_text = concat_ws("", *(collate(name, "UTF8_BINARY") for name in string_columns))
    metrics = count("*").alias("n"), count_if(
        row_text.rlike(_UNSPLITTABLE_PATTERN)
    ).alias("n_unsplittable")
    return renamed_df.observe(observation, *metrics).toDF(*df.columns)


def _get_splittable_marker(folder: SharedPath) -> SharedPath:
    """Return the path of the empty marker file indicating that a folder has no multiline records.

    The name includes the folder size, so the marker is invalidated if another tool appends records.
    """
    return folder / f"_splittable_{folder.n_bytes()}"


def _is_splittable(path: SharedPath) -> bool:
    return path.exists() and path.is_folder() and _get_splittable_marker(path).exists()


def read_record_count(folder: SharedPath) -> int | None:
    """Return the record count saved by ``write_csv``, or ``None`` if there is no count file."""
    count_file = folder / _RECORD_COUNT
    return int(count_file.read_text()) if count_file.exists() else None


def export_csv(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Overwrite the CSV folder ``name`` in a job's output folder and read it back as a DataFrame."""
    spark = df.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/{name}"
    write_csv(df, path, order_by)
    return _read_typed(spark, path, df.columns, df.schema, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header from this library or another tool, inferring the schema if omitted.

    Columns are matched by name. For compatibility with other dataframe libraries, integers may be
    formatted like ``3.0`` and arrays may contain ``None``.
    """
    if schema is None:
        options = {**_READ_OPTIONS, "nullValue": "", "inferSchema": True}
        return replace_nan_with_null(spark.read.options(**options).csv(path))
    header = require_columns(read_csv_text(spark, path), schema.names, path).columns
    return replace_nan_with_null(_read_typed(spark, path, header, schema))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, treating every column as a string."""
    return spark.read.options(**_READ_OPTIONS).csv(path)


def file_order_key() -> Column:
    """Return a sort key that restores write order when applied directly to a CSV folder scan.

    Files are sorted numerically by part number, which exceeds five digits on large exports. Each
    file is read by a single task, so row IDs increase monotonically within it.
    """
    file_name = col("_metadata.file_name")
    part_number = split_part(file_name, lit("-"), lit(2)).try_cast("long")
    return struct(
        part_number.alias("part"), file_name, monotonically_increasing_id().alias("row")
    )


def _read_typed(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read the columns in ``schema`` from files whose column order is given by ``header``.

    If the folder is marked splittable, each task reads an input split instead of a whole file.
    """
    native_fields = {
        f.name: f
        for f in schema
        if not isinstance(f.dataType, (ArrayType, IntegralType))
    }
    read_schema = StructType(
        [native_fields.get(name, StructField(name, StringType())) for name in header]
    )
    reader = spark.read.schema(read_schema).options(**_READ_OPTIONS, **options)
    raw_df = reader.csv(path, multiLine=not _is_splittable(SharedPath(spark, path)))
    return raw_df.select(
        *(
            f.name if f.name in native_fields else _parse_field(f).alias(f.name)
            for f in schema
        )
    )


def _parse_field(field: StructField) -> Column:
    """Parse a string column into the integer or array type declared by ``field``."""
    text = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        digits = when(text.endswith(".0"), substring_index(text, ".", 1)).otherwise(
            text
        )
        return digits.cast(data_type)
    if not isinstance(data_type.elementType, IntegralType):
        return from_json(text, data_type)
    # Twice as fast as parsing each value as JSON, and accepts both ``null`` and ``None`` elements.
    elements = split(btrim(text, lit("[]")), ",")
    return when(text == "[]", array()).otherwise(elements).try_cast(data_type)
