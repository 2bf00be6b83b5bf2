"""Parquet tables: a table called ``laps`` is the file or folder ``<folder>/laps.parquet``."""

from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64
from pyspark.sql.types import DoubleType, StructType

from lapledger.operators.joins import broadcast_if_small
from lapledger.operators.sessions import filter_by_sessions
from lapledger.schemas import SCHEMAS, SchemaError, require_columns
from lapledger.sources.files import DataFile, SharedPath
from lapledger.sources.publish import publish

# Stored types that convert losslessly to each declared type. Timestamps without a zone are UTC.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"int", "smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
}


def get_table_path(spark: SparkSession, folder: str, name: str) -> SharedPath:
    """Return the path of the named table."""
    return SharedPath(spark, f"{str(folder).rstrip('/')}/{name}.parquet")


def _require_table_path(spark: SparkSession, folder: str, name: str) -> SharedPath:
    path = get_table_path(spark, folder, name)
    if not path.exists():
        raise FileNotFoundError(f"there is no table {name} at {path}")
    return path


def get_table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Hash the path, size and modification time of a table's files without opening them."""
    path = str(_require_table_path(spark, folder, name))
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest)).first()[0] or "0"


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, file: DataFile, table: str | None
) -> StructType:
    """Return a file's schema, including its table's partition columns.

    Cached because reading a footer triggers a Spark job. The cache key uses the file's own path,
    size and modification time, so changes to other files cannot make the entry stale.
    """
    return spark.read.load(
        file.path, "parquet", **({"basePath": table} if table else {})
    ).schema


def resolve_read_schema(
    path: SharedPath, name: str, undeclared: bool = False
) -> StructType:
    """Return the declared columns found in any file, followed by ``undeclared`` ones if requested.

    A single file's schema is used only if it has every requested column. Otherwise the schemas of
    all files are merged.
    """
    declared = SCHEMAS.get(name, StructType())
    undeclared = undeclared or name not in SCHEMAS
    stored = None
    if not undeclared and (file := path.first_file()):
        stored = _read_file_schema(
            path.spark, file, str(path) if path.is_folder() else None
        )
    if stored is None or not set(declared.names) <= set(stored.names):
        stored = path.spark.read.parquet(str(path), mergeSchema=True).schema
    present_fields = [field for field in declared if field.name in stored.names]
    for field in present_fields:
        expected = field.dataType.simpleString()
        actual = stored[field.name].dataType.simpleString()
        if actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            raise SchemaError(
                f"{name}.{field.name} is stored as {actual}, not as {expected}"
            )
    extra_fields = [
        field for field in stored if undeclared and field.name not in declared.names
    ]
    return StructType([*present_fields, *extra_fields])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have one representation."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if isinstance(field.dataType, DoubleType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def read_table(
    spark: SparkSession, folder: str, name: str, /, **filters: object
) -> DataFrame:
    """Read a table with its declared schema, applying optional equality filters on any column.

    Missing declared columns are omitted rather than filled with nulls, so queries that need them
    fail at analysis time. ``read_table(spark, folder, "laps", session_key=7)`` pushes the predicate
    down to the scan.
    """
    df = _read_parquet(_require_table_path(spark, folder, name), name, undeclared=False)
    for column, value in filters.items():
        df = df.where(df[column].eqNullSafe(value))
    return replace_nan_with_null(df)


def read_whole_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, with undeclared columns after the declared ones."""
    return replace_nan_with_null(
        _read_parquet(_require_table_path(spark, folder, name), name, undeclared=True)
    )


def _read_parquet(path: SharedPath, name: str, undeclared: bool) -> DataFrame:
    schema = resolve_read_schema(path, name, undeclared)
    df = path.spark.read.schema(schema).parquet(str(path))
    # Spark moves partition columns to the end, so restore the schema order.
    return df if df.columns == schema.names else df.select(*schema.names)


def publish_parquet(df: DataFrame, path: SharedPath, skip_empty: bool = False) -> bool:
    """Overwrite a Parquet folder, unless ``skip_empty`` is set and ``df`` is empty."""
    if not skip_empty:
        return publish(path, df.write.parquet)
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"))
    return publish(
        path, observed_df.write.parquet, lambda _: bool(observation.get.get("n_rows"))
    )


def replace_table(
    df: DataFrame, folder: str, name: str, skip_empty: bool = False
) -> DataFrame:
    """Create or overwrite a table, and return the written rows read back from storage.

    With ``skip_empty``, an empty result leaves the existing table unchanged.
    """
    path = get_table_path(df.sparkSession, folder, name)
    if not publish_parquet(df, path, skip_empty):
        return df.limit(0)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


class TimingTables:
    """Attribute access to a data folder's input tables: ``TimingTables(spark, folder).laps``.

    If ``location`` is set, ``sessions`` and every feed are filtered to that circuit on read, so
    downstream queries never shuffle rows from other circuits.
    """

    def __init__(self, spark: SparkSession, folder: str, location: str | None = None):
        self._spark = spark
        self._folder = folder
        self._location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"{name} is not an input table")
        df = read_table(self._spark, self._folder, name)
        if self._location is not None and name == "sessions":
            df = broadcast_if_small(df.where(col("location") == self._location))
        elif self._location is not None and "session_key" in df.columns:
            df = filter_by_sessions(df, self.sessions)
        setattr(self, name, df)
        return df

    def complete(self, name: str) -> DataFrame:
        """Return the named table, validating that it has all of its declared columns."""
        return require_columns(getattr(self, name), SCHEMAS[name].names, name)
