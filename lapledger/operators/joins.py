"""Skew-tolerant joins for data where one session, car or circuit has a large share of the rows.

No table has a bounded size, including ``sessions``, so nothing is broadcast without a size check.
Spark broadcasts a side that it measures to be small, and otherwise splits hot keys across tasks.
"""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, sequence

MAX_BROADCAST_ROWS = 500_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` that lets Spark split skewed keys.

    Adaptive query execution only splits a skewed join partition if both inputs are fresh shuffles
    and no downstream operator relies on their partitioning. An adjacent aggregation or join on the
    same keys would share that partitioning and force a hot key into one task. Also joining on a
    salted hash of the first key matches the same rows but gives the join its own partitioning.

    ``where`` is an additional SQL join condition. The result has the columns of ``left`` followed
    by the non-key columns of ``right``.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    first_key = keys[0]
    key_type = left.schema[keys[0]].dataType.simpleString()
    # Derive the salt from the left side so that joining a table twice can still reuse its shuffle.
    salt = crc32(f"{how} {left.columns}".encode())
    conditions = [
        *(f"`{key}` = `{right_aliases[key]}`" for key in keys),
        f"hash(`{first_key}`, {salt}) = hash(try_cast(`{right_aliases[first_key]}` AS {key_type}), {salt})",
        f"({where})",
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows``.

    Spark's size estimate ignores filter selectivity. When joining to one circuit's sessions, it
    would shuffle the entire feed before detecting that a broadcast join was possible.
    """
    return broadcast(df) if df.count() <= max_rows else df


def build_key_range_filter(df: DataFrame, key: str, n_ranges: int = 32) -> Column:
    """Eagerly build a range predicate that matches every integer key in ``df`` and few others.

    It uses at most ``n_ranges`` ranges, regardless of the key count. Unlike a join, it is pushed
    down to the scan, which enables data skipping on tables sorted by the key.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bin_width = (max_key - min_key) // (n_ranges - 1) + 1
    bins = df.dropna(subset=[key]).groupBy(expr(f"`{key}` div {bin_width}"))
    ranges = sorted(bins.agg(F.min(key), F.max(key)).collect())
    return expr(
        " OR ".join(
            f"`{key}` >= {lower} AND `{key}` <= {upper}" for _, lower, upper in ranges
        )
    )


def lap_bin(lap_column: str) -> Column:
    """Return the range join bin for a lap number, using bins of 64 laps.

    Bins widen far beyond realistic lap numbers, so even a range with an extreme upper bound spans
    only a few thousand bins.
    """
    return expr(
        f"floor(least(greatest({lap_column}, 0) / 64, 1000 + sqrt(greatest({lap_column}, 0) / 64)))"
    )


def explode_lap_bins(ranges: DataFrame) -> DataFrame:
    """Explode each ``lap_start`` to ``lap_end`` range into a row per overlapping bin (``_block``)."""
    bins = sequence(lap_bin("lap_start"), lap_bin("lap_end"))
    return ranges.where("lap_start <= lap_end").withColumn("_block", explode(bins))


def join_lap_ranges(
    laps: DataFrame, binned_ranges: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each lap to the ranges from ``explode_lap_bins`` that contain its ``lap_number``."""
    range_condition = "lap_number BETWEEN lap_start AND lap_end"
    laps = laps.withColumn("_block", lap_bin("lap_number"))
    return join_on(
        laps, binned_ranges, [*keys, "_block"], how, where=range_condition
    ).drop("_block")
