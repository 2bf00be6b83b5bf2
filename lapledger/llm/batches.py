"""Helpers for running vectorized code in Spark tasks on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from lapledger.llm.arrays import flatten_lists, row_sums, slices_by_weight

# Vectorized code uses tens of bytes per byte of text and is fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD = 64


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    """Estimate the memory usage of each row in bytes."""
    data_type = column.type
    if pa.types.is_struct(data_type):
        return sum(map(_estimate_row_bytes, column.flatten()))
    if pa.types.is_list(data_type):
        elements, offsets = flatten_lists(column)
        if pa.types.is_primitive(elements.type):
            return np.diff(offsets) * elements.type.bit_width // 8
        return row_sums(_estimate_row_bytes(elements), offsets)
    if data_type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def iter_slices(batch: pa.StructArray, slice_bytes: int) -> Iterator[list[pa.Array]]:
    """Yield the columns of consecutive slices of about ``slice_bytes``, never splitting a row."""
    for row_slice in slices_by_weight(
        _estimate_row_bytes(batch) + _ROW_OVERHEAD, slice_bytes
    ):
        yield batch[row_slice].flatten()


def _release_memory() -> None:
    """Release unused Arrow memory, as reused Python workers otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()


def make_arrow_udf(
    setup: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function that takes Arrow arrays and returns one result per row as a Spark UDF.

    Each task calls ``setup`` once to create the function, so it can hold a model or a cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or setup()
            for columns in iter_slices(batch, slice_bytes):
                yield func(*columns)
        del func
        _release_memory()

    def call_udf(*columns: Column | str) -> Column:
        inputs = (
            col(column) if isinstance(column, str) else column for column in columns
        )
        input_struct = struct(
            *(column.alias(f"_{i}") for i, column in enumerate(inputs))
        )
        return arrow_udf(apply, return_type)(input_struct)

    return call_udf


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[pa.StructArray]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``df`` and return all the rows it yields."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.to_struct_array(), slice_bytes):
                yield from map(pa.RecordBatch.from_struct_array, func(*columns))
        _release_memory()

    return df.mapInArrow(apply, schema)
