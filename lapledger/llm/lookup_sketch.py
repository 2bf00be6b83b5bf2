"""Vectorized invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011).

A sketch inserts each 64-bit key into one cell in each of three subtables. A cell stores a key
count, a key sum and a checksum sum. Subtracting two sketches cancels their common keys. The
symmetric difference can then be decoded by peeling, starting from pure (single-key) cells, as long
as there are somewhat more cells than differing keys.
"""

from typing import NamedTuple

import numpy as np

from lapledger.llm.arrays import find_run_offsets
from lapledger.llm.hashing import combine_hashes

N_SUBTABLES = 3
CELL = np.dtype([("count", "<i4"), ("check", "<u4"), ("key", "<u8")])


class SketchDifference(NamedTuple):
    """Decoded keys with their sketch row and sign: +1 for left-only, -1 for right-only."""

    rows: np.ndarray
    keys: np.ndarray
    signs: np.ndarray


def _checksums(keys: np.ndarray) -> np.ndarray:
    return combine_hashes(keys, N_SUBTABLES).astype(np.uint32)


def _columns(keys: np.ndarray, subtables: np.ndarray | int, n_cells: int) -> np.ndarray:
    """Hash keys to cells in a subtable, salting with the size so resizing can resolve collisions."""
    width = n_cells // N_SUBTABLES
    return subtables * width + (
        combine_hashes(keys, n_cells << 8 | subtables) % width
    ).astype(np.int64)


def _update_cells(
    sketches: np.ndarray, rows: np.ndarray, keys: np.ndarray, signs: np.ndarray
) -> None:
    n_cells = sketches.shape[1]
    deltas = {
        "count": np.ones(len(keys), np.int32),
        "check": _checksums(keys),
        "key": keys,
    }
    deltas = {
        field: delta * signs.astype(delta.dtype) for field, delta in deltas.items()
    }
    for subtable in range(N_SUBTABLES):
        flat_indices = rows * n_cells + _columns(keys, subtable, n_cells)
        for field, delta in deltas.items():
            np.add.at(sketches.reshape(-1)[field], flat_indices, delta)


def build_sketches(
    rows: np.ndarray, keys: np.ndarray, n_sketches: int, n_cells: int
) -> np.ndarray:
    """Build a ``CELL`` matrix with one sketch per row. Keys must be unique within a row."""
    sketches = np.zeros((n_sketches, n_cells), CELL)
    _update_cells(sketches, rows, keys, np.ones(len(keys), np.int32))
    return sketches


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = np.empty_like(left)
    for field in CELL.names:
        difference[field] = left[field] - right[field]
    return difference


def peel(sketches: np.ndarray) -> tuple[SketchDifference, np.ndarray]:
    """Decode subtracted sketches in place.

    Returns the keys of the fully decoded sketches and a mask marking those sketches.
    """
    n_cells = sketches.shape[1]
    peeled = []
    while not peeled or len(peeled[-1].keys):
        rows, columns = np.nonzero(np.abs(sketches["count"]) == 1)
        cells = sketches[rows, columns]
        signs = cells["count"]
        keys = cells["key"] * signs.astype(np.uint64)
        is_pure = cells["check"] * signs.astype(np.uint32) == _checksums(keys)
        is_pure &= columns == _columns(keys, columns * N_SUBTABLES // n_cells, n_cells)
        pure_idx = np.flatnonzero(is_pure)
        pure_idx = pure_idx[np.lexsort((keys[pure_idx], rows[pure_idx]))]
        pure_idx = pure_idx[find_run_offsets(rows[pure_idx], keys[pure_idx])[:-1]]
        peeled.append(SketchDifference(rows[pure_idx], keys[pure_idx], signs[pure_idx]))
        _update_cells(sketches, rows[pure_idx], keys[pure_idx], -signs[pure_idx])
    is_decoded = ~sketches.view(np.uint64).any(axis=1)
    diff = SketchDifference(*map(np.concatenate, zip(*peeled)))
    return (
        SketchDifference(*(column[is_decoded[diff.rows]] for column in diff)),
        is_decoded,
    )
