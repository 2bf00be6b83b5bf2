"""Document fingerprints for paragraph-level diffs between two versions.

A paragraph is a non-empty line; duplicates are counted separately. A fingerprint is a fixed-size,
base64-encoded invertible Bloom lookup table of the paragraph digests. The differing digests can be
recovered from two fingerprints regardless of document length, provided there are few of them.

These column functions operate row by row, so they need no shuffle and no special handling for other
columns, duplicate rows or empty tables. Null text is treated as empty, and paragraph order is
ignored. ``likeness`` is the Jaccard similarity of the two versions' paragraphs, defined as 1 for
two empty texts.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from lapledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_lists,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf
from lapledger.llm.lookup_sketch import (
    CELL,
    N_SUBTABLES,
    SketchDifference,
    build_sketches,
    peel,
    subtract,
)

DEFAULT_CELLS = 24

_COMPARISON_SCHEMA = (
    "likeness double, removed array<long>, added array<long>, n_cells long"
)
_CELL_GROWTH_FACTOR = 4


def paragraph_digests(text: str | None) -> list[int]:
    """Return each paragraph's signed 64-bit digest, as used in comparisons, in document order."""
    occurrences: dict[bytes, int] = {}
    digests = []
    for paragraph in filter(None, (text or "").encode().splitlines()):
        occurrences[paragraph] = occurrence = occurrences.get(paragraph, 0) + 1
        digests.append(xxhash.xxh3_64_intdigest(paragraph, occurrence) - (1 << 63))
    return digests


class _ParagraphDigests:
    """The paragraph digests of a batch of texts."""

    def __init__(self, texts: pa.Array):
        digests = pa.array(
            list(map(paragraph_digests, texts.to_pylist())), pa.list_(pa.int64())
        )
        self.counts = digests.value_lengths().to_numpy()
        self._keys = digests.flatten().to_numpy().view(np.uint64)

    def sketches(self, rows: np.ndarray, n_cells: int) -> np.ndarray:
        keys = self._keys[
            concat_ranges(lengths_to_offsets(self.counts)[rows], self.counts[rows])
        ]
        return build_sketches(
            offsets_to_row_indices(lengths_to_offsets(self.counts[rows])),
            keys,
            len(rows),
            n_cells,
        )


def _validate_cell_count(n_cells: int) -> None:
    if n_cells < N_SUBTABLES or n_cells % N_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {N_SUBTABLES}"
        )


def _encode_fingerprints(paragraphs: _ParagraphDigests, n_cells: int) -> pa.Array:
    sketches = paragraphs.sketches(np.arange(len(paragraphs.counts)), n_cells)
    return pa.array(
        [base64.b64encode(row) for row in sketches.view(np.uint8)], pa.string()
    )


def _build_comparison(
    diff: SketchDifference, n_old: np.ndarray, n_cells: np.ndarray
) -> pa.StructArray:
    order = np.lexsort((diff.keys.view(np.int64), diff.rows))
    rows = diff.rows[order]
    digests = diff.keys.view(np.int64)[order]
    signs = diff.signs[order]
    n_removed, n_added = (
        np.bincount(rows[signs == s], minlength=len(n_old)) for s in (1, -1)
    )
    n_union = n_old + n_added
    return to_struct(
        likeness=np.where(
            n_union > 0, (n_old - n_removed) / np.maximum(n_union, 1), 1.0
        ),
        removed=to_lists(digests[signs > 0], lengths_to_offsets(n_removed)),
        added=to_lists(digests[signs < 0], lengths_to_offsets(n_added)),
        n_cells=n_cells,
    )


def _reconcile(
    old: _ParagraphDigests, new: _ParagraphDigests, n_cells: int
) -> pa.StructArray:
    """Subtract and decode the sketches, retrying with more cells for rows that fail to decode."""
    pending = np.arange(len(old.counts))
    sketch_sizes = np.zeros(len(pending), np.int64)
    diffs = []
    while len(pending):
        diff, is_decoded = peel(
            subtract(*(side.sketches(pending, n_cells) for side in (old, new)))
        )
        diffs.append(diff._replace(rows=pending[diff.rows]))
        sketch_sizes[pending] = n_cells
        pending, n_cells = pending[~is_decoded], n_cells * _CELL_GROWTH_FACTOR
    return _build_comparison(
        SketchDifference(*map(np.concatenate, zip(*diffs))), old.counts, sketch_sizes
    )


def fingerprint(text: Column | str, n_cells: int = DEFAULT_CELLS) -> Column:
    """Compute a deterministic fingerprint of the full text, using 16 bytes per cell."""
    _validate_cell_count(n_cells)

    def encode(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(_ParagraphDigests(texts), n_cells)

    return make_arrow_udf(lambda: encode, "string")(text)


def compare_fingerprints(
    old: Column | str, new: Column | str, n_cells: int = DEFAULT_CELLS
) -> Column:
    """Compare two stored fingerprints of ``n_cells`` cells without the original texts.

    Returns a struct of ``likeness, removed, added, n_cells``. ``removed`` and ``added`` hold the
    digests unique to the old and new version respectively, in ascending order. The result is null
    if either fingerprint is null or the difference is too large to decode at this sketch size.
    """
    empty_fingerprint = base64.b64encode(bytes(n_cells * CELL.itemsize)).decode()

    def deserialize(fingerprints: pa.Array) -> np.ndarray:
        data = b"".join(
            map(base64.b64decode, fingerprints.fill_null(empty_fingerprint).to_pylist())
        )
        return np.frombuffer(data, CELL).reshape(len(fingerprints), n_cells)

    def compare(old: pa.Array, new: pa.Array) -> pa.Array:
        old_sketches = deserialize(old)
        diff, is_decoded = peel(subtract(old_sketches, deserialize(new)))
        n_old = old_sketches["count"].sum(axis=1) // N_SUBTABLES
        is_valid = pc.and_(pc.and_(old.is_valid(), new.is_valid()), is_decoded)
        return pc.if_else(
            is_valid, _build_comparison(diff, n_old, np.full(len(old), n_cells)), None
        )

    return make_arrow_udf(lambda: compare, _COMPARISON_SCHEMA)(old, new)


def compare_versions(
    text: Column | str, n_cells: int = DEFAULT_CELLS, **versions: Column | str
) -> Column:
    """Return the text's ``fingerprint``, plus a ``fingerprint`` and ``change`` per named version.

    ``change`` matches the output of ``compare_fingerprints`` but is never null: if decoding fails,
    both sketches are rebuilt with four times the cells. Its ``n_cells`` is the size that succeeded.
    """
    _validate_cell_count(n_cells)
    names = list(versions)

    def compare(texts: pa.Array, *version_texts: pa.Array) -> pa.Array:
        old = _ParagraphDigests(texts)
        comparisons = {
            name: to_struct(
                fingerprint=_encode_fingerprints(new, n_cells),
                change=_reconcile(old, new, n_cells),
            )
            for name, new in zip(names, map(_ParagraphDigests, version_texts))
        }
        return to_struct(fingerprint=_encode_fingerprints(old, n_cells), **comparisons)

    version_schema = f"struct<fingerprint string, change struct<{_COMPARISON_SCHEMA}>>"
    return_type = ", ".join(
        ["fingerprint string", *(f"`{name}` {version_schema}" for name in names)]
    )
    return make_arrow_udf(lambda: compare, return_type, 2 << 20)(
        text, *versions.values()
    )
