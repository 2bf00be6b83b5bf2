"""Prefix partitioning and per-task subtree construction for a word-level suffix tree.

The tree is truncated at the minimum repeat length and branches only at a few depths, such as 1, 4,
16 and 35 words. Each edge is labelled with a 64-bit hash of its words. A suffix is therefore a
short path of labels, and subtrees can be built without access to the original text.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from lapledger.llm.arrays import (
    isin_sorted,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from lapledger.llm.hashing import combine_hashes, hash_ngrams
from lapledger.llm.words import Words


def branching_depths(max_depth: int) -> list[int]:
    """Return the depths, in words, at which the tree can have non-root nodes."""
    return [
        *(4**n for n in range(max_depth.bit_length()) if 4**n < max_depth),
        max_depth,
    ]


def count_suffixes(words: Words, max_depth: int) -> np.ndarray:
    """Count the suffixes of at least ``max_depth`` words in each text."""
    return np.maximum(np.diff(words.bounds) - max_depth + 1, 0)


def build_suffix_paths(words: Words, max_depth: int) -> np.ndarray:
    """Return one row of edge labels per suffix of at least ``max_depth`` words, in text order."""
    hashes = words.hashes()
    starts = concat_ranges(words.bounds[:-1], count_suffixes(words, max_depth))
    edges = pairwise([0, *branching_depths(max_depth)])
    return np.column_stack(
        [hash_ngrams(hashes, end - begin)[starts + begin] for begin, end in edges]
    )


def split_prefixes(
    paths: np.ndarray, skewed_prefixes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's shortest non-skewed prefix hash and its number of skewed prefixes.

    ``skewed_prefixes[n]`` holds the hashes, in ascending order, of the prefixes of ``n + 1`` edges
    that have too many suffixes for one group.
    """
    prefixes = paths[:, 0].copy()
    n_skewed = np.zeros(len(paths), np.int64)
    active_rows = np.arange(len(paths))
    for level, skewed_hashes in enumerate(skewed_prefixes, 1):
        active_rows = active_rows[isin_sorted(prefixes[active_rows], skewed_hashes)]
        n_skewed[active_rows] = level
        if level < paths.shape[1]:
            prefixes[active_rows] = combine_hashes(
                prefixes[active_rows], paths[active_rows, level]
            )
    return prefixes, n_skewed


def find_full_depth_nodes(paths: np.ndarray) -> np.ndarray:
    """Build the tree top-down and return each path's full-depth internal node id, or -1 if none.

    At each level, a node's suffixes are grouped into children by their next edge label. A child
    with a single suffix is a leaf and is not expanded further.
    """
    suffixes = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for labels in paths.T:
        order = np.lexsort((labels[suffixes], nodes))
        suffixes = suffixes[order]
        child_offsets = find_run_offsets(nodes[order], labels[suffixes])
        nodes = offsets_to_row_indices(child_offsets)
        is_internal = (np.diff(child_offsets) > 1)[nodes]
        suffixes = suffixes[is_internal]
        nodes = nodes[is_internal]
    node_by_path = np.full(len(paths), -1)
    node_by_path[suffixes] = nodes
    return node_by_path
