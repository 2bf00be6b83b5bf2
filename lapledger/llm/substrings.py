"""Exact substring deduplication using a prefix-partitioned, word-level suffix tree.

1. A lossless prefilter drops suffixes that cannot share ``window`` words with another suffix.
2. The remaining suffixes are counted by prefix, and skewed prefixes are extended to split them.
3. Suffixes are shuffled by those variable-length prefixes into groups that fit in memory, and each
   group builds its subtrees. An internal node at a depth of ``window`` words marks a repeat.
4. Consecutive suffixes under such nodes are merged into maximal repeats and removed from the texts.

A prefix that is still skewed at full depth is already known to be a repeat, so suffixes from
boilerplate and large duplicate clusters are never shuffled to a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lapledger.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_binary,
    to_lists,
    to_strings,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf, flat_map
from lapledger.llm.frames import (
    ROW_KEY,
    left_join_by_row_key,
    select_keyed_texts,
    get_shuffle_partitions,
    store,
    with_fields,
    save_with_total,
    working_tables,
)
from lapledger.llm.hashing import hash_ngrams
from lapledger.llm.suffix_tree import (
    branching_depths,
    count_suffixes,
    find_full_depth_nodes,
    split_prefixes,
    build_suffix_paths,
)
from lapledger.llm.words import split_words
from lapledger.operators.joins import join_on
from lapledger.sources.scratch import Materializer

# Each level has at most twice this many skewed prefixes, which caps their lookup table at 32 MB.
_MAX_GROUPS = 1 << 21


def remove_repeats(
    docs: DataFrame, window: int = 35, group_size: int = 500_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Repeats are detected on the original input, and all occurrences are removed, including those
    within a single document. The remaining ``text`` keeps its whitespace. Adds or overwrites
    ``n_words`` and ``n_removed``; all rows and other columns are preserved.

    Null texts stay null and count as zero words, and texts shorter than the window are unchanged.
    Duplicate rows count as repeats of each other; rows that only share an id, or have a null id,
    are separate documents. Long texts are never truncated. ``group_size`` is the average number of
    suffixes a task processes at once when building subtrees.
    """
    docs, spans = left_join_by_row_key(
        docs, find_repeats(docs, window, group_size), "spans"
    )
    remove_spans_udf = make_arrow_udf(
        lambda: _remove_spans, "text string, n_words long, n_removed long"
    )
    return with_fields(docs, remove_spans_udf("text", spans)).drop(spans)


def find_repeats(
    docs: DataFrame, window: int = 35, group_size: int = 500_000
) -> DataFrame:
    """Return ``doc_id, text_key, spans`` for each text with repeats (see ``remove_repeats``).

    Each span is a zero-based, half-open word range ``[start, stop)``. Spans are maximal: every
    window inside a span is repeated, while the windows one word earlier and later are not.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with working_tables(docs.sparkSession) as materialize:
        passages, n_suffixes = _find_candidate_passages(
            select_keyed_texts(docs), window, materialize
        )
        n_groups = min(
            max(4 * get_shuffle_partitions(docs), n_suffixes // group_size), _MAX_GROUPS
        )
        skewed_prefixes = _find_skewed_prefixes(
            passages, window, limit=n_suffixes // (2 * n_groups) + 1
        )
        unique_suffixes = materialize(
            _find_unique_suffixes(passages, window, skewed_prefixes, n_groups)
        )
        return store(_find_maximal_repeats(passages, unique_suffixes, window))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _build_span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1]) > 0


def _flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert row-relative spans to starts and stops in a flat array with these row ``offsets``."""
    flat_spans, span_offsets = flatten_lists(spans)
    row_starts = offsets[offsets_to_row_indices(span_offsets)]
    return (
        row_starts + flat_spans.field("start").to_numpy(),
        row_starts + flat_spans.field("stop").to_numpy(),
    )


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and stop of each run of true values, split at row boundaries."""
    rows = offsets_to_row_indices(offsets)
    run_offsets = find_run_offsets(mask, rows)
    is_true_run = mask[run_offsets[:-1]]
    return (
        rows[run_offsets[:-1][is_true_run]],
        run_offsets[:-1][is_true_run],
        run_offsets[1:][is_true_run],
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return the passages that may contain repeats, along with their total suffix count.

    A window's seed is its minimizer: the n-gram with the lowest hash, where n is about a third of
    the window. Identical windows have the same seed at different positions, so a window whose seed
    occurs nowhere else is unique. Adjacent windows with the same seed are shuffled as one span.
    """
    ngram_size = window // 3 + 1
    position_mask = np.uint64(0xFFFFFFFF)

    def extract_seeds(
        doc_ids: pa.Array, text_keys: pa.Array, texts: pa.Array
    ) -> Iterator[pa.StructArray]:
        words = split_words(texts)
        ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
        indexed_hashes = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        counts = count_suffixes(words, window)
        starts = concat_ranges(words.bounds[:-1], counts)
        rows = offsets_to_row_indices(lengths_to_offsets(counts))
        positions = (
            _sliding_min(indexed_hashes, window - ngram_size + 1)[starts]
            & position_mask
        )
        seeds = ngram_hashes[positions.view(np.int64)].view(np.int64)
        run_offsets = find_run_offsets(seeds, rows)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        rows = rows[run_offsets[:-1]]
        yield to_struct(
            seed=seeds[first],
            recurs=positions[first] != positions[last],
            doc_id=doc_ids.take(rows),
            text_key=text_keys.take(rows),
            start=starts[first] - words.bounds[rows],
            stop=starts[last] - words.bounds[rows] + 1,
        )

    def extract_passages(
        doc_ids: pa.Array, text_keys: pa.Array, texts: pa.Array, spans: pa.Array
    ) -> Iterator[pa.StructArray]:
        words = split_words(texts)
        is_candidate = _build_span_mask(
            len(words.starts), *_flatten_spans(spans, words.bounds)
        )
        rows, starts, stops = _find_true_runs(is_candidate, words.bounds)
        byte_starts = words.starts[starts]
        n_bytes = words.stops[stops + window - 2] - byte_starts
        yield to_struct(
            doc_id=doc_ids.take(rows),
            text_key=text_keys.take(rows),
            start=starts - words.bounds[rows],
            n_suffixes=stops - starts,
            text=to_strings(
                words.data[concat_ranges(byte_starts, n_bytes)],
                lengths_to_offsets(n_bytes),
            ),
        )

    key_schema = "doc_id long, text_key long"
    with working_tables(texts.sparkSession) as materialize_temp:
        schema = f"seed long, recurs boolean, {key_schema}, start long, stop long"
        seeds = materialize_temp(flat_map(texts, extract_seeds, schema))
        is_shared = expr("count(*) > 1 OR bool_or(recurs)").alias("is_shared")
        shared_seeds = seeds.groupBy("seed").agg(is_shared).where("is_shared")
        candidates = join_on(seeds, shared_seeds, ["seed"], "semi").groupBy(*ROW_KEY)
        candidates = materialize_temp(
            candidates.agg(collect_set(struct("start", "stop")).alias("spans"))
        )
        schema = f"{key_schema}, start long, n_suffixes long, text string"
        passages = flat_map(
            join_on(texts, candidates, ROW_KEY), extract_passages, schema
        )
        passages = passages.withColumn("passage", monotonically_increasing_id())
        return save_with_total(materialize, passages, "n_suffixes")


def _find_skewed_prefixes(passages: DataFrame, window: int, limit: int) -> Broadcast:
    """Find and broadcast the prefixes shared by more than ``limit`` suffixes at each tree level."""
    sc = passages.sparkSession.sparkContext

    def find_next_level(previous_levels: Broadcast) -> np.ndarray:
        def count_prefixes(texts: pa.Array) -> Iterator[pa.StructArray]:
            paths = build_suffix_paths(split_words(texts), window)
            prefixes, n_skewed = split_prefixes(paths, previous_levels.value)
            distinct_prefixes, n = np.unique(
                prefixes[n_skewed == len(previous_levels.value)], return_counts=True
            )
            yield to_struct(prefix=distinct_prefixes.view(np.int64), n=n)

        counts = flat_map(
            passages.select("text"), count_prefixes, "prefix long, n long"
        )
        totals = (
            counts.groupBy("prefix").agg(F.sum("n").alias("n")).where(col("n") > limit)
        )
        return np.sort(totals.toArrow()["prefix"].to_numpy().view(np.uint64))

    skewed_prefixes: list[np.ndarray] = []
    for _ in branching_depths(window):
        skewed_prefixes = [
            *skewed_prefixes,
            find_next_level(sc.broadcast(skewed_prefixes)),
        ]
        if not len(skewed_prefixes[-1]):
            break
    return sc.broadcast(skewed_prefixes)


def _find_unique_suffixes(
    passages: DataFrame, window: int, skewed_prefixes: Broadcast, n_groups: int
) -> DataFrame:
    """Build the subtrees and return ``passage, offset`` of suffixes whose first window is unique.

    Few unique suffixes survive the prefilter, so they are returned instead of the repeated ones.
    """
    n_levels = len(branching_depths(window))
    suffix_dtype = np.dtype(
        [("path", "<u8", (n_levels,)), ("passage", "<i8"), ("offset", "<i4")]
    )

    def partition_suffixes(
        passage_ids: pa.Array, texts: pa.Array
    ) -> Iterator[pa.StructArray]:
        words = split_words(texts)
        counts = count_suffixes(words, window)
        suffixes = np.empty(counts.sum(), suffix_dtype)
        suffixes["path"] = build_suffix_paths(words, window)
        suffixes["passage"] = np.repeat(passage_ids.to_numpy(), counts)
        suffixes["offset"] = concat_ranges(0, counts)
        prefixes, n_skewed = split_prefixes(suffixes["path"], skewed_prefixes.value)
        order = np.flatnonzero(n_skewed < n_levels)
        order = order[np.argsort(prefixes[order])]
        group_ids = (prefixes[order] >> 32) * n_groups >> 32
        group_offsets = find_run_offsets(group_ids)
        packed = to_binary(suffixes.take(order), group_offsets)
        yield to_struct(
            group=group_ids[group_offsets[:-1]].astype(np.int32), suffixes=packed
        )

    def find_leaves(group: pa.Table) -> pa.Table:
        suffixes = flatten_bytes(group["suffixes"].combine_chunks())[0].view(
            suffix_dtype
        )
        leaves = suffixes[find_full_depth_nodes(suffixes["path"]) < 0]
        return pa.table({name: leaves[name].copy() for name in ("passage", "offset")})

    suffix_groups = flat_map(
        passages.select("passage", "text"),
        partition_suffixes,
        "group int, suffixes binary",
    )
    return suffix_groups.groupBy("group").applyInArrow(
        find_leaves, "passage long, offset int"
    )


def _find_maximal_repeats(
    passages: DataFrame, unique_suffixes: DataFrame, window: int
) -> DataFrame:
    def merge_windows(
        starts: pa.Array, n_suffixes: pa.Array, unique_positions: pa.Array
    ) -> pa.Array:
        offsets = lengths_to_offsets(n_suffixes.to_numpy())
        positions, position_offsets = flatten_lists(unique_positions)
        is_repeated = np.ones(offsets[-1], bool)
        is_repeated[
            offsets[offsets_to_row_indices(position_offsets)] + positions.to_numpy()
        ] = False
        rows, run_starts, run_stops = _find_true_runs(is_repeated, offsets)
        shift = (starts.to_numpy() - offsets[:-1])[rows]
        spans = to_struct(start=run_starts + shift, stop=run_stops + shift + window - 1)
        return to_lists(spans, np.searchsorted(rows, np.arange(len(offsets))))

    merge_windows_udf = make_arrow_udf(
        lambda: merge_windows, "array<struct<start: long, stop: long>>", 1 << 16
    )
    unique_by_passage = unique_suffixes.groupBy("passage").agg(
        collect_list("offset").alias("unique")
    )
    return (
        passages.join(unique_by_passage, "passage", "left")
        .select(
            *ROW_KEY, merge_windows_udf("start", "n_suffixes", "unique").alias("spans")
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(flatten(collect_list("spans"))).alias("spans"))
        .where("size(spans) > 0")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    words = split_words(texts)
    byte_offsets = flatten_bytes(texts)[1]
    is_removed = _build_span_mask(
        len(words.starts), *_flatten_spans(spans, words.bounds)
    )
    rows, starts, stops = _find_true_runs(is_removed, words.bounds)
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    n_bytes = np.minimum(next_word_starts, byte_offsets[rows + 1]) - byte_starts
    run_offsets = np.searchsorted(rows, np.arange(len(byte_offsets)))
    deduped_texts = to_strings(
        np.delete(words.data, concat_ranges(byte_starts, n_bytes)),
        byte_offsets - lengths_to_offsets(n_bytes)[run_offsets],
    )
    return to_struct(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=np.diff(words.bounds),
        n_removed=row_sums(stops - starts, run_offsets),
    )
