"""Near-duplicate document detection using b-bit MinHash LSH with exact Jaccard verification.

Documents are first deduplicated by shingle set, then assigned to one LSH bucket per band. Packed
signatures filter out most candidate pairs without reading the text.

The full set of pairs is never materialized. The first pass compares each document with the most
promising heads of its buckets, which connects almost every group at linear cost. To find the
remaining edges, the second pass splits buckets that still contain several groups into tiles of
bounded size and checks the cross-group pairs in each tile.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from lapledger.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    isin_sorted,
    lists_to_matrix,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    slices_by_weight,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf, flat_map
from lapledger.llm.components import connected_components, union_sets, with_component_id
from lapledger.llm.frames import ROW_KEY, store, make_unique_column_name, working_tables
from lapledger.llm.signatures import SKETCH_SCHEMA, MinHash
from lapledger.operators.joins import join_on

_TILE = ("bucket", "low_block", "high_block")
_SMALL_SET = 1000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row, comparing its full ``text``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words match nothing. Rows with a null id also match nothing and
    are kept with a null component. Rows that share an id are treated as one document with the
    edges of all its texts, and every row is returned. Other columns are ignored; empty input gives
    an empty result. A tile compares two blocks of about ``block_shingles`` shingles each.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), "text"
    )
    sketch_udf = make_arrow_udf(lambda: minhash.sketch, SKETCH_SCHEMA, 1 << 19)
    with working_tables(docs.sparkSession) as save:
        sketches = texts.select(*ROW_KEY, sketch_udf("text").alias("sketch"))
        sketches = save(sketches.select(*ROW_KEY, "sketch.*"))
        valid = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        first = F.min(struct(*ROW_KEY, "n_shingles", "bands", "signature")).alias(
            "first"
        )
        deduped = save(valid.groupBy("set_key").agg(first).select("set_key", "first.*"))
        copies = join_on(
            valid, deduped.selectExpr("set_key", "doc_id AS other"), ["set_key"]
        )

        members = save(_get_bucket_members(deduped))
        candidates = join_on(
            deduped, members.select("doc_id").distinct(), ["doc_id"], "semi"
        )
        candidates = save(
            join_on(texts, candidates, ROW_KEY).dropDuplicates(list(ROW_KEY))
        )

        edges = copies.select("doc_id", "other").union(
            _head_links(members, candidates, minhash)
        )
        groups = save(connected_components(edges, save))
        grouped = save(with_component_id(candidates.drop("text"), "doc_id", groups))
        members = join_on(members, _compute_doc_weights(grouped), ["doc_id"])
        tiled = _tile_multi_group_buckets(members, block_shingles)
        merges = connected_components(
            _find_tile_edges(tiled, grouped, candidates, minhash), save
        )

        df = with_component_id(
            sketches.select("doc_id", "n_shingles"), "doc_id", groups
        )
        df = with_component_id(
            df.withColumnRenamed("component_id", "group"), "group", merges
        )
        return store(
            df.drop("group").withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated deterministically.
    """
    duplicates = find_near_duplicate_groups(docs, minhash).where("NOT kept")
    id_col = make_unique_column_name(docs, "_dropped")
    rn = make_unique_column_name(docs, "_nth")
    duplicates = duplicates.select(col("doc_id").alias(id_col))
    deduped = docs.join(duplicates, col("doc_id") == col(id_col), "anti")
    tiebreaker = to_json(struct(docs["*"]).dropFields("text"))
    window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(tiebreaker)
    return (
        deduped.withColumn(rn, row_number().over(window)).where(col(rn) == 1).drop(rn)
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, head`` for non-singleton buckets; ``head`` is the smallest id."""
    members = sketches.select(explode("bands").alias("bucket"), "doc_id")
    sizes = members.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), count("*").alias("n")
    )
    return join_on(members, sizes.where("n > 1").drop("n"), ["bucket"])


def _head_links(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges from each document to at most two of its bucket heads.

    Checks the head with the highest estimated similarity and the lowest-id head whose estimate
    meets the threshold.
    """

    def enrich_pairs(pairs: DataFrame, column: str) -> DataFrame:
        lookup = candidates.select("doc_id", column)
        return join_on(
            join_on(pairs, lookup, ["doc_id"]), lookup.toDF("head", "of_head"), ["head"]
        )

    def verify_pairs(
        doc_ids: pa.Array, heads: pa.Array, left: pa.Array, right: pa.Array
    ) -> Iterator[pa.StructArray]:
        shingles, offsets = minhash.shingle_sets(pa.concat_arrays([left, right]))
        sets = np.split(shingles, offsets[1:-1])
        n_shared = np.array(
            [isin_sorted(a, b).sum() for a, b in zip(sets, sets[len(left) :])]
        )
        is_similar = minhash.are_similar(
            n_shared, np.diff(offsets).reshape(2, -1).sum(axis=0)
        )
        yield to_struct(doc_id=doc_ids, other=heads).filter(is_similar)

    pairs = members.where("doc_id != head").select("doc_id", "head").distinct()
    likely = when(col("estimate") >= minhash.threshold_percent / 100, col("head"))
    best_pairs = (
        enrich_pairs(pairs, "signature")
        .withColumn("estimate", minhash.estimate_column("signature", "of_head"))
        .where(col("estimate") >= minhash.cutoff)
        .groupBy("doc_id")
        .agg(
            array(max_by("head", struct("estimate", "head")), F.min(likely)).alias(
                "heads"
            )
        )
        .select("doc_id", explode(array_distinct("heads")).alias("head"))
    )
    return flat_map(
        enrich_pairs(best_pairs, "text"), verify_pairs, "doc_id long, other long"
    )


def _compute_doc_weights(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id, weight``. A minimum weight limits the documents per block."""
    weight = F.sum(greatest("n_shingles", lit(_SMALL_SET))).alias("weight")
    return sketches.groupBy("doc_id", "component_id").agg(weight)


def _tile_multi_group_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Split multi-group buckets into tiles, returning each member's ``doc_id`` and ``block``.

    A bucket's largest group is assigned the last blocks, which are not paired with each other.
    """
    group_weights = members.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    buckets = group_weights.groupBy("bucket").agg(
        max_by("component_id", struct("weight", "component_id")).alias("largest"),
        ceil(F.max("weight") / block_weight).alias("n_last"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_first"),
    )
    block = expr(
        "if(component_id = largest,"
        " n_first + pmod(xxhash64(doc_id), n_last), pmod(xxhash64(doc_id), n_first))"
    )
    paired_blocks = expr(
        "sequence(0, if(block < n_first, n_first + n_last, n_first) - 1)"
    )
    return (
        join_on(members, buckets.where("n_first > 0"), ["bucket"])
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .select(*_TILE, "block", "doc_id")
    )


def _iter_candidate_pairs(
    rows: pa.StructArray, tile_offsets: np.ndarray, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that need exact verification.

    ``rows`` holds the tile members, sorted by block within each tile. A pair is a candidate if it
    spans two groups, its estimated similarity meets the cutoff, and this is its first shared bucket.
    """
    bucket, low, high, block, group = (
        rows.field(name).to_numpy() for name in (*_TILE, "block", "component_id")
    )
    bands, signatures = (
        lists_to_matrix(rows.field(name)) for name in ("bands", "signature")
    )
    tile = offsets_to_row_indices(tile_offsets)
    block_offsets = find_run_offsets(tile, block)
    right_starts = np.where(
        low == high,
        np.arange(len(rows)) + 1,
        block_offsets[offsets_to_row_indices(block_offsets) + 1],
    )
    pair_counts = tile_offsets[tile + 1] - right_starts
    for batch in slices_by_weight(pair_counts, 1 << 14):
        left = np.repeat(np.arange(batch.start, batch.stop), pair_counts[batch])
        right = concat_ranges(right_starts[batch], pair_counts[batch])
        is_candidate = group[left] != group[right]
        is_candidate &= (
            minhash.estimate(signatures[left], signatures[right]) >= minhash.cutoff
        )
        left = left[is_candidate]
        right = right[is_candidate]
        first_shared_band = (bands[left] == bands[right]).argmax(axis=1)
        is_candidate = bands[left, first_shared_band] == bucket[left]
        yield left[is_candidate], right[is_candidate]


def _find_tile_edges(
    tiled: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges between groups, filtering each tile by signature before joining the texts."""

    def filter_candidates(tiles: pa.Array) -> Iterator[pa.StructArray]:
        rows, offsets = flatten_lists(tiles)
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(rows, offsets, minhash):
            is_candidate[left] = is_candidate[right] = True
        yield rows.filter(is_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by("block").to_struct_array().combine_chunks()
        shingles, offsets = minhash.shingle_sets(rows.field("text"))
        unique_shingles, shingles = np.unique(shingles, return_inverse=True)
        group_ids, group = np.unique(
            rows.field("component_id").to_numpy(), return_inverse=True
        )
        sizes = np.diff(offsets)
        roots = np.arange(len(group_ids))
        last_seen_in = np.full(len(unique_shingles), -1, np.int32)
        for left, right in _iter_candidate_pairs(
            rows, np.array([0, len(rows)]), minhash
        ):
            for start, stop in pairwise(find_run_offsets(left).tolist()):
                doc, others = left[start], right[start:stop]
                others = others[roots[group[others]] != roots[group[doc]]]
                last_seen_in[shingles[offsets[doc] : offsets[doc + 1]]] = doc
                hits = (
                    last_seen_in[
                        shingles[concat_ranges(offsets[others], sizes[others])]
                    ]
                    == doc
                )
                n_shared = row_sums(
                    hits.astype(np.int64), lengths_to_offsets(sizes[others])
                )
                matches = group[
                    others[minhash.are_similar(n_shared, sizes[doc] + sizes[others])]
                ]
                roots = union_sets(roots, np.full_like(matches, group[doc]), matches)
        return pa.table({"group": group_ids, "other": group_ids[roots]})

    sketches = sketches.select(*ROW_KEY, "component_id", "bands", "signature")
    members = join_on(tiled, sketches, ["doc_id"])
    tiles = members.groupBy(*_TILE).agg(
        sort_array(collect_list(struct("*"))).alias("rows")
    )
    candidates = flat_map(
        tiles.select("rows"), filter_candidates, members.schema.simpleString()
    )
    with_texts = join_on(candidates, texts.select(*ROW_KEY, "text"), ROW_KEY)
    return with_texts.groupBy(*_TILE).applyInArrow(
        verify_tile, "group long, other long"
    )
