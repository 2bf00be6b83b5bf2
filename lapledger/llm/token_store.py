"""Token ids stored as ORC shards, for sequential scans in training and lookups by document.

``shards`` holds one file per ``doc_id`` range, sorted ascending within and across files. Token ids
are an integer array column, which ORC run-length encodes. Stripes are the unit of read parallelism.
Row indexes with min/max statistics and Bloom filters on ``doc_id`` let lookups skip files, stripes
and row groups. ``index`` stores the global token offset at which each shard starts.
"""

import zlib
from collections.abc import Collection, Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.llm.arrays import flatten_lists
from lapledger.llm.batches import make_arrow_udf, iter_slices
from lapledger.llm.text_encoder import TextEncoder
from lapledger.operators.joins import broadcast_if_small
from lapledger.sources.files import SharedPath
from lapledger.sources.publish import publish

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_INDEX_SCHEMA = "shard int, shard_start long"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each full ``text`` with a ``tokenizers`` file, append ``end_id`` and write the ids.

    A null or empty text produces only ``end_id``. Rows are sorted by ``doc_id``, nulls first, then
    by text, and duplicates are preserved. Empty input produces an empty store, and other columns
    are ignored. An existing store is replaced only after the new one is fully written.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    orc_options = {
        "compression": "snappy",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json.value, end_id)
        next_offset = 0
        shard_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        for batch in batches:
            for doc_ids, texts in iter_slices(batch.to_struct_array(), 3 << 20):
                ids = encoder(texts)
                offsets = flatten_lists(ids)[1] + next_offset
                next_offset = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": pa.repeat(shard_id, len(ids)),
                        "offset": offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "ids": ids,
                    }
                )

    def write_store(staging_dir: str) -> None:
        texts = docs.select(col("doc_id").cast("long"), "text")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        encoded = sorted_texts.mapInArrow(encode_shard, _SHARD_SCHEMA)
        encoded.write.options(**orc_options).orc(f"{staging_dir}/shards")
        shard_sizes = (
            _read_shards(spark, staging_dir)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
            f"{staging_dir}/index"
        )

    publish(SharedPath(spark, store_dir), write_store)


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{store_dir}/shards")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the total token count of all preceding documents. Downstream filters on ``doc_id``
    benefit from the same predicate pushdown as ``doc_ids``.
    """
    shards = _read_shards(spark, store_dir)
    if doc_ids is not None:
        shards = shards.where(col("doc_id").isin(list(doc_ids)))
    index = spark.read.schema(_INDEX_SCHEMA).orc(f"{store_dir}/index")
    joined = shards.join(broadcast_if_small(index), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of token ids packed as little-endian uint32, or 0 if there are none."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten_lists(id_lists)
        packed = flat_ids.to_numpy().astype("<u4")
        return pa.array(
            [
                zlib.crc32(packed[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return make_arrow_udf(lambda: compute_checksums, "long")(ids)
