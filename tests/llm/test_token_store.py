import random
import string
import struct
import zlib

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from lapledger.llm.queries import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from lapledger.llm.text_encoder import TextEncoder
from lapledger.llm.token_store import ids_checksum, read_token_store, write_token_store
from lapledger.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows, sort_rows

pytestmark = pytest.mark.usefixtures("vocabularies")


def get_expected_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizers_library(name, by_word):
    rng = random.Random(1)
    fragments = [*" \n\t\u00a0\x1c'.,sTÉàßÿµªİ\u0301\u00ad1日😀", " ", "LL", "the"]
    fragments += [*string.punctuation, *map(chr, range(0xC0, 0x100)), "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(5000)),
    ]
    encoder = TextEncoder(
        resolve_tokenizer_path(name).read_text(encoding="utf-8"), end_id=2
    )
    assert encoder.works_by_word == by_word
    for batch in (texts, texts[::-1], [None], []):
        assert encoder(
            pa.array(batch, pa.string())
        ).to_pylist() == get_expected_token_ids(name, batch)


def test_round_trip_returns_all_rows_in_id_order(spark, out):
    rng = random.Random(2)
    rows = [
        (rng.randrange(-99, 999), generate_text(rng, rng.randrange(40)))
        for _ in range(400)
    ]
    rows += [(doc_id, text) for doc_id in (None, 5, 5) for text in EDGE_CASE_TEXTS]
    rows.append((7, generate_text(rng, 100_000)))
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            docs, out, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2
        )

    doc_ids, texts = zip(*sort_rows(rows))
    expected, offset = [], 0
    for doc_id, token_ids in zip(
        doc_ids, get_expected_token_ids(WORD_TOKENIZER_FILE, texts)
    ):
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((offset, doc_id, len(token_ids), token_ids, checksum))
        offset += len(token_ids)
    stored_df = read_token_store(spark, out).withColumn("crc", ids_checksum("ids"))
    assert (
        collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "ids", "crc")
        == expected
    )

    shards = sorted(out.glob("shards/part-*"))
    assert len(shards) > 1
    assert pa.concat_tables(map(orc.read_table, shards))["doc_id"].to_pylist() == list(
        doc_ids
    )


def test_point_lookup_prunes_row_groups(spark, out):
    def count_matched_and_scanned_rows(doc_id):
        matched_df = read_token_store(spark, out, [doc_id])
        n_matched = len(matched_df.collect())
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    rng = random.Random(3)
    docs = table(
        spark,
        ((2 * n, generate_text(rng, 100)) for n in range(6000)),
        "doc_id long, text string",
    )
    write_token_store(
        docs, out, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2, stripe_bytes=1 << 16
    )
    files = [orc.ORCFile(file) for file in out.glob("shards/part-*")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {1000}
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        n_matched, n_scanned = count_matched_and_scanned_rows(4242)
        assert n_matched == 1 and n_scanned <= 1000
        # This missing ID is within a row group's min/max range, so pruning needs the Bloom filter.
        assert count_matched_and_scanned_rows(4243) == (0, 0)


def test_empty_input_overwrites_existing_store(spark, out):
    for texts in (["first"], []):
        write_token_store(
            documents(spark, texts), out, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 2
        )
        assert read_token_store(spark, out).count() == len(texts)
