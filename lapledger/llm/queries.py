"""Queries that run each corpus operator with production settings on a data directory's tables.

Each query returns a compact report with one row per input row, using digests in place of rewritten
texts and token ids. Call the operators directly to get the texts, ids and files.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size

from lapledger.llm.byte_bpe import BytePairCodec, read_ranks
from lapledger.llm.frames import store
from lapledger.llm.language import identify_languages, train_language_model
from lapledger.llm.mixing import mix_sources
from lapledger.llm.near_duplicates import find_near_duplicate_groups
from lapledger.llm.similar_vectors import find_similar_vector_groups
from lapledger.llm.substrings import remove_repeats
from lapledger.llm.token_store import ids_checksum, read_token_store, write_token_store
from lapledger.llm.toxicity import score_toxicity, train_toxicity_model
from lapledger.llm.warc import read_warc, write_warc
from lapledger.llm.words import normalize_whitespace, word_count
from lapledger.sources.scratch import resolve_output_folder
from lapledger.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the labels of 80% of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix_sources(sizes, "size", SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and report word counts and text digests."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, with digests of the ids and decoded text."""
    codec = BytePairCodec(
        docs.sparkSession, read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    )
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        expr("sha2(array_join(cast(coded.ids AS array<string>), ','), 256)").alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label using a cosine similarity threshold of 0.93."""
    return find_similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as ORC, then read them back and summarize each document."""
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer, END_OF_DOCUMENT
    )
    checksum = ids_checksum("ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, then read the archives back and report each page's record."""
    path = f"{resolve_output_folder(spark, output_dir)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), path)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return read_warc(spark, path).select(*columns)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using a Jaccard similarity threshold of 75% on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels of 75% of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
