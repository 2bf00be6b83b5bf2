"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from lapledger.llm.frames import store, working_tables
from lapledger.llm.language import filter_languages, train_language_model
from lapledger.llm.mixing import mix_sources, repeat_rows
from lapledger.llm.near_duplicates import drop_near_duplicates
from lapledger.llm.queries import SOURCE_WEIGHTS, encode_and_decode
from lapledger.llm.substrings import remove_repeats
from lapledger.llm.words import word_count
from lapledger.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents it cannot confidently classify.

    Texts that are null or contain no letters are dropped. Rows with a null ``lang`` are classified
    like any other. If no row is labelled, every text that contains a letter is kept.
    """
    return filter_languages(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows.

    A row with a null id or no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. All other rows, including those with null or
    empty text, are unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    deduplicated_df = remove_repeats(packed_df).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated_df.select(*(row[name].alias(name) for name in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match source weights of 5, 2, 1 in turn.

    The total word count is preserved. A null source sorts last; texts with no words are dropped.
    """
    packed_df = docs.select("doc_id", "source", struct("*").alias("row"))
    return repeat_rows(
        mix_sources(packed_df, word_count("row.text"), SOURCE_WEIGHTS)
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE token ids, with digests of the ids and the decoded text.

    Null or empty text produces no ids. Each copy of a repeated document has its own row.
    """
    return encode_and_decode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
