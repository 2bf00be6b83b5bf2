"""Test the report queries against the sample tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

from lapledger.llm import queries, queries_sql
from lapledger.plans.catalog import discover_plans
from tests.llm.corpus import sha256


def index_by_id(df):
    return df.set_index(df.columns[0]).sort_index()


@pytest.fixture(scope="module")
def tables(sample_dir):
    names = ("documents", "labels", "embeddings", "pages")
    return {name: pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in names}


@pytest.fixture(scope="module")
def result_of(spark, sample_dir):
    """Yield a function that returns a report's result, indexed by ID.

    All reports are submitted up front and run concurrently, each in its own Spark session.
    """

    def run_report(report):
        return index_by_id(report(spark.newSession(), sample_dir).toArrow().to_pandas())

    pool = ThreadPoolExecutor(5)
    futures = {
        report: pool.submit(run_report, report)
        for report in discover_plans(queries).values()
    }
    yield lambda report: futures[report].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.minhash_dedup, queries_sql.MINHASH_DEDUP),
        (queries.embedding_dedup, queries_sql.EMBEDDING_DEDUP),
    ],
    ids=["substrings", "minhash", "embeddings"],
)
def test_report_matches_reference_sql(tables, result_of, report, statement):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df)
        expected_df = index_by_id(connection.sql(statement).df())
    pd.testing.assert_frame_equal(result_of(report), expected_df, check_exact=True)


def test_language_id_accuracy_on_held_out_documents(tables, result_of):
    result_df = result_of(queries.language_id).join(index_by_id(tables["documents"]))
    assert result_df.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result_df.index
    ]
    assert (result_df.lang_pred == result_df.lang)[result_df.held_out].mean() >= 0.98


def test_toxicity_f1_score_on_held_out_documents(tables, result_of):
    result_df = result_of(queries.toxicity_scores)
    assert result_df.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result_df.index
    ]
    eval_df = result_df[result_df.held_out].join(
        index_by_id(tables["labels"]), how="inner"
    )
    assert (
        2 * (eval_df.toxic @ eval_df.predicted)
        >= 0.75 * (eval_df.toxic + eval_df.predicted).sum()
    )


def test_source_mix_minimizes_target_deviation_with_whole_documents(result_of):
    mixed_df = result_of(queries.source_mix)
    assert (mixed_df.taken <= 3 * mixed_df["size"]).all()
    assert mixed_df.groupby("source").target.first().sum() == pytest.approx(
        mixed_df["size"].sum()
    )
    for (_, source_size, target), docs in mixed_df.groupby(
        ["source", "source_size", "target"]
    ):
        reachable_sums = {round(target) // source_size * source_size}
        for size in docs["size"]:
            reachable_sums |= {total + size for total in reachable_sums}
        assert abs(docs.taken.sum() - round(target)) == min(
            abs(s - round(target)) for s in reachable_sums
        )


def test_token_ids_decode_to_original_text(vocabularies, tables, result_of):
    decoded_hashes = result_of(queries.byte_bpe_round_trip).decoded_sha256
    assert decoded_hashes.equals(index_by_id(tables["documents"]).text.map(sha256))


def test_token_store_offsets_are_contiguous(vocabularies, tables, result_of):
    stored_df = result_of(queries.token_store_round_trip)
    assert stored_df.index.equals(index_by_id(tables["documents"]).index)
    assert stored_df.start.equals(stored_df.n_tokens.cumsum() - stored_df.n_tokens)


def test_warc_round_trip_preserves_payload_sizes(tables, result_of):
    expected_sizes = index_by_id(tables["pages"]).html.str.encode("utf-8").map(len)
    assert result_of(queries.warc_round_trip).payload_bytes.equals(expected_sizes)
