import random

import pytest

import corpus_pipeline
from lapledger.llm.frames import store
from tests.llm.corpus import (
    generate_text,
    sha256,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.rows import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.usefixtures("vocabularies")
def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    suffix = generate_text(rng, 150)
    texts = [
        original,
        f"{original} more",
        f"{passage}\n{suffix}",
        passage,
        generate_text(rng, 50_000),
        "12",
        None,
    ]
    rows = [(n, text, "xx", "web", None) for n, text in enumerate(texts)]
    rows += [rows[0], (None, "badeki lomu", None, "web", 11)]
    docs, doc_ids_by_stage = (
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        assert collect_sorted_rows(docs.drop(*docs.columns[:5]).distinct()) == [
            ("mine",) * (len(input_dtypes) - 5)
        ]
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 0, 0, 1, 2, 3, 4],
        [None, 0, 2, 3, 4],
        [None, 0, 2, 4],
        [None, 0, 2, 4],
    ]
    assert collect_sorted_rows(
        docs.where("doc_id < 3"), "doc_id", "text", "n_chars"
    ) == [
        (0, original, None),
        (2, suffix, len(suffix)),
    ]
    tokens_df = corpus_pipeline.tokenize(spark, docs, "").where("doc_id = 2")
    [(n_tokens, token_ids, digest)] = collect_sorted_rows(
        tokens_df, "n_tokens", "ids", "decoded_sha256"
    )
    assert n_tokens == len(token_ids) >= len(words_of(suffix)) and digest == sha256(
        suffix
    )


def test_mixing_stage_downsamples_and_upsamples_sources(spark):
    rows = [(n, "ba de", "xx", "a" if n < 2 else None, 5) for n in range(7)]
    docs = table(spark, [*rows, (7, None, None, "a", None)], DOCUMENT_SCHEMA)
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        (None, 2),
        ("a", 5),
    ]


@pytest.mark.usefixtures("vocabularies")
def test_pipeline_handles_empty_input(spark, data):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(data / "documents.parquet"))
    assert corpus_pipeline.run(spark, data).isEmpty()
