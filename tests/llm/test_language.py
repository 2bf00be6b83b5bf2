import random
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm.language import (
    filter_languages,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from tests.rows import collect_sorted_rows

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ba de ko li ßü", "cc": "при вет мир да"}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in list(SYLLABLES) * 10
    ]
    rows += [(1, None, "dd"), (2, "123", "ee"), (3, "ba de", None)]
    return train_language_model(with_conflicting_columns(table(spark, rows, SCHEMA)))


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [(lang, n) for lang in SYLLABLES for n in (10, 50, 300_000)]
    docs = documents(
        spark, [generate_text(rng, n, SYLLABLES[lang]).title() for lang, n in cases]
    )
    actual = collect_sorted_rows(
        identify_languages(with_conflicting_columns(docs), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [lang for _, lang, _ in actual] == [lang for lang, _ in cases]
    assert all(0.99 < score <= 1 for *_, score in actual)


def test_prediction_does_not_truncate_long_text(model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 100_000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['cc'])}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "cc"


def test_score_matches_naive_bayes_posterior(spark):
    def count_ngrams(text):
        padded = f" {text} "
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    def joint_log_likelihood(texts):
        counts = sum(map(count_ngrams, texts), Counter())
        total = counts.total() + 0.5 * 2**20
        log_likelihood = sum(
            n * log((counts[ngram] + 0.5) / total)
            for ngram, n in count_ngrams("ab").items()
        )
        return log(len(texts) / 3) + log_likelihood

    rows = [(1, "ab ba", "x"), (1, "ab ba", "x"), (2, "abb, AB", "y")]
    trained_model = train_language_model(
        table(spark, rows, SCHEMA), bucket_bits=20, smoothing=0.5
    )
    joint_probs = np.exp(
        [joint_log_likelihood(["ab ba"] * 2), joint_log_likelihood(["abb ab"])]
    )
    [prediction] = trained_model.predict(pa.array(["(Ab)"])).to_pylist()
    assert prediction["score"] == pytest.approx(
        joint_probs.max() / joint_probs.sum(), rel=1e-4
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [None, "", " 12 ½ 😀 \u0301", "badeki lomu", "привет"])
    )
    actual = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert actual[:3] == [(n, "und", 0.0) for n in range(3)]
    assert (
        collect_sorted_rows(filter_languages(docs, model))
        == collect_sorted_rows(docs)[3:]
    )
    assert collect_sorted_rows(filter_languages(docs, model, ["cc"]), "doc_id") == [
        (4,)
    ]


def test_tie_resolves_to_first_language_and_is_filtered_as_low_confidence(spark):
    docs = table(spark, [(1, "same", "y"), (1, "same", "x")], SCHEMA)
    tied_model = train_language_model(docs)
    assert (
        collect_sorted_rows(identify_languages(docs, tied_model), "lang_pred", "score")
        == [("x", 0.5)] * 2
    )
    assert filter_languages(docs, tied_model).isEmpty()
    with pytest.raises(ValueError, match="more than 1 "):
        train_language_model(docs, max_languages=1)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = table(spark, [], SCHEMA)
    docs = documents(spark, ["word", "7"])
    untrained_model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert (
        collect_sorted_rows(identify_languages(docs, untrained_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_languages(docs, untrained_model)) == [(0, "word")]
