import random
from collections import Counter
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from lapledger.llm.svm import fit_svm, nystroem_map
from lapledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_rows

# These insults and all sentences containing them are synthetic test data.
INSULTS = ("idiot", "worthless", "scumbag")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng, insult, n_words=30):
    return f"{generate_text(rng, n_words)} {insult} {generate_text(rng, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, 40)
            if n % 4
            else generate_toxic_text(rng, rng.choice(INSULTS))
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(402)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [*texts, None, ""])
    return train_toxicity_model(
        with_conflicting_columns(docs.union(docs)), table(spark, labels, LABEL_SCHEMA)
    )


def score_texts(model, texts):
    return model.judge()(pa.array(texts, pa.string())).field("score").to_numpy()


def test_kernel_matches_normalized_sum_over_common_subsequences():
    kernel = SubsequenceKernel(length=4, max_skips=3, decay=0.5)

    def extract_features(word):
        padded, weights, sum_of_squares = f"^{word}$", Counter(), 0
        for indices in combinations(range(len(padded)), 4):
            if (skips := indices[-1] - indices[0] - 3) <= 3:
                weights["".join(padded[i] for i in indices)] += 0.5**skips
                sum_of_squares += 0.25**skips
        return Counter(
            {
                feature: weight / sqrt(sum_of_squares)
                for feature, weight in weights.items()
            }
        )

    landmarks = ["idiot", "banana", "éé"]
    words = ["idiot", "idxiot", "ananas", "éé", "a", ""]
    expected = [
        [
            sum(
                weight * extract_features(b)[f]
                for f, weight in extract_features(a).items()
            )
            for b in landmarks
        ]
        for a in words
    ]
    index = LandmarkIndex(landmarks, kernel)
    coefficients = np.array([1, -2, 3])
    np.testing.assert_allclose(index.similarities(pa.array(words)), expected, atol=1e-5)
    weighted_sums = index.weighted_sum(coefficients)(pa.array(words))
    np.testing.assert_allclose(weighted_sums, expected @ coefficients, atol=1e-5)


def test_nystroem_features_reproduce_the_kernel_on_the_landmarks():
    words = ["idiot", "idiots", "idiot", "moron"]
    gram = LandmarkIndex(words, SubsequenceKernel()).similarities(pa.array(words))
    features = gram @ nystroem_map(gram)
    np.testing.assert_allclose(features @ features.T, gram, atol=1e-4)


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[0, 5], [1, 0], [1, 2], [3, 0], [3, 2], [9, -4]], np.float32)
    weights, bias = fit_svm(points, points[:, 0] > 2, costs=np.full(6, 1e4))
    np.testing.assert_allclose([*weights, bias], [1, 0, -2], atol=1e-2)


def test_classifies_unseen_texts(model):
    rng = random.Random(2)
    assert (
        score_texts(
            model, [generate_toxic_text(rng, insult) for insult in INSULTS * 20]
        ).min()
        >= 0.5
    )
    assert score_texts(model, [generate_text(rng, 200) for _ in range(60)]).max() < 0.5


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "i.d.i.o.t",
        "i d i o t",
        "id*iot",
        "idxiot",
        "idiiot",
        "worth-less",
        "wortbhless",
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    assert (
        score_texts(model, [generate_toxic_text(random.Random(3), disguise)])[0] >= 0.5
    )


def test_detects_single_insult_at_end_of_long_text(model):
    clean_text = generate_text(random.Random(4), 200_000)
    scores = score_texts(
        model,
        [
            clean_text,
            f"{clean_text} idiot",
            clean_text.replace(".", "").replace("\n", " "),
        ],
    )
    assert scores[1] >= 0.5 > max(scores[0], scores[2])


def test_repeating_benign_word_does_not_increase_score():
    model = ToxicityModel(SubsequenceKernel(), ["worthless"], np.array([2.0]))
    single_score, repeated_score, toxic_score = score_texts(
        model, ["worthy", "worthy, WORTHY " * 15, "worthy worthless"]
    )
    assert single_score == repeated_score < 0.5 <= toxic_score


def test_scores_all_edge_case_rows(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "x" * 300_000, "Ba de. You idiot! You idiot!\nKi lo."]
    )
    scored_df = score_toxicity(with_conflicting_columns(docs.union(docs)), model)
    actual = collect_sorted_rows(scored_df, "doc_id", "score", "worst_sentence")
    assert actual[::2] == actual[1::2] and len(actual) == 2 * docs.count()
    assert actual[:6:2] == [(n, 0.0, None) for n in range(3)]
    assert all(0 <= score < 0.5 for _, score, _ in actual[:-2])
    assert actual[-1][2] == "You idiot!"
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 0)]])
def test_training_returns_none_without_discriminative_features(spark, labels):
    docs = documents(spark, ["same words", "same words"])
    assert train_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA)) is None
    assert collect_sorted_rows(score_toxicity(docs, None), "score") == [(0.0,), (0.0,)]
