import random

import pytest

from lapledger.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.rows import in_order

SCHEMA = "old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        tuple(make_paragraphs(rng.choices(range(n), k=n)) for _ in "ab")
        for n in range(1, 150)
    ]
    pairs += [(make_paragraphs(range(50_000)), make_paragraphs(range(20_000, 90_000)))]
    change_col = compare_versions("old", revised="new").revised.change
    changes = in_order(
        with_conflicting_columns(table(spark, pairs, SCHEMA)).select(change_col)
    )
    for (old, new), (change,) in zip(pairs, changes, strict=True):
        before = set(paragraph_digests(old))
        after = set(paragraph_digests(new))
        assert change["removed"] == sorted(before - after)
        assert change["added"] == sorted(after - before)
        union_size = len(before | after)
        assert change["likeness"] == (
            len(before & after) / union_size if union_size else 1
        )
    assert (
        changes[0][0]["n_cells"] == DEFAULT_CELLS and changes[-1][0]["n_cells"] > 60_000
    )


def test_compare_fingerprints_recovers_small_diff_in_long_document(spark):
    long_text = make_paragraphs(range(9999))
    pairs = [
        (long_text, f"{long_text}\nOne more."),
        (long_text, make_paragraphs(range(5000))),
        (long_text, None),
    ]
    df = table(spark, pairs, SCHEMA).select(
        fingerprint("old"), fingerprint("new"), "new"
    )
    df = df.toDF("old", "new", "text").selectExpr("old", "nvl2(text, new, NULL) AS new")
    (small,), (large,), (missing,) = in_order(
        df.select(compare_fingerprints("old", "new"))
    )
    assert small["added"] == paragraph_digests("One more.") and small["removed"] == []
    assert small["likeness"] == 0.9999
    assert large is None and missing is None


def test_fingerprints_match_for_equal_paragraphs_and_have_fixed_size(spark):
    texts = [
        None,
        "",
        "a\nb",
        "b\r\n\na\n",
        "a\nb\nb",
        "a b",
        make_paragraphs(range(999)),
    ]
    df = documents(spark, texts).select(
        fingerprint("text"), compare_versions("text").fingerprint
    )
    fingerprints, version_fingerprints = zip(*in_order(df))
    assert (
        fingerprints == version_fingerprints and len(set(map(len, fingerprints))) == 1
    )
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
    ]


def test_fingerprint_handles_empty_input_and_rejects_invalid_size(spark):
    assert in_order(documents(spark, []).select(fingerprint("text"))) == []
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("text", 10)
