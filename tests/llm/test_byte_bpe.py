import random
from itertools import product

import pytest
import tiktoken
from pyspark.sql.functions import lit

from lapledger.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from lapledger.llm.queries import RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import in_order

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_matches_tiktoken(spark, ranks, texts):
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs = with_conflicting_columns(documents(spark, texts))
    actual = in_order(docs.select(BytePairCodec(spark, ranks).round_trip("text")))
    for text, (result,) in zip(texts, actual, strict=True):
        assert result["ids"] == encoding.encode_ordinary(text or ""), text[:99]
        assert result["decoded"] == (text or "").encode()


@pytest.mark.usefixtures("vocabularies")
def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(1)
    pieces = [*" \n\t\r\u00a0\u2003\u0085\x1c'.stéàß1٣日😀", "  ", "ll", "the"]
    pieces += [*"@AZ[`az{_\u0301\u00aa\u2160", "'re"]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 400_000)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(2000)]
    assert_matches_tiktoken(
        spark, read_ranks(resolve_tokenizer_path(RANKS_FILE)), texts
    )


@pytest.mark.usefixtures("vocabularies")
def test_encodes_very_long_words_without_chunking(spark):
    rng = random.Random(2)
    texts = [
        " " + "a" * 50_001,
        "the" * 9000,
        "=" * 7777,
        " " * 5000 + "x",
        "日本語" * 2000,
    ]
    alphabets = ("etaoinshr", "ACGT", [chr(0x4E00 + n) for n in range(3000)])
    texts += ["".join(rng.choices(letters, k=20_000)) for letters in alphabets]
    assert_matches_tiktoken(
        spark, read_ranks(resolve_tokenizer_path(RANKS_FILE)), texts
    )


def test_ties_merge_leftmost_pair_with_arbitrary_ranks(spark):
    rng = random.Random(3)
    tokens = [
        "".join(letters).encode()
        for n in (2, 3, 4)
        for letters in product("ab", repeat=n)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + n for n, token in enumerate(rng.sample(tokens, 22))
    }
    texts = ["".join(rng.choices("aab", k=length)) for length in range(1, 200)]
    assert_matches_tiktoken(spark, ranks, [*texts, "a" * 99, "ab" * 50])


def test_codec_handles_edge_cases_and_rejects_incomplete_ranks(spark):
    codec = BytePairCodec(spark, BYTE_RANKS)
    ids = table(spark, [(None,), ([],), ([104, None, 999, 255],)], "ids array<int>")
    assert in_order(ids.select(codec.decode("ids"))) == [(b"",), (b"",), (b"h\xff",)]
    round_trip = codec.decode(codec.encode(lit("hé")))
    assert in_order(spark.range(1).select(round_trip)) == [(b"h\xc3\xa9",)]
    assert in_order(documents(spark, []).select(codec.encode("text"))) == []
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})
