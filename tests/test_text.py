from __future__ import annotations

import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelsense.functions.text import decode_utf8, is_valid_utf8, sequence_tokens
from reelsense.operators.vocabulary import encode_tokens, fit_vocabulary, pad
from reelsense.plans import text

FILTERS = set(string.punctuation.replace("'", "") + "\t\n")


def py_tokens(s: str) -> list[str]:
    s = "".join(" " if c in FILTERS else c for c in s.lower())
    return [t for t in s.split(" ") if t]


def test_vocabulary_golden(spark):
    docs = spark.createDataFrame(
        [(1, "Good film, good cast."), (2, "Bad film; isn't good"), (3, ""), (4, "cast-off plot")],
        "review_id long, text string",
    )
    tokens = docs.select("review_id", sequence_tokens("text").alias("tokens"))
    vocab = {r.word: r.token_id for r in fit_vocabulary(tokens, num_words=6).collect()}
    assert vocab == {"good": 2, "film": 3, "cast": 4, "bad": 5}
    ids = encode_tokens(tokens, fit_vocabulary(tokens, num_words=6))
    got = {r.review_id: r.ids for r in ids.collect()}
    assert got == {1: [2, 3, 2, 4], 2: [5, 3, 1, 2], 3: [], 4: [4, 1, 1]}
    padded = {r.review_id: r.p for r in ids.select("review_id", pad(F.col("ids"), 5).alias("p")).collect()}
    assert padded[1] == [2, 3, 2, 4, 0] and padded[3] == [0] * 5 and padded[4] == [4, 1, 1, 0, 0]
    short = {r.review_id: r.p for r in ids.select("review_id", pad(F.col("ids"), 3).alias("p")).collect()}
    assert short[1] == [2, 3, 2] and short[2] == [5, 3, 1]


def test_tokenize_matches_python(spark):
    rows = text.tokenize(spark, data_dir("sf0.01")).collect()
    raw = {
        r.review_id: r.t
        for r in text.decoded_current_reviews(spark, data_dir("sf0.01")).select("review_id", F.col("text").alias("t")).collect()
    }
    assert len(rows) == len(raw)
    for r in rows:
        assert r.tokens == py_tokens(raw[r.review_id]), r.review_id


def test_fit_and_encode_match_brute_force(spark):
    d = data_dir("sf0.01")
    toks = {r.review_id: r.tokens for r in text.training_tokens(spark, d).collect()}
    counts, first = Counter(), {}
    for key in sorted(toks):
        for pos, w in enumerate(toks[key]):
            counts[w] += 1
            first.setdefault(w, (key, pos))
    ranked = sorted(counts, key=lambda w: (-counts[w], first[w]))[:9998]
    expected = {w: i + 2 for i, w in enumerate(ranked)}
    got = {r.word: r.token_id for r in text.fit_train_vocabulary(spark, d).collect()}
    assert got == expected
    padded = {r.review_id: r.padded_sequences for r in text.pad_sequences(spark, d).collect()}
    for key, ws in toks.items():
        ids = [expected.get(w, 1) for w in ws][:120]
        assert padded[key] == ids + [0] * (120 - len(ids))


def test_padding_laws(spark):
    rows = text.pad_sequences(spark, data_dir("sf0.001")).collect()
    for r in rows:
        seq = r.padded_sequences
        assert len(seq) == 120 and all(0 <= v < 10_000 for v in seq)
        nz = [i for i, v in enumerate(seq) if v != 0]
        assert not nz or all(v != 0 for v in seq[: nz[-1] + 1])


@pytest.mark.parametrize(
    "raw, valid",
    [
        (b"plain", True),
        (b"\xef\xbb\xbfbom kept", True),
        (b"caf\xe9", False),  # Latin-1 byte
        (b"\xed\xa0\x80", False),  # encoded surrogate
        (b"\xc0\xaf", False),  # overlong form
        (b"\xe2\x82", False),  # truncated sequence
        (b"", True),
    ],
)
def test_utf8_checks(spark, raw, valid):
    df = spark.createDataFrame([(raw,)], "b binary")
    row = df.select(is_valid_utf8("b").alias("v"), decode_utf8("b").alias("t")).collect()[0]
    assert row.v is valid
    assert row.t == (raw.decode("utf-8") if valid else None)


def test_oov_and_lengths_are_consistent(spark):
    d = data_dir("sf0.01")
    oov = {r.split: r for r in text.oov_rate_by_split(spark, d).collect()}
    lengths = text.token_length_stats(spark, d).collect()
    for split, r in oov.items():
        assert r.docs == sum(x.docs for x in lengths if x.split == split)
        assert r.truncated_docs == sum(x.over_120 for x in lengths if x.split == split)
        assert 0 <= r.oov_tokens <= r.tokens


def test_approx_vocabulary_size_within_five_percent(spark):
    d = data_dir("sf0.01")
    toks = text.tokenize(spark, d).join(text.decoded_current_reviews(spark, d).select("review_id", "split"), "review_id")
    exact = {
        r.split: r.n
        for r in toks.select("split", F.explode("tokens").alias("w")).groupBy("split").agg(F.countDistinct("w").alias("n")).collect()
    }
    exact["all"] = toks.select(F.explode("tokens").alias("w")).distinct().count()
    for r in text.approx_vocabulary_size(spark, d).collect():
        assert abs(r.distinct_words - exact[r.split]) <= 0.05 * exact[r.split]
