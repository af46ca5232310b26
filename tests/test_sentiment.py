from __future__ import annotations

import pytest

import vader_bruteforce as ref
from reelsense.operators.sentiment import SentimentRules, explain_sentiment, score_sentiment

# Toy rule tables: two lexicon words, two boosters, two negators, one idiom.
LEXICON = {"good": 2.0, "bad": -2.5}
BOOSTERS = {"very": 0.293, "so": 0.293, "barely": -0.293}
NEGATORS = {"not", "never"}
IDIOMS = {"cut above": 2.7}

GOLDEN = [
    ("good film", (0.0, 0.25, 0.75, 0.4588)),
    ("plain film", (0.0, 1.0, 0.0, 0.0)),
    ("not good film", (0.554, 0.446, 0.0, -0.357)),
    ("very good film", (0.0, 0.378, 0.622, 0.5095)),
    ("not very good", (0.574, 0.426, 0.0, -0.4013)),
    ("never so good", (0.0, 0.311, 0.689, 0.664)),
    ("least good film", (0.554, 0.446, 0.0, -0.357)),
    ("GOOD film", (0.0, 0.211, 0.789, 0.5766)),
    ("good film!!", (0.0, 0.218, 0.782, 0.555)),
    ("bad film??", (0.794, 0.206, 0.0, -0.594)),
    ("good cast but bad film", (0.487, 0.308, 0.205, -0.5789)),
    ("good film not good", (0.332, 0.267, 0.401, 0.1331)),
    ("", (0.0, 0.0, 0.0, 0.0)),
    (None, (0.0, 0.0, 0.0, 0.0)),
]

# Further rules, checked against the brute-force statement of the rules.
EXTRA = [
    "barely good",
    "kind of good",
    "the film was a cut above good",
    "it was a cut above",
    "at least good",
    "very least good",
    "isn't good at all",
    "never this good",
    "a b never so good",
    "VERY good but NOT BAD",
    "good!!!!!! ???? ok",
    ":) good :-) good",
    "  good \tfilm  ",
    "GOOD",
    "so so so good",
]


@pytest.fixture(scope="module")
def toy_rules(spark):
    return SentimentRules(
        spark.createDataFrame(list(LEXICON.items()), "term string, valence double"),
        spark.createDataFrame(list(BOOSTERS.items()), "term string, shift double"),
        spark.createDataFrame([(t,) for t in sorted(NEGATORS)], "term string"),
        spark.createDataFrame(list(IDIOMS.items()), "phrase string, valence double"),
    )


def _score(spark, rules, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, text string")
    rows = score_sentiment(docs, rules).collect()
    return {r.review_id: (r.sentiment_neg, r.sentiment_neu, r.sentiment_pos, r.sentiment_compound) for r in rows}


def test_golden_cases(spark, toy_rules):
    got = _score(spark, toy_rules, [t for t, _ in GOLDEN])
    for i, (text, expected) in enumerate(GOLDEN):
        assert got[i] == pytest.approx(expected, abs=1e-4), text


def test_rules_match_brute_force(spark, toy_rules):
    got = _score(spark, toy_rules, EXTRA)
    for i, text in enumerate(EXTRA):
        assert got[i] == pytest.approx(ref.polarity(text, LEXICON, BOOSTERS, NEGATORS, IDIOMS), abs=1e-4), text


def test_result_does_not_depend_on_partitioning(spark, toy_rules):
    texts = [t for t, _ in GOLDEN] + EXTRA
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, text string")
    one = {r.review_id: tuple(r)[1:] for r in score_sentiment(docs.coalesce(1), toy_rules).collect()}
    many = {r.review_id: tuple(r)[1:] for r in score_sentiment(docs.repartition(7), toy_rules).collect()}
    assert one == many


def test_explained_words_add_up_to_the_score(spark, toy_rules):
    texts = ["It was not good", "plain film", None] + EXTRA
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, text string")
    rows = explain_sentiment(docs, toy_rules).collect()
    assert [tuple(r)[1:4] for r in rows if r.review_id == 0] == [(3, "good", 2.0)]
    assert [r.valence for r in rows if r.review_id == 0] == pytest.approx([-1.48])
    scores = {r.review_id: r.sentiment_compound for r in score_sentiment(docs, toy_rules).collect()}
    for i, text in enumerate(texts):
        total = sum(r.valence for r in rows if r.review_id == i)
        bangs, marks = min((text or "").count("!"), 4), (text or "").count("?")
        emphasis = 0.292 * bangs + (0.96 if marks > 3 else 0.18 * marks if marks > 1 else 0)
        total += emphasis if total > 0 else -emphasis if total < 0 else 0
        assert scores[i] == pytest.approx(total / (total * total + 15) ** 0.5, abs=1e-4), text
