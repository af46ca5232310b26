"""Lexicon-and-rule sentiment scores (the VADER method of Hutto and Gilbert, 2014).

The scorer is expressed as relational work over the rule tables, hits first:

1. Tokenise each document and explode its tokens, each with the three tokens
   before it and the two after it, so no window is needed to find them again.
2. Look each token up in the word rules and keep the lexicon's words only,
   plus one row per document that carries documents without any.
3. Look up the context (boosters, negators, idioms) of the words that are left.
   The rule tables are size-checked before they are broadcast.
4. Apply the rules as plain column arithmetic (inside code generation).
5. Sum per document with a hash aggregate, which needs no shuffle when the
   input is already partitioned on the document key.

Constants of the method, as published:
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import count_char, is_all_caps, sentiment_tokens
from reelsense.operators.broadcast import broadcast_all_if_small
from reelsense.sources.tables import read_table

# Method constants: capitals raise a valence by C_INCR, a negation multiplies it
# by N_SCALAR, booster shifts fade with distance by these factors, compound is
# s / sqrt(s^2 + ALPHA), and '!' / '?' add emphasis as follows.
C_INCR = 0.733
N_SCALAR = -0.74
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
ALPHA = 15.0
EXCLAMATION_EMPHASIS = 0.292
EXCLAMATION_MAX = 4
QUESTION_EMPHASIS = 0.18
QUESTION_EMPHASIS_MAX = 0.96
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
NEVER_SO_TWO_BACK = 1.5
NEVER_SO_THREE_BACK = 1.25

# Token valences are summed in integer units of 1e-9.
VALENCE_UNITS = 1_000_000_000

SCORE_COLUMNS = ("sentiment_neg", "sentiment_neu", "sentiment_pos", "sentiment_compound")

# The rule tables are fixed-size lookup data; above this many rows the
# lookups fall back to shuffled joins.
RULE_BROADCAST_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class SentimentRules:
    """The four rule tables the scorer reads."""

    lexicon: DataFrame  # term, valence
    boosters: DataFrame  # term, shift
    negators: DataFrame  # term
    idioms: DataFrame  # phrase, valence
    _lookups: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "SentimentRules":
        return cls(
            lexicon=read_table(spark, data_dir, "lexicon").select("term", "valence"),
            boosters=read_table(spark, data_dir, "boosters").select("term", "shift"),
            negators=read_table(spark, data_dir, "negators").select("term"),
            idioms=read_table(spark, data_dir, "idioms").select("phrase", "valence"),
        ).checked()

    def checked(self) -> "SentimentRules":
        """The same rules with their lookup tables, hinted for broadcast once their sizes are checked."""
        if self._lookups:
            return self
        return replace(self, _lookups=tuple(broadcast_all_if_small([self._words(), self.idioms], RULE_BROADCAST_MAX_ROWS)))

    def _words(self) -> DataFrame:
        """One row per word that any rule knows: its valence, its booster shift and whether it negates."""
        no_number = F.lit(None).cast("double")
        rows = (
            self.lexicon.select("term", "valence", no_number.alias("shift"), F.lit(False).alias("negates"))
            .unionByName(self.boosters.select("term", no_number.alias("valence"), "shift", F.lit(False).alias("negates")))
            .unionByName(self.negators.select("term", no_number.alias("valence"), no_number.alias("shift"), F.lit(True).alias("negates")))
        )
        return rows.groupBy("term").agg(*[F.max(c).alias(c) for c in ("valence", "shift", "negates")])

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """The word rules (term, valence, shift, negates) and the idioms (phrase, valence)."""
        return self.checked()._lookups


def _scalar(shift: Column, up: Column, cap_diff: Column, v: Column) -> Column:
    """The booster shift a preceding word adds to valence ``v`` (0 if not a booster)."""
    signed = F.when(v < 0, -shift).otherwise(shift)
    caps = F.when(up & cap_diff, F.when(v > 0, F.lit(C_INCR)).otherwise(F.lit(-C_INCR))).otherwise(F.lit(0.0))
    return F.when(shift.isNotNull(), signed + caps).otherwise(F.lit(0.0))


def _word_valences(
    docs: DataFrame, rules: SentimentRules, keys: Sequence[str], text_col: str, carry: Sequence[str]
) -> DataFrame:
    """The lexicon words of every document with their valence ``_v`` after all rules on single tokens.

    Each document also has one row with a null ``pos`` and ``_v``, so that none
    gets lost.  ``_n`` counts its tokens and ``_emph`` is its emphasis.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    prepared = docs.select(
        *keys,
        *carry,
        sentiment_tokens(text).alias("_toks"),
        F.least(count_char(text, "!"), F.lit(EXCLAMATION_MAX)).alias("_bangs"),
        count_char(text, "?").alias("_qmarks"),
    )
    n = F.size("_toks")
    n_caps = F.size(F.filter("_toks", is_all_caps))
    lows = F.transform("_toks", F.lower)
    prepared = prepared.select(
        *keys,
        *carry,
        "_toks",
        n.alias("_n"),
        ((n_caps > 0) & (n_caps < n)).alias("_cap_diff"),
        (F.array_position(lows, "but") - 1).alias("_first_but"),
        (
            F.col("_bangs") * EXCLAMATION_EMPHASIS
            + F.when(F.col("_qmarks") > 3, QUESTION_EMPHASIS_MAX)
            .when(F.col("_qmarks") > 1, F.col("_qmarks") * QUESTION_EMPHASIS)
            .otherwise(0.0)
        ).alias("_emph"),
    )

    # A token with its neighbours: p1 to p3 stand before it, n1 and n2 after it.
    neighbours = {"p3": -3, "p2": -2, "p1": -1, "n1": 1, "n2": 2}

    def in_context(t: Column, i: Column) -> Column:
        around = [F.get(F.col("_toks"), i + by).alias(name) for name, by in neighbours.items()]
        return F.struct(i.alias("pos"), t.alias("tok"), *around)

    nobody = F.struct(F.lit(None).cast("int").alias("pos"), *[F.lit(None).cast("string").alias(c) for c in ("tok", *neighbours)])
    doc_cols = [*keys, *carry, "_n", "_cap_diff", "_first_but", "_emph"]
    tokens = prepared.select(
        *doc_cols, F.explode(F.concat(F.array(nobody), F.transform("_toks", in_context))).alias("t")
    ).select(*doc_cols, "t.*")

    words, idioms = rules.lookups()
    own = words.select(F.col("term").alias("low"), F.col("valence").alias("lex_v"), F.col("shift").alias("own_shift"))
    hits = (
        tokens.withColumn("low", F.lower("tok"))
        .join(own, "low", "left")
        .filter(F.col("pos").isNull() | F.col("lex_v").isNotNull())
        .withColumn("up", is_all_caps(F.col("tok")))
    )
    for k in (1, 2, 3):
        before = words.select(
            F.col("term").alias(f"p{k}_low"),
            F.col("valence").isNotNull().alias(f"p{k}_known"),
            F.col("shift").alias(f"p{k}_shift"),
            F.col("negates").alias(f"p{k}_listed"),
        )
        hits = hits.withColumn(f"p{k}_up", is_all_caps(F.col(f"p{k}"))).withColumn(f"p{k}_low", F.lower(f"p{k}"))
        hits = (
            hits.join(before, f"p{k}_low", "left")
            .withColumn(f"p{k}_inlex", F.coalesce(f"p{k}_known", F.lit(False)))
            .withColumn(f"p{k}_negated", F.coalesce(f"p{k}_listed", F.lit(False)) | F.col(f"p{k}_low").contains("n't"))
        )
    hits = hits.withColumn("n1_low", F.lower("n1")).withColumn("n2_low", F.lower("n2"))

    # Phrases around the token, the one that decides first: those that start at
    # it, then those that end at it or just before it.
    spans = (
        ("low", "n1_low", "n2_low"), ("low", "n1_low"),
        ("p1_low", "low"), ("p2_low", "p1_low", "low"), ("p2_low", "p1_low"), ("p3_low", "p2_low", "p1_low"), ("p3_low", "p2_low"),
    )
    for i, span in enumerate(spans):
        phrase = F.concat(*[x for c in span for x in (F.lit(" "), F.col(c))][1:])
        found = idioms.select(F.col("phrase").alias("_phrase"), F.col("valence").alias(f"idiom_{i}"))
        hits = hits.withColumn("_phrase", phrase).join(found, "_phrase", "left").drop("_phrase")
    idiom = F.coalesce(*[F.col(f"idiom_{i}") for i in range(len(spans))])

    cap_diff = F.col("_cap_diff")
    pos = F.col("pos")
    kind_of = (F.col("low") == "kind") & (F.col("n1_low") == "of")
    active = F.col("lex_v").isNotNull() & F.col("own_shift").isNull() & ~F.coalesce(kind_of, F.lit(False))
    v = F.col("_v")

    def step(frame: DataFrame, expr: Column) -> DataFrame:
        return frame.withColumn("_v", expr)

    def p(k: int, c: str) -> Column:
        return F.col(f"p{k}_{c}")

    val = hits.withColumn("_v", F.when(active, F.col("lex_v")).otherwise(F.lit(0.0)))
    val = step(val, F.when(active & F.col("up") & cap_diff, F.when(v > 0, v + C_INCR).otherwise(v - C_INCR)).otherwise(v))
    near = [active & (pos >= k) & ~p(k, "inlex") for k in (1, 2, 3)]
    for k in (1, 2, 3):
        cond = near[k - 1]
        factor = DISTANCE_FACTORS[k - 1]
        val = step(val, F.when(cond, v + _scalar(p(k, "shift"), p(k, "up"), cap_diff, v) * factor).otherwise(v))
        if k == 1:
            negation = F.when(p(1, "negated"), v * N_SCALAR).otherwise(v)
        else:
            never_so = (p(k, "low") == "never") & p(k - 1, "low").isin("so", "this")
            boost = NEVER_SO_TWO_BACK if k == 2 else NEVER_SO_THREE_BACK
            negation = F.when(never_so, v * boost).when(p(k, "negated"), v * N_SCALAR).otherwise(v)
        val = step(val, F.when(cond, negation).otherwise(v))
    # An idiom overrides the valence of a token with its full context of three.
    val = step(val, F.when(near[2] & idiom.isNotNull(), idiom).otherwise(v))
    least = (p(1, "low") == "least") & ~p(1, "inlex")
    val = step(
        val,
        F.when(active & (pos >= 2) & least & ~p(2, "low").isin("at", "very"), v * N_SCALAR)
        .when(active & (pos == 1) & least, v * N_SCALAR)
        .otherwise(v),
    )
    first_but = F.col("_first_but")
    val = step(
        val,
        F.when(pos.isNull(), F.lit(None).cast("double"))
        .when((first_but >= 0) & (pos < first_but), v * BUT_BEFORE)
        .when((first_but >= 0) & (pos > first_but), v * BUT_AFTER)
        .otherwise(v),
    )

    return val.select(*doc_cols, "pos", "low", "lex_v", "_v")


def explain_sentiment(
    docs: DataFrame, rules: SentimentRules, keys: Sequence[str] = ("review_id",), text_col: str = "text"
) -> DataFrame:
    """The words behind every document's scores: one row per token that adds to the valence sum.

    ``position`` counts the scorer's tokens from 0, ``lexicon_valence`` is the
    term's own valence and ``valence`` what is left of it after all rules.
    """
    # The planner would push a filter through every rule and repeat the rules before
    # it each time, so the words are written out first.
    words = _word_valences(docs, rules, list(keys), text_col, []).checkpoint(eager=True)
    return words.filter(F.col("_v") != 0).select(
        *keys, F.col("pos").alias("position"), F.col("low").alias("term"),
        F.col("lex_v").alias("lexicon_valence"), F.col("_v").alias("valence"),
    )


def score_sentiment(
    docs: DataFrame,
    rules: SentimentRules,
    keys: Sequence[str] = ("review_id",),
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score every document; one row per key with the four scores.

    ``docs`` holds the key columns, a decoded string column ``text_col`` (null
    counts as empty) and any ``carry`` columns, which must be constant per key
    and are passed through.  Documents without tokens get four zeros.
    """
    keys = list(keys)
    carry = [c for c in carry if c not in keys]
    val = _word_valences(docs, rules, keys, text_col, carry)

    # Valences are summed as exact integers of VALENCE_UNITS, so the order of
    # addition cannot move a sign or a tie between the positive and negative sums.
    vint = F.round(F.col("_v") * VALENCE_UNITS).cast("long")
    units = F.lit(VALENCE_UNITS).cast("long")
    sums = val.groupBy(*keys, *carry, "_n", "_emph").agg(
        F.sum(vint).alias("_sum"),
        F.sum(F.when(F.col("_v") > 0, vint + units)).alias("_pos_sum"),
        F.sum(F.when(F.col("_v") < 0, vint - units)).alias("_neg_sum"),
        (F.col("_n") - F.count(F.when(F.col("_v") != 0, 1))).alias("_neu"),
    )

    emph = F.col("_emph")
    s = F.coalesce(F.col("_sum"), F.lit(0)).cast("double") / VALENCE_UNITS
    s = F.when(s > 0, s + emph).when(s < 0, s - emph).otherwise(s)
    compound = s / F.sqrt(s * s + ALPHA)
    compound = F.greatest(F.least(compound, F.lit(1.0)), F.lit(-1.0))
    pos_sum = F.coalesce(F.col("_pos_sum"), F.lit(0)).cast("double") / VALENCE_UNITS
    neg_sum = F.abs(F.coalesce(F.col("_neg_sum"), F.lit(0)).cast("double")) / VALENCE_UNITS
    neu = F.col("_neu").cast("double")
    pos_e = F.when(pos_sum > neg_sum, pos_sum + emph).otherwise(pos_sum)
    neg_e = F.when(pos_sum < neg_sum, neg_sum + emph).otherwise(neg_sum)
    total = pos_e + neg_e + neu
    has_tokens = F.col("_n") > 0

    def share(x: Column, places: int) -> Column:
        return F.when(has_tokens, F.round(F.abs(x / total), places)).otherwise(F.lit(0.0))

    return sums.select(
        *keys,
        *carry,
        share(neg_e, 3).alias("sentiment_neg"),
        share(neu, 3).alias("sentiment_neu"),
        share(pos_e, 3).alias("sentiment_pos"),
        F.when(has_tokens, F.round(compound, 4)).otherwise(F.lit(0.0)).alias("sentiment_compound"),
    )
