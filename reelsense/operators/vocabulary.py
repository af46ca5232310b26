"""Word vocabulary, id sequences and padding for the sequence encoder.

Id 0 is padding, id 1 the out-of-vocabulary id, and fitted words take ids
2 .. num_words - 1, most frequent first, ties broken by first appearance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelsense.operators.broadcast import broadcast_if_small

NUM_WORDS = 10_000
OOV_ID = 1
PAD_ID = 0
FIRST_WORD_ID = 2
MAX_LEN = 120

# First appearance is packed into one exact number, key * 2^31 + position,
# so the word counts stay a hash aggregate.
_POSITION_SPAN = 2**31


def fit_vocabulary(tokens: DataFrame, key: str = "review_id", num_words: int = NUM_WORDS) -> DataFrame:
    """Rank words by count (descending) then first appearance; keep ids below ``num_words``.

    ``tokens`` holds ``key`` and an array column ``tokens``.  Counts use whole
    texts.  The count is a hash aggregate with map-side combine, so very
    frequent words never gather in one task; the top-k is a bounded
    ``TakeOrderedAndProject``.
    """
    exploded = tokens.select(key, F.posexplode("tokens").alias("pos", "word"))
    first_seen = F.col(key).cast("decimal(20,0)") * F.lit(_POSITION_SPAN) + F.col("pos")
    counts = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min(first_seen).alias("first_seen"))
    keep = num_words - FIRST_WORD_ID
    order = (F.col("n").desc(), F.col("first_seen").asc())
    top = counts.orderBy(*order).limit(max(keep, 0))
    # ``top`` holds at most num_words - 2 rows; numbering them in one window is bounded.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select("word", (rank + FIRST_WORD_ID - 1).cast("int").alias("token_id"), "n")


def checked_vocabulary(vocabulary: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    """A vocabulary table hinted for broadcast once it is known to hold at most ``num_words`` rows."""
    return broadcast_if_small(vocabulary.select("word", "token_id"), num_words)


def encode_tokens(
    tokens: DataFrame,
    vocabulary: DataFrame,
    key: str = "review_id",
    max_len: int | None = None,
    out: str = "ids",
) -> DataFrame:
    """Replace each token by its id (``OOV_ID`` when unknown), keeping order.

    With ``max_len`` only the first ``max_len`` tokens are encoded, which is
    all that padding keeps.  The regrouping by ``key`` reuses the input's
    partitioning when it is already hash-partitioned on the key.
    """
    toks = F.col("tokens") if max_len is None else F.slice("tokens", 1, max_len)
    exploded = tokens.select(key, F.posexplode_outer(toks).alias("pos", "word"))
    vocab = checked_vocabulary(vocabulary)
    joined = exploded.join(vocab, "word", "left")
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", F.coalesce("token_id", F.lit(OOV_ID)).alias("id")))
    grouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return grouped.select(key, F.transform("_entries", lambda e: e["id"]).cast("array<int>").alias(out))


def pad(ids: Column, max_len: int = MAX_LEN) -> Column:
    """Keep the first ``max_len`` ids and pad with zeros at the end."""
    return F.slice(F.concat(ids, F.array_repeat(F.lit(PAD_ID), max_len)), 1, max_len).cast("array<int>")
