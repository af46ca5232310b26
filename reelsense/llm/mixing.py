"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words.  Whole copies of the source that fit
into the target are certain.  The rest is a sample of its documents: each
document draws a random number, its odds are divided by the odds of inclusion,
which grow with the document's size, and the lowest results are taken until the
words reach the target.  Draws are hashes, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus, small_side

WEIGHTS = (5, 2, 1)
SHARE_PCT = 150
MOST_COPIES = 2
_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the document and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.struct("doc_id", "text")), 11)
    return (bits.cast("double") + 0.5) / float(2**53)


def source_targets(totals: DataFrame, weights: Sequence[int], share_pct: int, most_copies: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn.  A target
    ends at ``most_copies`` times the source; what it would have had beyond
    that goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    rows = rows.withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share_pct / 100.0
    before = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (budget - before) / open_weight)
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", "documents", target.alias("target"))


def mixing_plan(rows: DataFrame, weights: Sequence[int], share_pct: int, most_copies: int) -> DataFrame:
    """Per source: its target, the certain ``whole`` copies, and the rank up to which documents get one more.

    ``rows`` has ``source``, ``size`` and ``rank``.  Sizes are first summed in
    bins of rank; only the bin in which the target falls is put in order, so
    no task orders a whole source.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    plan = source_targets(totals, weights, share_pct, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    plan = small_side(plan.withColumn("key", F.xxhash64(F.struct("source"))))

    scaled = F.col("rank") * F.col("source_size") / F.col("documents")
    sampled = (
        rows.where("rank IS NOT NULL")
        .withColumn("key", F.xxhash64(F.struct("source")))
        .join(plan.select("key", "source_size", "documents", "rest").where("rest > 0"), "key")
        .select("key", "size", "rank", "rest", F.floor(scaled / (scaled + 1) * _BINS).alias("bin"))
    )
    in_bins = sampled.groupBy("key", "rest", "bin").agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("key").orderBy("bin"))
    last = (
        in_bins.withColumn("up_to", up_to)
        .where("up_to >= rest")
        .groupBy("key")
        .agg(F.min(F.struct("bin", (F.col("up_to") - F.col("words")).alias("before"))).alias("at"))
        .select("key", "at.bin", "at.before")
    )
    one_by_one = Window.partitionBy("key").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    miss = F.abs(F.col("before") + F.sum("size").over(one_by_one) - F.col("rest"))
    cuts = (
        sampled.join(F.broadcast(last), ["key", "bin"])
        .withColumn("miss", miss)
        .groupBy("key")
        .agg(
            F.min(F.struct("miss", "rank")).alias("best"),
            F.min(F.struct("rank", F.abs(F.col("before") - F.col("rest")).alias("miss"))).alias("first"),
        )
        .select(
            "key",
            F.when(F.col("first.miss") < F.col("best.miss"), F.col("first.rank") * (1 - 2.0**-52))
            .otherwise(F.col("best.rank"))
            .alias("cut"),
        )
    )
    no_cut = F.when(F.col("rest") > 0, F.lit(float("inf"))).otherwise(F.lit(-1.0))
    return small_side(plan.join(cuts, "key", "left").withColumn("cut", F.coalesce("cut", no_cut)).drop("source"))


def _measured(docs: DataFrame, seed: int, *columns: Column) -> DataFrame:
    """``columns`` with each document's source, size and rank: random odds over odds of inclusion."""
    draw = _draw(seed)
    rows = docs.select(*columns, "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    rank = F.when(F.col("size") > 0, F.col("draw") / ((1 - F.col("draw")) * F.col("size")))
    return rows.withColumn("rank", rank).drop("draw")


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.col("whole") + F.coalesce((F.col("rank") <= F.col("cut")).cast("int"), F.lit(0))
    return rows.withColumn("key", F.xxhash64(F.struct("source"))).join(plan, "key").withColumn("copies", copies)


def source_mix_report(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes of it.

    A null text has size 0.  Null sources are one source.  Repeated rows are
    taken or left together.  An empty table gives no rows.
    """
    rows = _measured(docs, seed, F.col("doc_id")).checkpoint(eager=True)
    mixed = _with_copies(rows, mixing_plan(rows, WEIGHTS, SHARE_PCT, MOST_COPIES))
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share_pct: int = SHARE_PCT,
    most_copies: int = MOST_COPIES,
    seed: int = 1,
) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns it came with."""
    rows = _measured(docs, seed).checkpoint(eager=True)
    plan = mixing_plan(rows, weights, share_pct, most_copies)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    mixed = _with_copies(_measured(docs, seed, whole), plan).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each row of ``documents``."""
    return source_mix_report(read_corpus(spark, data_dir, "documents"))
