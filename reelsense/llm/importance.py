"""Select documents that resemble a target set: importance resampling on hashed n-grams.

Two bag-of-n-grams models are counted, one over the target documents and one
over all of them.  A document's importance is the ratio of its probabilities
under the two.  Gumbel noise on the logarithm makes the top k a sample without
replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus, small_side
from reelsense.llm.wordscan import WHITESPACE, find_words, fold_ascii, ngram_hashes, text_chunks, word_mask

BUCKETS = 50_000
_SMOOTHING = 1.0
_BINS_PER_UNIT = 64


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and word pairs, and the text that each belongs to."""
    words = find_words(fold_ascii(data), offsets, word_mask(WHITESPACE))
    pairs, first = ngram_hashes(words, 2)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    grams = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate([words.text, owner])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one task has counted: for each bucket, uses in all texts and in target texts."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        target = batch["target"].to_numpy(zero_copy_only=False).astype(bool)
        for lo, hi, data, offsets in text_chunks(batch["text"]):
            buckets, owner = _buckets(data, offsets)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[target[lo:hi][owner]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.record_batch([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["bucket", "uses", "target_uses"])


def _weigh(ratios: np.ndarray, columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(len(batch))
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                buckets, owner = _buckets(data, offsets)
                sums[lo:hi] = np.bincount(owner, weights=ratios[buckets], minlength=hi - lo)
            yield pa.record_batch([*[batch[c] for c in columns], pa.array(sums)], names=[*columns, "log_weight"])

    return run


def importance_weights(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``draw`` and ``log_weight`` of every row: log of target over raw probability of its n-grams.

    ``target_ids`` has the ``doc_id`` of the target documents.  A null or empty
    text has weight 0, as every text has without a target.
    """
    target = small_side(target_ids.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("target", F.lit(True)))
    marked = docs.select("doc_id", "text").join(target, "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    parts = marked.mapInArrow(_count, "bucket long, uses long, target_uses long")
    rows = parts.groupBy("bucket").agg(F.sum("uses"), F.sum("target_uses")).collect()
    counts = np.full((2, BUCKETS), _SMOOTHING)
    for bucket, uses, target_uses in rows:
        counts[:, bucket] += uses, target_uses
    raw, wanted = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    ratios = wanted - raw if any(r[2] for r in rows) else np.zeros(BUCKETS)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(3), F.struct("doc_id", "text")), 11).cast("double") + 0.5) / float(2**53)
    return docs.select("doc_id", draw.alias("draw"), "text").mapInArrow(
        _weigh(ratios, ["doc_id", "draw"]), "doc_id long, draw double, log_weight double"
    )


def sample_by_importance(weights: DataFrame, k: int) -> DataFrame:
    """Add ``selected``: whether a row is among the ``k`` of the largest log weight plus Gumbel noise.

    Rows are first counted in bins of that key; only the bin in which the k-th
    falls is put in order.  Ties go to the lower ``doc_id``; rows equal in id
    and key, which are repeated rows, are selected together.
    """
    keyed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log("draw")))
    keyed = keyed.withColumn("bin", F.floor(F.col("key") * _BINS_PER_UNIT)).drop("draw").checkpoint(eager=True)
    down = Window.orderBy(F.desc("bin"))
    bins = keyed.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).withColumn("up_to", F.sum("n").over(down))
    edge = bins.where(F.col("up_to") >= k).orderBy(F.desc("bin")).first()
    if edge is None or k <= 0:
        return keyed.withColumn("selected", F.lit(k > 0)).drop("bin")
    place = F.struct((-F.col("key")).alias("key"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"))
    room = k - (edge["up_to"] - edge["n"])
    at_edge = keyed.where(F.col("bin") == edge["bin"]).select(place.alias("place")).orderBy("place").limit(room)
    last = at_edge.agg(F.max("place").alias("last")).first()["last"]
    within = place <= F.struct(F.lit(last["key"]).alias("key"), F.lit(last["doc_id"]).cast("long").alias("doc_id"))
    return keyed.withColumn("selected", (F.col("bin") > edge["bin"]) | (F.col("bin") == edge["bin"]) & within).drop("bin")


def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many ``documents`` as the labels say are good, in proportion to their likeness to good ones."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0] or 0.0
    weights = importance_weights(docs, labels.where(good))
    return sample_by_importance(weights, round(share * docs.count()))
