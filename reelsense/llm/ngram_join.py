"""Near-duplicate documents: a similarity join on word n-grams.

The distinct n-grams of a text form its set; :mod:`reelsense.llm.set_join`
links the sets that are similar enough, and documents reachable over links
form a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm import set_join
from reelsense.llm.common import read_corpus, row_keys, small_batches, small_side
from reelsense.llm.components import connected_components
from reelsense.llm.wordscan import WHITESPACE, find_words, fold_ascii, mix, ngram_hashes, text_chunks, word_mask

PROBE_PCT = 30
_SEEN = 200_000


def gram_sets(column: pa.Array, ngram: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each text in order: a 64-bit id of its set of n-grams, the set's size, and its sorted hashes."""
    is_word = word_mask(WHITESPACE)
    for _, _, data, offsets in text_chunks(column):
        hashes, first = ngram_hashes(find_words(fold_ascii(data), offsets, is_word), ngram)
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            grams = np.unique(hashes[lo:hi])
            digest = mix(np.array([np.sum(mix(grams), dtype=np.uint64) + np.uint64(len(grams))]))
            yield int(digest.view(np.int64)[0]), len(grams), grams


def _ids(ngram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, n) for i, n, _ in gram_sets(batch["text"], ngram)]
            columns = [batch[name] for name in ("doc_id", "key_a", "key_b")]
            yield pa.record_batch(
                [*columns, pa.array([n for _, n in found], pa.int64()), pa.array([i for i, _ in found], pa.int64())],
                names=["doc_id", "key_a", "key_b", "n_shingles", "set_id"],
            )

    return run


def _sets(ngram: int, probe_pct: int | None) -> Callable:
    """Each set once for every few copies of it that a task reads: its probe tokens, or all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            ids, sizes, values = [], [], []
            for set_id, size, grams in gram_sets(batch["text"], ngram):
                if not size or set_id in seen:
                    continue
                if len(seen) >= _SEEN:
                    seen.clear()
                seen.add(set_id)
                ids.append(set_id)
                sizes.append(size)
                values.append(grams.tobytes() if probe_pct is None else grams[: set_join.probe_count(size, probe_pct)])
            if probe_pct is None:
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(values, pa.binary())], names=["set_id", "size", "tokens"])
            else:
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
                flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
                probes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), probes], names=["set_id", "size", "probe"])

    return run


def near_duplicate_groups(docs: DataFrame, least_pct: int = 80, ngram: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``root``, ``key_a``, ``key_b``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``ngram``-word shingles is at least ``least_pct`` per cent; ``component_id``
    is the least ``doc_id`` reachable over links.  Words are separated by white
    space and A-Z count as a-z.  A text of fewer words has one shingle, the
    whole sequence.  A null or blank text has none and is linked with nothing.
    Repeated rows are copies of each other; a group whose ids are all null has
    a null id.  ``root`` tells groups apart in any case, and is null for a text
    without words.  Columns other than ``doc_id`` and ``text`` are not looked at.
    The keys identify the row, see :func:`reelsense.llm.common.row_keys`.
    """
    key_a, key_b = row_keys()
    keyed = docs.select("doc_id", "text", key_a.alias("key_a"), key_b.alias("key_b"))
    rows = keyed.mapInArrow(
        _ids(ngram), "doc_id long, key_a long, key_b int, n_shingles long, set_id long"
    ).checkpoint(eager=True)
    texts = docs.select("text")
    members = set_join.families(
        texts.mapInArrow(_sets(ngram, PROBE_PCT), set_join.PROBE_SCHEMA), least_pct, PROBE_PCT
    ).checkpoint(eager=True)
    links = set_join.compare_families(
        texts.mapInArrow(_sets(ngram, None), set_join.SET_SCHEMA), members, least_pct, set_join.spanning_links
    )
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    firsts = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = firsts.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = classes.join(least, "root").select("set_id", "component_id", "root")
    linked = F.col("n_shingles") > 0
    return rows.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "root", "key_a", "key_b",
    )


def keep_one_per_group(docs: DataFrame, least_pct: int = 80, ngram: int = 5) -> DataFrame:
    """The documents, with one of each group of near duplicates: that of the least ``doc_id``.

    Columns stay as they are.  Of repeated rows, and of texts of a group that
    share the least id, one stays.  Documents without words are in no group and all stay.
    """
    groups = near_duplicate_groups(docs, least_pct, ngram).where("n_shingles > 0").checkpoint(eager=True)
    keepers = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")).alias("keeper"), F.count(F.lit(1)).alias("n")
    )
    kept = keepers.select("keeper.key_a", "keeper.key_b", F.lit(True).alias("kept"))
    rows = groups.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("copies")).join(kept, ["key_a", "key_b"], "left")
    marked = small_side(rows.where("kept IS NULL OR copies > 1"))
    key_a, key_b = row_keys()
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), key_a.alias("key_a"), key_b.alias("key_b"))
    found = keyed.join(marked, ["key_a", "key_b"], "left")
    once = found.where("copies IS NULL").select("doc")
    repeated = found.where("kept AND copies > 1").groupBy("key_a", "key_b").agg(F.first("doc").alias("doc")).select("doc")
    return once.unionByName(repeated).select("doc.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 per cent of their four-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicate_groups(docs, least_pct=85, ngram=4).drop("root", "key_a", "key_b")
