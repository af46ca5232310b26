"""Alignment of the tokens that two tokenizers make of the same texts.

Every text is tokenised whole by both.  Where tokens of both end at one byte
and a space-marked token follows in both, the text is parted into windows.
Words repeat, so windows do too: the alignment within a window is worked out
once for each pair of id tuples, and looked up from then on.

Two passes go over the texts.  The first counts how often each pair of ids
overlaps in the corpus, the second judges each text's links by those counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus, small_batches
from reelsense.llm.store import open_store, write_file
from reelsense.llm.text_encoder import byte_level_encoder, gather, piece_encoder
from reelsense.llm.wordscan import mix, text_chunks
from reelsense.session import fresh_path

PAIR_SCHEMA = "pair long, n long"
SLICE_PAIRS = 1_000_000
_KNOWN_WINDOWS = 300_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _cuts(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; an empty run gives 0."""
    return np.diff(np.append(0, np.cumsum(values))[_cuts(sizes)])


class _IdTexts:
    """Decimal ids, each followed by one of the separators that a list of groups needs."""

    def __init__(self, n: int):
        texts = [f"{i}{mark}".encode() for mark in ",|;" for i in range(n)]
        self.n, self.sizes = n, np.array([len(x) for x in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(texts), np.uint8)

    def join(self, ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = ids + marks * self.n
        return gather(self.pool, self.starts[at], self.sizes[at]), self.sizes[at]


@dataclass
class Aligned:
    """A run of texts: for each its row, token counts and number of windows, and all windows' entries in the memo."""

    rows: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_windows: np.ndarray
    entries: np.ndarray


class WindowMemo:
    """What is known of each window: its groups as text, how many there are, and its links ``a << 32 | b``."""

    def __init__(self, byte_file: str, piece_file: str):
        self.coder_a, bytes_a = byte_level_encoder(byte_file, plain_specials=True)
        self.coder_b, bytes_b = piece_encoder(piece_file)
        self.length_a, self.length_b = (np.array([len(x) for x in known]) for known in (bytes_a, bytes_b))
        self.id_texts = _IdTexts(max(len(bytes_a), len(bytes_b)))
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[bytes] = []
        self.n_groups, self.n_links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int64)

    def _learn(self, a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> None:
        """Align new windows, given by their ids one after the other and the number in each."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        a_ends, b_ends = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        first = np.searchsorted(b_ends, a_ends - self.length_a[a], side="right")
        each = np.searchsorted(b_ends, a_ends, side="left") - first + 1
        self.links = np.concatenate([self.links, np.repeat(a << 32, each) | gather(b, first, each)])
        self.n_links = np.concatenate([self.n_links, _sums(each, a_sizes)])
        self.n_groups = np.concatenate([self.n_groups, _sums(a_last, a_sizes)])
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        marks = np.concatenate([a_last, 2 * b_last])[order]
        text, sizes = self.id_texts.join(np.concatenate([a, b])[order], marks)
        ends = np.cumsum(sizes)[np.cumsum(a_sizes + b_sizes) - 1].tolist()
        text = text.tobytes()
        self.groups.extend(text[i : j - 1] for i, j in zip([0, *ends[:-1]], ends, strict=True))

    def _entries(self, a: np.ndarray, a_cuts: np.ndarray, b: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """The memo's entry of each window; ``cuts`` tell where a window's ids begin."""
        digest = np.zeros(len(a_cuts) - 1, np.uint64)
        for ids, cuts in ((a, a_cuts), (b, b_cuts)):
            place = np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))
            digest = mix(digest + np.add.reduceat(mix(ids + place.astype(np.uint64) * _STEP), cuts[:-1]))
        _, first, window = np.unique(digest, return_index=True, return_inverse=True)
        a_raw, b_raw = a.tobytes(), b.tobytes()
        found, new = [], []
        spans = zip(*[(4 * cuts[first + k]).tolist() for cuts in (a_cuts, b_cuts) for k in (0, 1)], strict=True)
        for i, (a0, a1, b0, b1) in enumerate(spans):
            key = a_raw[a0:a1], b_raw[b0:b1]
            entry = self.known.setdefault(key, len(self.known))
            if entry == len(self.groups) + len(new):
                new.append(i)
            found.append(entry)
        if new:
            at = first[new]
            a_sizes, b_sizes = np.diff(a_cuts)[at], np.diff(b_cuts)[at]
            self._learn(gather(a, a_cuts[at], a_sizes), a_sizes, gather(b, b_cuts[at], b_sizes), b_sizes)
        return np.array(found, np.int64)[window]

    def align(self, column: pa.Array) -> Iterator[Aligned]:
        """Align the texts of a column; texts without tokens are left out."""
        for row, _, data, offsets in text_chunks(column):
            texts = np.flatnonzero(np.diff(offsets))
            sizes = np.diff(offsets)[texts]
            data, offsets = np.insert(data, offsets[texts], 32), _cuts(sizes + 1)
            b, n_b, changed = self.coder_b.encode(data, offsets)
            if changed.any():
                texts, sizes = texts[~changed], np.diff(offsets)[~changed]
                data, offsets = gather(data, offsets[:-1][~changed], sizes), _cuts(sizes)
                b, n_b, _ = self.coder_b.encode(data, offsets)
            if not len(texts):
                continue
            a, n_a, _ = self.coder_a.encode(data, offsets)
            a_ends, b_ends = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
            anchor = np.append(data == 32, True)
            for ends in (a_ends, b_ends):
                here = np.zeros(len(anchor), bool)
                here[ends] = True
                anchor &= here
            a_cuts, b_cuts = (np.append(0, np.flatnonzero(anchor[ends]) + 1) for ends in (a_ends, b_ends))
            n_windows = np.diff(np.searchsorted(np.flatnonzero(anchor), offsets, side="right"))
            yield Aligned(row + texts, n_a, n_b, n_windows, self._entries(a, a_cuts, b, b_cuts))


def _count_pairs(memo: WindowMemo, times: np.ndarray) -> pa.RecordBatch:
    pairs, place = np.unique(memo.links, return_inverse=True)
    n = np.bincount(place, weights=np.repeat(times, memo.n_links), minlength=len(pairs)).astype(np.int64)
    return pa.record_batch([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def linked_pairs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How many links of the corpus hold each pair of ids: ``pair`` (``a * 2**32 + b``) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WindowMemo(byte_file, piece_file)
        times = np.zeros(0, np.int64)
        for batch in batches:
            for run in memo.align(batch["text"]):
                found = np.bincount(run.entries, minlength=len(memo.groups))
                found[: len(times)] += times
                times = found
                if len(times) > _KNOWN_WINDOWS:
                    yield _count_pairs(memo, times)
                    memo.forget()
                    times = np.zeros(0, np.int64)
        yield _count_pairs(memo, times)

    return docs.select("text").mapInArrow(count, PAIR_SCHEMA).groupBy("pair").agg(F.sum("n").alias("n"))


def _write_slices(pairs: DataFrame, folder: str) -> list[str]:
    """Write pairs, counts and whether a count is its B id's highest to files of about a million pairs each."""
    pairs = pairs.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    judged = pairs.join(pairs.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema({"pair": pa.int64(), "n": pa.int64(), "best": pa.bool_()})).sort_by("pair")
        parts = [np.array([len(table)], "<i8"), table["pair"].to_numpy(), table["n"].to_numpy(), table["best"].to_numpy()]
        name = write_file(folder, f"pairs-{TaskContext.get().partitionId():06d}", [x.tobytes() for x in parts])
        yield pa.record_batch([pa.array([name])], names=["file"])

    slices = judged.repartition(max(1, -(-pairs.count() // SLICE_PAIRS)))
    return [row.file for row in slices.mapInArrow(write, "file string").collect()]


def _judge(files: list[str], links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each link's count in the corpus, and whether it is the highest of its B id; one file is held at a time."""
    pairs, place = np.unique(links, return_inverse=True)
    counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    for file in files if len(pairs) else []:
        store, path = open_store(file)
        with store.open_input_stream(path, compression=None) as source:
            raw = source.read()
        n = int(np.frombuffer(raw, "<i8", 1)[0])
        if n:
            keys = np.frombuffer(raw, np.int64, n, 8)
            at = np.minimum(np.searchsorted(keys, pairs), n - 1)
            here = keys[at] == pairs
            counts[here] = np.frombuffer(raw, np.int64, n, 8 + 8 * n)[at[here]]
            best[here] = np.frombuffer(raw, bool, n, 8 + 16 * n)[at[here]]
    return counts[place], best[place]


DIGEST_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document: how its byte-level tokens (A) and its sentencepiece tokens (B) fit together.

    Both encode a space and the text; strings of special tokens are plain text.
    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the parts between places
    where tokens of both end, ``n_links`` the pairs of tokens with overlapping
    bytes.  A link's count is the number of links of the corpus with the same
    two ids: ``count_sum`` adds these up, and ``n_best`` counts the links that
    have the highest count of their B id.  ``groups_sha256`` is a hash of the
    groups, written ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty, or changed by B's normalisation has no tokens:
    all its counts are 0 and the hash is an empty string.  Repeated rows are
    each counted.  Columns other than ``doc_id`` and ``text`` are not looked at.
    """
    files = _write_slices(
        linked_pairs(docs, byte_file, piece_file).checkpoint(eager=True), fresh_path(docs.sparkSession, "linked_pairs")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WindowMemo(byte_file, piece_file)
        entry_sum, entry_best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in small_batches(batches):
            known = int(memo.n_links[: len(entry_sum)].sum())
            runs = list(memo.align(batch["text"]))
            counts, best = _judge(files, memo.links[known:])
            sizes = memo.n_links[len(entry_sum) :]
            entry_sum = np.concatenate([entry_sum, _sums(counts, sizes)])
            entry_best = np.concatenate([entry_best, _sums(best, sizes)])
            out = np.zeros((6, len(batch)), np.int64)
            hashes = [""] * len(batch)
            for run in runs:
                out[0, run.rows], out[1, run.rows] = run.n_a, run.n_b
                for k, values in enumerate((memo.n_groups, memo.n_links, entry_best, entry_sum)):
                    out[2 + k, run.rows] = _sums(values[run.entries], run.n_windows)
                texts = [memo.groups[i] for i in run.entries.tolist()]
                ends = np.cumsum(run.n_windows)
                for row, i, j in zip(run.rows.tolist(), (ends - run.n_windows).tolist(), ends.tolist(), strict=True):
                    hashes[row] = hashlib.sha256(b";".join(texts[i:j])).hexdigest()
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, out), pa.array(hashes, pa.string())], names=names)
            if len(memo.groups) > _KNOWN_WINDOWS:
                memo.forget()
                entry_sum, entry_best = np.zeros(0, np.int64), np.zeros(0, np.int64)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, DIGEST_SCHEMA)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every text of ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, data_dir, "documents")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
