"""Hard negatives: vectors of another label that come close to an anchor, but not as close as its positives.

Inner products are searched with coordinate pruning.  Vectors are ordered by
length and kept in buckets; a bucket holds, for each coordinate, its vectors in
the order of their value there.  An anchor goes through the buckets from the
longest vectors on.  Its worst accepted score so far gives a bound:

* A bucket whose longest vector can't reach it ends the search.
* For the anchor's focus coordinates, its largest ones, the bound limits the
  values that a vector may have.  Each range is found by binary search, and the
  vectors in all ranges are the candidates, whose scores are then computed.

Where even the narrowest range of an anchor holds much of a bucket, pruning
costs more than it saves, so the bucket is scored as a whole.  Tasks take
anchors in blocks and read one bucket at a time from the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsense.llm.store import open_store, write_file
from reelsense.session import fresh_path

BUCKET = 4096
ANCHORS = 256
FOCUS = 4
PRUNED_SHARE = 0.25
MINED_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)
_NONE = np.iinfo(np.int64).min


@dataclass
class Bucket:
    """Vectors of similar length: a row of whole numbers each, and for each coordinate the rows in ascending order."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    order: np.ndarray
    values: np.ndarray

    @property
    def longest(self) -> float:
        return float(self.lengths[0])

    def pack(self) -> pa.RecordBatch:
        parts = [self.ids, self.labels, self.codes, self.lengths, self.order]
        return pa.record_batch([pa.array([x.tobytes()], pa.large_binary()) for x in parts], names=["ids", "labels", "codes", "lengths", "order"])


def _bucket(ids: np.ndarray, labels: np.ndarray, codes: np.ndarray) -> Bucket:
    lengths = np.sqrt((codes**2).sum(axis=1))
    place = np.lexsort((ids, -lengths))
    ids, labels, codes, lengths = ids[place], labels[place], codes[place], lengths[place]
    order = np.argsort(codes, axis=0, kind="stable").T
    return Bucket(ids, labels, codes, lengths, order.astype(np.uint16), np.take_along_axis(codes.T, order, axis=1))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, with zeros behind those of fewer than ``width`` coordinates."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def write_buckets(vectors: DataFrame, width: int, folder: str) -> list[str]:
    """Write all vectors (``vec_id``, ``label``, ``codes``) to files of buckets, and list the files, longest vectors first."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[bytes]:
            for batch in batches:
                for at in range(0, len(batch), BUCKET):
                    part = batch.slice(at, BUCKET)
                    found = _bucket(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["codes"], width))
                    body = found.pack().serialize().to_pybytes()
                    yield len(body).to_bytes(8, "little") + body

        place = TaskContext.get().partitionId()
        name = write_file(folder, f"part-{place:06d}.vectors", parts())
        yield pa.record_batch([pa.array([place]), pa.array([name])], names=["place", "file"])

    squares = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x * x)
    by_length = vectors.withColumn("size", squares).repartitionByRange(F.desc("size"), "vec_id").sortWithinPartitions(F.desc("size"), "vec_id")
    files = by_length.select("vec_id", "label", "codes").mapInArrow(write, "place long, file string").collect()
    return [row.file for row in sorted(files)]


def read_buckets(files: list[str], width: int) -> Iterator[Bucket]:
    schema = pa.schema({name: pa.large_binary() for name in ("ids", "labels", "codes", "lengths", "order")})
    for file in files:
        store, path = open_store(file)
        with store.open_input_stream(path, compression=None) as source:
            while head := source.read(8):
                row = pa.ipc.read_record_batch(pa.py_buffer(source.read(int.from_bytes(head, "little"))), schema)
                ids, labels, codes, lengths, order = (
                    np.frombuffer(row[name][0].as_buffer(), kind)
                    for name, kind in zip(schema.names, ("i8", "i8", "f8", "f8", "u2"), strict=True)
                )
                codes, order = codes.reshape(len(ids), width), order.reshape(width, len(ids))
                yield Bucket(ids, labels, codes, lengths, order, np.take_along_axis(codes.T, order.astype(np.int64), axis=1))


def _candidates(bucket: Bucket, anchor: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray | None:
    """Rows that may score ``least`` or more with an anchor, or None where the ranges are too wide to be of use.

    If the angle's cosine is at least c, the other vector's share in direction
    of a coordinate differs from c times the anchor's by no more than
    ``sqrt((1 - c^2) (1 - share^2))``.
    """
    cosine = least / (length * bucket.longest)
    if cosine <= 0:
        return None
    cosine = min(cosine, 1.0)
    ranges = []
    for f in focus.tolist():
        share = anchor[f] / length
        spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - share**2))) + 1e-9
        low = -1.0 if share <= -cosine else share * cosine - spread
        high = 1.0 if share >= cosine else share * cosine + spread
        low *= bucket.longest if low < 0 else bucket.lengths[-1]
        high *= bucket.longest if high > 0 else bucket.lengths[-1]
        begin, end = np.searchsorted(bucket.values[f], (low - 1e-6, high + 1e-6))
        ranges.append((end - begin, bucket.order[f, begin:end]))
    ranges.sort(key=lambda x: x[0])
    if ranges[0][0] > PRUNED_SHARE * len(bucket.ids):
        return None
    found = ranges[0][1]
    for _, rows in ranges[1:]:
        found = np.intersect1d(found, rows, assume_unique=True)
    return found


class _Best:
    """The ``most`` highest scores seen, ties by smaller id."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a vector must score to be of use."""
        return int(self.scores[-1]) if len(self.scores) == self.most else _NONE

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
            place = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[place], ids[place]


class Anchor:
    """An anchor, its positives, and for each of these its negatives, as far as the search has come."""

    def __init__(self, vec_id: int, label: int, codes: np.ndarray, positives: int):
        self.id, self.label, self.codes = vec_id, label, codes
        self.length = float(np.sqrt((codes**2).sum()))
        self.focus = np.argsort(-np.abs(codes), kind="stable")[:FOCUS]
        self.positives = _Best(positives)
        self.negatives: list[tuple[int, int, _Best]] = []

    def start_negatives(self, low_pct: int, high_pct: int, negatives: int) -> None:
        for score in self.positives.scores.tolist():
            low, high = -(-low_pct * score // 100), high_pct * score // 100
            self.negatives.append((low, high, _Best(negatives)))

    def least(self, mining: bool) -> float:
        """The lowest score that is still of use, or infinity if none is."""
        if not mining:
            return self.positives.least
        return min((max(low, best.least) for low, high, best in self.negatives if low <= high), default=np.inf)

    def add(self, mining: bool, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        if not mining:
            wanted = (labels == self.label) & (ids != self.id) & (scores >= self.positives.least)
            self.positives.add(scores[wanted], ids[wanted])
            return
        wanted = (labels != self.label) & (scores >= self.least(True))
        scores, ids = scores[wanted], ids[wanted]
        for low, high, best in self.negatives:
            here = (scores >= max(low, best.least)) & (scores <= high)
            best.add(scores[here], ids[here])


def _bound(length: float, bucket: Bucket) -> float:
    """What no score, no part of one and no coordinate exceeds."""
    return max(1.0, length) * max(1.0, bucket.longest) + 1


def _exact(codes: np.ndarray, others: np.ndarray, bound: float) -> np.ndarray:
    """Inner products as 64-bit integers, in the cheapest arithmetic that can't round numbers up to ``bound``."""
    if bound >= 2**63:
        raise ValueError("inner products don't fit into 64 bits")
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return (codes.astype(kind) @ others.astype(kind)).astype(np.int64)


def search(anchors: list[Anchor], buckets: Iterator[Bucket], mining: bool) -> None:
    """Take all anchors of a block through the buckets."""
    for bucket in buckets:
        open_ = [a for a in anchors if a.least(mining) <= a.length * bucket.longest + 1e-6]
        if not open_:
            return
        whole = []
        for a in open_:
            rows = _candidates(bucket, a.codes, a.length, a.focus, a.least(mining)) if a.length and bucket.longest else None
            if rows is None:
                whole.append(a)
            elif len(rows):
                a.add(mining, _exact(bucket.codes[rows], a.codes, _bound(a.length, bucket)), bucket.ids[rows], bucket.labels[rows])
        if whole:
            scores = _exact(np.stack([a.codes for a in whole]), bucket.codes.T, _bound(max(a.length for a in whole), bucket))
            for a, own in zip(whole, scores, strict=True):
                a.add(mining, own, bucket.ids, bucket.labels)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_pct: int = 30,
    high_pct: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels within a band below it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  A coordinate x
    counts as the whole number ``floor(scale * x)``, and a score is an inner
    product of such vectors, so results are exact.  An anchor's positives are
    the first ``positives`` other vectors of its label.  Negatives of one score
    between ``low_pct`` and ``high_pct`` per cent of its score.  Ties go to the
    smaller id.  Returns :data:`MINED_SCHEMA`; a positive without a negative
    has no row.

    Rows with a null id, label, vector or coordinate, or one that is not
    finite, take no part.  A vector of fewer coordinates than others has zeros
    behind its own.  Repeated rows of an id other than the anchor's are vectors
    of their own, and repeated anchors count once.  Scores beyond 64 bits are
    an error.  Other columns are not looked at.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), is_anchor.alias("is_anchor"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("codes"),
        )
    )
    counts = usable.agg(F.max(F.size("codes")).alias("width"), F.count_if("is_anchor").alias("anchors")).first()
    spark = vectors.sparkSession
    if not counts.anchors:
        return spark.createDataFrame([], MINED_SCHEMA)
    width = max(1, counts.width)
    files = write_buckets(usable.drop("is_anchor"), width, fresh_path(spark, "vector_buckets"))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ANCHORS) for b in batches for i in range(0, len(b), ANCHORS)):
            codes = _matrix(batch["codes"], width)
            block = [Anchor(*known, own, positives) for *known, own in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), codes, strict=True)]
            search(block, read_buckets(files, width), mining=False)
            for anchor in block:
                anchor.start_negatives(low_pct, high_pct, negatives)
            search(block, read_buckets(files, width), mining=True)
            rows = [
                (a.id, positive, rank, negative, score, own)
                for a in block
                for positive, score, (_, _, best) in zip(a.positives.ids.tolist(), a.positives.scores.tolist(), a.negatives, strict=True)
                for rank, (negative, own) in enumerate(zip(best.ids.tolist(), best.scores.tolist(), strict=True), 1)
            ]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in MINED_SCHEMA.split(", ")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)

    tasks = max(-(-counts.anchors // ANCHORS), min(counts.anchors, spark.sparkContext.defaultParallelism))
    anchors = usable.where("is_anchor").drop("is_anchor").dropDuplicates()
    return anchors.repartition(tasks, "vec_id").mapInArrow(mine, MINED_SCHEMA)
