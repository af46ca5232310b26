"""Packing of tokenised documents into sequences of a fixed length, with as few sequences as possible.

A grouping genetic algorithm looks for packings.  Its genes are whole
sequences: a child takes well-filled sequences of one parent, drops those of
the other parent that share a document with them, exchanges documents where a
displaced one fills a sequence better, and best-fits the rest.  Documents are dealt to islands of bounded size, each of which
evolves a population in a task of its own.

After each round, well-filled sequences are final.  Documents of the others
move on to the fewer islands of the next round, and each island's elite, its
fullest sequences, migrates with them.  As islands hold different documents, a
migrant is the list of its documents' lengths; an island takes it up by filling
a sequence with documents of its own of these lengths.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus
from reelsense.llm.text_encoder import byte_level_encoder
from reelsense.llm.wordscan import text_chunks

CAPACITY = 2048
END_OF_TEXT = 0
ISLAND_SEQUENCES = 512
ROUNDS = 4
ELITE = 8
POPULATION = 6
GENERATIONS = 40
_PATIENCE = 8
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE = ("doc_id", "piece", "start", "length", "ids_crc32")


def text_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """The token ids of each text and an end id, cut into pieces of ``capacity``; the first one takes what is left over.

    Has :data:`PIECE_SCHEMA`.  A null text is empty and has the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = byte_level_encoder(tokenizer_file)
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                ids, counts, _ = encoder.encode(data, offsets)
                raw = memoryview(np.insert(ids, np.cumsum(counts), end_id).astype("<u4")).cast("B")
                sizes = counts + 1
                n_pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(hi - lo), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = sizes - (n_pieces - 1) * capacity
                start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[doc])
                at = (np.cumsum(sizes) - sizes)[doc] + start
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                columns = [batch["doc_id"].take(pa.array(lo + doc)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length))]
                yield pa.record_batch([*columns, pa.array(sums, pa.int64())], names=list(_PIECE))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


class Packing:
    """Sequences as lists of documents, with the room that each has left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def add(self, docs: list[int]) -> None:
        self.bins.append(docs)
        self.room.append(self.capacity - sum([self.lengths[i] for i in docs]))

    def fit(self, docs: list[int]) -> None:
        """Put each document, longest first, where the least room is left that holds it."""
        with_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r is set if a sequence has room r
        for k, room in enumerate(self.room):
            with_room[room].append(k)
            rooms |= 1 << room
        for i in sorted(docs, key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[i]
            enough = rooms >> size
            if enough:
                room = size + (enough & -enough).bit_length() - 1
                k = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
                self.bins[k] = [*self.bins[k], i]
            else:
                room, k = self.capacity, len(self.bins)
                self.bins.append([i])
                self.room.append(room)
            self.room[k] = room - size
            with_room[room - size].append(k)
            rooms |= 1 << (room - size)

    def exchange(self, docs: list[int]) -> list[int]:
        """Swap documents of the sequences for longer ones of ``docs`` that fit better; returns what is left outside."""
        outside = sorted((self.lengths[i], i) for i in docs)
        for k, room in enumerate(self.room):
            if not room:
                continue
            for place, i in enumerate(self.bins[k]):
                size = self.lengths[i]
                at = bisect_left(outside, (size + room + 1, -1)) - 1
                if at >= 0 and outside[at][0] > size:
                    longer, j = outside.pop(at)
                    insort(outside, (size, i))
                    self.bins[k] = [*self.bins[k][:place], j, *self.bins[k][place + 1 :]]
                    self.room[k] = room = room - longer + size
                    if not room:
                        break
        return [i for _, i in outside]

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better, then more room in few of them."""
        return -len(self.bins), sum([r * r for r in self.room])


def cross(giver: Packing, taker: Packing, rng: random.Random) -> Packing:
    """A child with some of the giver's well-filled sequences, and what the taker has beside them."""
    child = Packing(taker.lengths, taker.capacity)
    fullest = sorted(range(len(giver.bins)), key=giver.room.__getitem__)[: max(1, len(giver.bins) // 2)]
    for k in rng.sample(fullest, max(1, len(fullest) // 4)):
        child.add(giver.bins[k])
    taken = {i for docs in child.bins for i in docs}
    displaced: list[int] = []
    emptiest = max(range(len(taker.bins)), key=taker.room.__getitem__)
    for k, docs in enumerate(taker.bins):
        if k != emptiest and taken.isdisjoint(docs):
            child.bins.append(docs)
            child.room.append(taker.room[k])
        else:
            displaced.extend([i for i in docs if i not in taken])
    child.fit(child.exchange(displaced))
    return child


def evolve(lengths: list[int], migrants: list[list[int]], capacity: int, seed: int) -> Packing:
    """The best packing found.  It ends early once there are no more sequences than the sum of lengths needs."""
    rng = random.Random(seed)
    every, least = list(range(len(lengths))), -(-sum(lengths) // capacity)
    best = Packing(lengths, capacity)
    best.fit(every)
    if len(best.bins) <= least:
        return best
    population = [best]
    settler, of_length = Packing(lengths, capacity), defaultdict(list)
    for i in every:
        of_length[lengths[i]].append(i)
    for sizes in migrants:
        need = {x: sizes.count(x) for x in sizes}
        if all(len(of_length[x]) >= n for x, n in need.items()):
            settler.add([of_length[x].pop() for x in sizes])
    settler.fit([i for docs in of_length.values() for i in docs])
    population.append(settler)
    while len(population) < POPULATION:
        shuffled = Packing(lengths, capacity)
        first = rng.sample(every, len(every) // 2)
        shuffled.fit(first)
        shuffled.fit(list(set(every) - set(first)))
        population.append(shuffled)
    idle = 0
    for _ in range(GENERATIONS):
        children = [cross(*rng.sample(population, 2), rng) for _ in range(POPULATION)]
        population = sorted([*population, *children], key=Packing.fitness, reverse=True)[:POPULATION]
        idle = idle + 1 if population[0].fitness() <= best.fitness() else 0
        best = population[0]
        if len(best.bins) <= least or idle >= _PATIENCE:
            break
    return best


def _island(capacity: int):
    def pack(pieces: pa.Table, migrants: pa.Table) -> pa.Table:
        best = evolve(pieces["length"].to_pylist(), migrants["sizes"].to_pylist(), capacity, len(pieces))
        order = np.fromiter((i for docs in best.bins for i in docs), np.int64)
        each = np.array([len(docs) for docs in best.bins], np.int64)
        pieces = pieces.take(pa.array(order))
        length = pieces["length"].to_numpy()
        ends = np.cumsum(length)
        begins = np.repeat((ends - length)[np.cumsum(each) - each], each) if len(each) else ends
        bins = np.repeat(np.arange(len(each), dtype=np.int64), each)
        room = np.repeat(np.array(best.room, np.int64), each)
        for name, values in (("bin", bins), ("room", room), ("offset", ends - length - begins)):
            pieces = pieces.append_column(name, pa.array(values))
        return pieces

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """All rows of ``pieces`` (:data:`PIECE_SCHEMA`) with the ``sequence_id`` and ``offset`` of their place.

    Pieces of a sequence follow each other without gaps from offset 0.  Ties
    and repeated rows are pieces of their own.  ``pieces`` should be a stored table.
    """
    whole = pieces.where(F.col("length") == capacity).select(
        *_PIECE, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < capacity)
    migrants = pieces.sparkSession.createDataFrame([], "island long, sizes array<long>")
    done = [whole]
    for turn in range(ROUNDS):
        tokens = rest.agg(F.sum("length")).first()[0]
        if not tokens:
            break
        islands = -(-tokens // (ISLAND_SEQUENCES * capacity))
        dealt = rest.select(*_PIECE, F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(islands)).alias("island"))
        migrants = migrants.select(F.pmod("island", F.lit(islands)).alias("island"), "sizes")
        packed = (
            dealt.groupBy("island").cogroup(migrants.groupBy("island"))
            .applyInArrow(_island(capacity), f"{PIECE_SCHEMA}, island long, bin long, room long, offset long")
            .checkpoint(eager=True)
        )
        last = islands == 1 or turn == ROUNDS - 1
        final = F.lit(True) if last else F.col("room") <= capacity // 128
        name = (F.lit(turn << 40) + F.col("island")) * (1 << 20) + F.col("bin")
        done.append(packed.where(final).select(*_PIECE, name.alias("sequence_id"), "offset"))
        if last:
            break
        rest = packed.where(~final)
        fullest = Window.partitionBy("island").orderBy("room", "bin")
        migrants = (
            packed.where(final).groupBy("island", "bin").agg(F.first("room").alias("room"), F.collect_list("length").alias("sizes"))
            .withColumn("place", F.row_number().over(fullest)).where(F.col("place") <= ELITE)
            .select((F.col("island") + 1).alias("island"), "sizes")
        )
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """One row per piece of a document: what it holds, and its place in a sequence of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.  Every
    document ends with ``end_id``; only those longer than a sequence are cut.
    A null text is empty.  Repeated rows are documents of their own, and an
    empty table gives no rows.  Other columns are not looked at.
    """
    return pack_pieces(text_pieces(docs, tokenizer_file, capacity, end_id).checkpoint(eager=True), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of ``documents`` in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer)
