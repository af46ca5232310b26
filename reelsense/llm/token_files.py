"""Token ids of a corpus in compressed binary files, in the order of the documents' ids.

A file holds sections of whole documents: their ids and lengths, then the
blocks of :mod:`reelsense.llm.id_coder` with their token ids.  Tasks encode,
write and read sections of bounded size.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus
from reelsense.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from reelsense.llm.store import open_store, write_file
from reelsense.llm.text_encoder import TextEncoder, word_encoder
from reelsense.llm.wordscan import text_chunks
from reelsense.session import fresh_path

END_OF_TEXT = 2
_SECTION = struct.Struct("<4sII")
_MARK = b"DOCS"


def _sections(batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of a run of documents at a time."""
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch["text"]):
            ids, counts, _ = encoder.encode(data, offsets)
            with_end = np.insert(ids, np.cumsum(counts), end_id)
            yield batch["doc_id"].slice(lo, hi - lo), counts + 1, with_end


def _pack(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    present = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    values = doc_ids.fill_null(0).to_numpy()
    head = values.astype("<i8").tobytes() + present.tobytes() + counts.astype("<u8").tobytes()
    yield _SECTION.pack(_MARK, len(counts), zlib.crc32(head)) + head
    for at in range(0, len(ids), BLOCK_IDS):
        yield encode_block(ids[at : at + BLOCK_IDS])


def _unpack(read: Callable[[int], bytes]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    while head := read(_SECTION.size):
        mark, n, check = _SECTION.unpack(head)
        body = read(17 * n)
        if mark != _MARK or zlib.crc32(body) != check:
            raise ValueError("a section of a token file is damaged")
        absent = np.frombuffer(body, bool, n, 8 * n) == 0
        counts = np.frombuffer(body, "<u8", n, 9 * n).astype(np.int64)
        parts, missing = [np.zeros(0, "<u4")], int(counts.sum())
        while missing > 0:
            parts.append(decode_block(read))
            missing -= len(parts[-1])
        yield pa.array(np.frombuffer(body, "<i8", n), pa.int64(), mask=absent), counts, np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Write ``doc_id`` and the ids of ``text`` below ``folder``; one row per file: ``file``, ``place``, ``n_ids``, ``start``.

    Documents are in ascending order of ``doc_id`` within and across files,
    nulls first; ``start`` is the number of ids in earlier files.  A null text
    is empty and has the end id alone.  An empty table writes no ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = TaskContext.get().partitionId(), 0

        def parts() -> Iterator[bytes]:
            nonlocal total
            encoder = word_encoder(tokenizer_file)
            for doc_ids, counts, ids in _sections(batches, encoder, end_id):
                total += len(ids)
                yield from _pack(doc_ids, counts, ids)

        name = write_file(folder, f"part-{place:06d}.ids", parts())
        yield pa.record_batch([pa.array([name]), pa.array([place], pa.int32()), pa.array([total], pa.int64())], names=["file", "place", "n_ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "file string, place int, n_ids long").checkpoint(eager=True)
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0).cast("long")))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``file`` per document, from the files' content."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, path = open_store(file)
                with store.open_input_stream(path, compression=None) as source:
                    for doc_ids, counts, ids in _unpack(source.read):
                        ends = np.cumsum(counts)
                        sums = [zlib.crc32(ids[a:b].data) for a, b in zip(ends - counts, ends, strict=True)]
                        columns = [doc_ids, pa.array(start + ends - counts), pa.array(counts), pa.array(sums, pa.int64())]
                        names = ["doc_id", "start", "n_tokens", "ids_crc32", "file"]
                        yield pa.record_batch([*columns, pa.array([file] * len(counts), pa.string())], names=names)
                        start += len(ids)

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def tokenize_corpus(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files to a new folder of the shared storage and describe them, as read back, by document."""
    folder = fresh_path(docs.sparkSession, "token_ids")
    return read_token_files(write_token_files(docs, folder, tokenizer_file))


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token ids of each row of ``documents`` are, how many, and their checksum."""
    return tokenize_corpus(read_corpus(spark, data_dir, "documents"), default_tokenizer())
