"""Web archives: WARC records compressed with Zstandard and a shared dictionary.

A file begins with a skippable frame that holds the dictionary; after it, each
record is a frame of its own.  Pages whose payload another page has too become
``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus, small_side
from reelsense.llm.store import open_store, write_file
from reelsense.session import fresh_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
DICTIONARY_PAGES = 300
WARC_DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20
_END = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most :data:`DICTIONARY_PAGES` pages; empty if there is too little text for one."""
    sample = pages.select("page_id", "html").where("length(html) > 0").orderBy(F.xxhash64("page_id"), "html").limit(DICTIONARY_PAGES)
    texts = [r["html"].encode() for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def format_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, is_revisit: bool) -> bytes:
    """One WARC record around an HTTP response; a revisit has the HTTP header alone."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if is_revisit else "response"),
        ("WARC-Record-ID", _urn(page_id)),
        ("WARC-Date", WARC_DATE),
        *([("WARC-Target-URI", "".join(url.split()))] if url else []),
        ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
        *([("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _urn(refers_to))] if is_revisit else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return head.encode() + block + _END


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    value = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if value == "none" else int(value)


def _headers(block: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields after a first line that starts with ``first``, and what follows the empty line."""
    head, end, rest = block.partition(_END)
    line, *fields = head.split(b"\r\n")
    if not end or not line.startswith(first):
        raise ValueError(f"no {first.decode()} header")
    pairs = [field.decode().partition(": ") for field in fields]
    if any(not colon for _, colon, _ in pairs):
        raise ValueError("a header field has no value")
    return {name.lower(): value for name, _, value in pairs}, rest


def parse_record(record: bytes) -> tuple:
    """A record in the order of :data:`RECORD_SCHEMA`; wrong headers, lengths or digests are errors."""
    fields, rest = _headers(record, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "warc-payload-digest", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + len(_END) or rest[length:] != _END:
        raise ValueError("a record's length differs from its header")
    http, payload = _headers(rest[:length], b"HTTP/")
    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("a payload differs from its length or digest")
    refers_to = _page_id(fields["warc-refers-to"]) if is_revisit else None
    return (
        _page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], refers_to,
        size, digest, None if is_revisit else payload,
    )


def read_archive(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The records of an archive, one Zstandard frame each, from a stream that is read in pieces."""
    head = read(8)
    if len(head) < 8:
        raise ValueError("an archive has no dictionary frame")
    magic, size = struct.unpack("<II", head)
    if magic != DICTIONARY_FRAME:
        raise ValueError("an archive has no dictionary frame")
    dictionary = read(size)
    if dictionary[:4] == b"\x28\xb5\x2f\xfd":
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    context = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    data = read(_READ_BYTES)
    while data:
        frame, parts = context.decompressobj(), []
        while data and not frame.eof:
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else read(_READ_BYTES)
        if not frame.eof:
            raise ValueError("an archive ends within a record")
        yield b"".join(parts)
        data = data or read(_READ_BYTES)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; one row ``file`` per archive.

    Of records with equal payloads of ``least_revisit_bytes`` or more, the one
    with the largest ``page_id`` is a response and the others revisit it.
    Repeated rows of that page are all responses.  A null page is empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    owners = keyed.groupBy("digest").agg(
        F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"), F.max("size").alias("size")
    )
    shared = small_side(owners.where((F.col("n") > 1) & (F.col("size") >= least_revisit_bytes)).select("digest", "owner"))
    records = keyed.join(shared, "digest", "left").select(
        "page_id", "url", "html", "owner",
        (F.col("owner").isNotNull() & ~F.col("owner").eqNullSafe(F.col("page_id"))).alias("is_revisit"),
    )
    dictionary = train_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **known)

        def parts() -> Iterator[bytes]:
            yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
            for batch in batches:
                for row in range(len(batch)):
                    page_id, url, html, owner, is_revisit = (column[row].as_py() for column in batch.columns)
                    yield compressor.compress(format_record(page_id, url, html, owner, is_revisit))

        name = write_file(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.zst", parts())
        yield pa.record_batch([pa.array([name])], names=["file"])

    return records.mapInArrow(write, "file string").checkpoint(eager=True)


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives that ``file`` names, with :data:`RECORD_SCHEMA`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for file in batch["file"].to_pylist():
                store, path = open_store(file)
                with store.open_input_stream(path, compression=None) as source:
                    for record in read_archive(source.read):
                        row = parse_record(record)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(record) if with_payload else 1000
                        if held > 16 * _READ_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and list the records as read back."""
    files = write_archives(read_corpus(spark, data_dir, "pages"), fresh_path(spark, "archives"))
    return read_archives(files, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
