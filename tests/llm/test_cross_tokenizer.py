"""Token alignment against a plain version of its rules, and the cached encoders against their libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelsense.llm import cross_tokenizer, text_encoder
from reelsense.llm.wordscan import text_chunks

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE, WORD_FILE = (
    os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")
)


def odd_texts() -> list[str | None]:
    """Made-up texts of awkward characters in random order, with nulls, blanks and repeats."""
    rng = random.Random(3)
    parts = ["a", "b", " ", " ", "\n", ".", ",", "'s", "é", "\xa0", "\t", "<|endoftext|>", "<|ENDOFTEXT|>", "12", "Zu", "\x1e", "—", "\r", "!", "ß"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(600)]
    words = ["delta", "quillnoor", "Été", "x#y", "won't", "42.5", "tion,", "sonk."]
    texts += [" ".join(rng.choice(words) + "s" * rng.randrange(3) for _ in range(n)) for n in (3, 60, 60, 5000)]
    return [None, "", " ", "\n", "▁ mark", "ﬁne", *texts, texts[-1], "delta", "delta"]


def tokens_of(files: tuple[str, str]):
    """Plain encoders of one text: lists of ids with each token's bytes, straight from the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    of_char = text_encoder.byte_characters()
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])

    def a(text: str) -> list[tuple[int, bytes]]:
        found = byte_level.encode(text, add_special_tokens=False)
        return [(i, bytes(of_char[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]

    def b(text: str) -> list[tuple[int, bytes]]:
        ids = model.encode(text)
        pieces = [model.id_to_piece(i) for i in ids]
        return [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(ids, pieces, strict=True)]

    return a, b


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    encode_a, encode_b = tokens_of((BYTE_FILE, PIECE_FILE))
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(None)
            continue
        a_ends, b_ends = np.cumsum([len(x) for _, x in a]).tolist(), np.cumsum([len(x) for _, x in b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            left, right = [], []
            while i < len(a) and a_ends[i] <= end:
                left.append(a[i][0])
                i += 1
            while j < len(b) and b_ends[j] <= end:
                right.append(b[j][0])
                j += 1
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        links, j = [], 0
        for (token, own), end in zip(a, a_ends, strict=True):
            while b_ends[j] <= end - len(own):
                j += 1
            k = j
            while k < len(b) and b_ends[k] - len(b[k][1]) < end:
                links.append((token, b[k][0]))
                k += 1
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for x in found if x for link in x[3])
    most: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for x in found:
        if x is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = x
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        rows.append((n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest))
    return rows


def test_alignment_equals_a_plain_one(spark):
    texts = odd_texts()
    rows = [(i if i != 5 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    found = cross_tokenizer.align_tokens(docs, BYTE_FILE, PIECE_FILE)
    assert found.schema.simpleString() == "struct<" + cross_tokenizer.DIGEST_SCHEMA.replace(" ", ":").replace(",:", ",").replace("long", "bigint") + ">"
    expected = [(rows[i][0], *x) for i, x in enumerate(plain_alignment(texts))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_windows_may_be_forgotten(spark, monkeypatch):
    """A small memo and small files give the same result."""
    texts = odd_texts()[:200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    whole = sorted(map(tuple, cross_tokenizer.align_tokens(docs, BYTE_FILE, PIECE_FILE).collect()))
    monkeypatch.setattr(cross_tokenizer, "SLICE_PAIRS", 100)
    pairs = cross_tokenizer.linked_pairs(docs, BYTE_FILE, PIECE_FILE)
    assert pairs.groupBy("pair").count().where("count > 1").count() == 0
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(map(tuple, cross_tokenizer.align_tokens(docs, BYTE_FILE, PIECE_FILE).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert cross_tokenizer.align_tokens(docs, BYTE_FILE, PIECE_FILE).count() == 0


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_encoders_equal_their_library(kind):
    from tokenizers import Tokenizer

    file = BYTE_FILE if kind == "byte" else WORD_FILE
    encoder = text_encoder.byte_level_encoder(file)[0] if kind == "byte" else text_encoder.word_encoder(file)
    library = Tokenizer.from_file(file)
    texts = odd_texts()
    for _ in range(2):  # the second time, stretches are known
        for lo, hi, data, offsets in text_chunks(pa.array(texts), limit=3000):
            ids, counts, _ = encoder.encode(data, offsets)
            ends = np.cumsum(counts)
            for text, a, b in zip(texts[lo:hi], ends - counts, ends, strict=True):
                assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, text
