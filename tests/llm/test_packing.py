"""Packing: rows hold what the tokenizer gives, sequences have no gaps, and few are needed."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reelsense.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_places(rows, capacity: int) -> int:
    """Sequences start at 0, have no gaps and no overflow; returns how many there are."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_whole(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(5)
    texts = [None, "", " ", "a", "a", "été <|endoftext|> x", *(" ".join(rng.choice(["delta", "noor", "42"]) for _ in range(rng.randrange(400))) for _ in range(60))]
    texts.append("quill " * 5000)
    rows = [(i if i != 4 else None, t, 1) for i, t in enumerate(texts)] + [(9, texts[9], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = packing.pack_documents(docs, TOKENIZER, capacity=500).collect()
    check_places(found, 500)
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % 500 + 1
        cuts = [0, *range(first, len(ids) + 1, 500)]
        expected += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted([tuple(r)[:5] for r in found], key=str) == sorted(expected, key=str)


def test_few_sequences_over_many_islands(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_SEQUENCES", 64)
    rng = random.Random(2)
    lengths = [rng.choice([rng.randrange(1, 2048), rng.randrange(200, 900)]) for _ in range(4000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing.PIECE_SCHEMA).checkpoint()
    found = packing.pack_pieces(pieces).collect()
    assert sorted(r.doc_id for r in found) == list(range(4000))
    assert {r.doc_id: r.length for r in found} == dict(enumerate(lengths))
    assert check_places(found, 2048) <= 1.01 * sum(lengths) / 2048


def test_evolution_beats_best_fit():
    """Triplets that fill sequences exactly: plain best-fit needs more sequences than the evolved packing."""
    rng = random.Random(1)
    lengths: list[int] = []
    for _ in range(40):
        a = rng.randrange(520, 1000)
        b = rng.randrange(500, 2048 - a - 400)
        lengths += [a, b, 2048 - a - b]
    rng.shuffle(lengths)
    plain = packing.Packing(lengths, 2048)
    plain.fit(list(range(len(lengths))))
    evolved = packing.evolve(lengths, [], 2048, 0)
    assert sorted(i for docs in evolved.bins for i in docs) == list(range(len(lengths)))
    assert len(evolved.bins) < len(plain.bins)


def test_migrants_are_filled_with_own_documents():
    lengths = [1500, 548, 1024, 1024, 1100, 1100, 900]
    best = packing.evolve(lengths, [[1500, 548], [1024, 1024], [7]], 2048, 0)
    assert len(best.bins) == 4


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_next_to_nothing(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert packing.pack_documents(docs, TOKENIZER).count() == len(rows)
