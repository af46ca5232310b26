"""The whole corpus pipeline on small made-up documents, on columns of odd names, and on an empty table."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, `my col` int, key_a string"


def sentences(i: int) -> tuple[str, str]:
    words = {"en": "the dog and this house with that river under some", "de": "der Hund und dieses Haus mit jenem Fluss unter einem"}
    lang = "de" if i % 2 else "en"
    own = words[lang].split()
    return " ".join(own[(i * k + k * k) % 10] + ("" if k % 3 else f" {own[k % 10]}{'abcdefgh'[(i + k) % 8]}") for k in range(1, 90)), lang


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, *sentences(i), f"s{i % 3}", i, "x") for i in range(120)]
    passage = " ".join(f"question{i}" for i in range(40))
    rows += [(200, rows[4][1] + " end", "en", "s1", 1, "x"), (201, passage, "en", "s1", 1, "x"), (202, None, None, None, None, None), (203, "1 2 3", "en", "s0", 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return folder


def test_stages_keep_columns_and_drop_what_they_should(spark, tables):
    docs = spark.read.parquet(str(tables / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tables)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "my col", "key_a"], name
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not {202, 203} & left["language_id"]
    assert 200 not in left["near_duplicates"]
    assert 201 not in left["decontamination"]
    assert len(left["decontamination"]) > 20


def test_run_returns_the_last_stage(spark, tables):
    found = corpus_pipeline.run(spark, str(tables))
    assert {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(found.columns)
    rows = sorted(found.collect(), key=lambda r: r.start)
    assert rows and rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_an_empty_table(spark, tables, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(str(tables / "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
