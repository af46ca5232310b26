"""Word weights, lexicon candidates, folder checks and table history on small made-up reviews, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import shutil
from collections import Counter
from pathlib import Path

import pytest

from conftest import data_dir
from reelsense.functions.text import sequence_tokens
from reelsense.plans import features, reviews, text
from reelsense.sources.catalog import replace_table, table_log
from reelsense.sources.tables import REVIEWS

DAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

# Invented reviews: (id, split, label, text, days until arrival).
MADE_UP = [
    (1, "train", 1, b"Bright bright film", 0),
    (2, "train", 1, b"bright and warm", 1),
    (3, "train", 0, b"Dull film, dull end", 30),
    (4, "train", 0, b"\xff broken", 1),
    (5, "train", None, b"bright", 1),
    (6, "test", 1, b"BRIGHT warm unknown", 1),
    (7, "test", 0, b"dull dull film", 1),
    (8, "test", 1, None, 1),
    (9, "test", -1, b"bright", 1),
    (6, "test", 0, b"dull", 0),
    (3, "train", 1, b"bright bright bright", 2),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The small tables with these reviews in place of the generated ones."""
    out = tmp_path_factory.mktemp("tables")
    for file in Path(data_dir("sf0.001")).glob("*.parquet"):
        if file.name != "reviews.parquet":
            shutil.copy(file, out / file.name)
    rows = []
    for i, split, label, body, days in MADE_UP:
        at = DAY + dt.timedelta(days=days)
        known = {
            "review_id": i, "movie_id": 1, "split": split, "label": label, "rating": None, "text": body,
            "source_file": f"landing/{split}/{'pos' if i % 2 else 'neg'}/{i}_1.txt" if i != 7 else "odd.txt", "posted_at": DAY, "ingested_at": at,
        }
        rows.append(tuple(known[name] for name in REVIEWS.names))
    spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(str(out / "reviews.parquet"))
    return str(out)


def latest() -> dict[int, tuple]:
    return {row[0]: row for row in sorted(MADE_UP, key=lambda row: row[4])}


def words(body: bytes | None) -> list[str]:
    return (body or b"").decode().lower().replace(",", " ").split()


def test_word_classifier_equals_a_plain_one(spark, folder):
    train = [r for r in latest().values() if r[1] == "train" and r[2] in (0, 1) and r[0] != 4]
    counts = [Counter(w for r in train if r[2] == c for w in words(r[3])) for c in (0, 1)]
    known = set(counts[0]) | set(counts[1])
    totals = [sum(c.values()) + len(known) for c in counts]
    weight = {w: math.log((counts[1][w] + 1) / totals[1]) - math.log((counts[0][w] + 1) / totals[0]) for w in known}
    prior = math.log(sum(r[2] == 1 for r in train) / sum(r[2] == 0 for r in train))
    expected = {r[0]: (r[2], prior + sum(weight.get(w, 0) for w in words(r[3]))) for r in latest().values() if r[1] == "test" and r[2] in (0, 1)}
    found = {r.review_id: r for r in text.classify_test_reviews_by_words(spark, folder).collect()}
    assert set(found) == set(expected) == {6, 7, 8}
    for i, (label, odds) in expected.items():
        assert found[i].label == label and found[i].log_odds == pytest.approx(odds, abs=1e-12)
        assert found[i].predicted == int(odds > 0)


def test_a_class_without_reviews_is_an_error(spark, folder, tmp_path):
    for file in Path(folder).glob("*.parquet"):
        (shutil.copytree if file.is_dir() else shutil.copy)(file, tmp_path / file.name) if file.name != "reviews.parquet" else None
    spark.read.parquet(folder + "/reviews.parquet").where("label = 1").write.parquet(str(tmp_path / "reviews.parquet"))
    with pytest.raises(ValueError):
        text.classify_test_reviews_by_words(spark, str(tmp_path))


def test_every_version_of_the_table_stays_readable(spark, folder):
    rows = features.feature_table_versions(spark, folder, "default.history_test").orderBy("table_version").collect()
    months = [dt.datetime(2026, m, 1, tzinfo=dt.timezone.utc).timestamp() for m in (2, 3)]
    assert [r.data_until.timestamp() for r in rows] == months
    assert [r.row_count for r in rows] == [3, 3]
    assert [r.table_version for r in rows] == [1, 2]
    assert all(spark.read.parquet(r.folder).count() == r.row_count for r in rows)
    assert len({r.folder for r in rows}) == 2 and rows[0].replaced_at <= rows[1].replaced_at
    again = features.feature_table_versions(spark, folder, "default.history_test").collect()
    assert sorted(r.table_version for r in again) == [1, 2]
    assert table_log(spark, "default.history_test").count() == 4


def test_month_starts():
    def day(*x):
        return dt.datetime(*x, tzinfo=dt.timezone.utc)

    assert features.next_months(day(2025, 11, 30), day(2026, 1, 1)) == [day(2025, 12, 1), day(2026, 1, 1), day(2026, 2, 1)]
    assert features.next_months(day(2026, 1, 1), day(2026, 1, 31)) == [day(2026, 2, 1)]


def test_a_failed_change_of_schema_keeps_the_table(spark, monkeypatch):
    replace_table(spark, "default.schema_test", spark.range(3))
    with pytest.raises(Exception):
        replace_table(spark, "default.schema_test", spark.range(3).selectExpr("id AS x"), properties={"comment": "a", "provider": "b", "path": "c", "option.x": "d", "spark.sql.y": "e"})
    assert spark.table("default.schema_test").columns == ["id"]
    assert spark.table("default.schema_test").count() == 3


def shuffled_columns(df) -> str:
    """The part of the plan below its first exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Exchange" in line or "partial_max_by" in line)


def test_folds_shuffle_no_text(spark):
    for job in (features.kfold_assign, features.kfold_assign_exact, features.holdout_split, features.fold_label_counts):
        assert "text" not in shuffled_columns(job(spark, data_dir("sf0.001"))), job.__name__


def test_previews_and_row_ids(spark, folder):
    shown = reviews.preview_reviews(spark, folder).collect()
    assert len(shown) == len({r[0] for r in shown})
    ids = reviews.assign_row_id(spark, folder)
    column = [c for c in ids.columns if c.endswith("id") and c != "review_id" and c != "movie_id"][0]
    assert ids.select(column).distinct().count() == ids.count() == len(MADE_UP)


def test_tokens_follow_the_sequence_rules(spark):
    row = spark.createDataFrame([("Bright, BRIGHT don't\tstop",)], "text string").select(sequence_tokens("text").alias("t")).first()
    assert row.t == ["bright", "bright", "don't", "stop"]
