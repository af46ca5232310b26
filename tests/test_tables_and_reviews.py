from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelsense.plans import features, reviews, serving
from reelsense.sources.catalog import KeyViolation, table_properties
from reelsense.sources.feature_store import read_feature_table, write_feature_table
from reelsense.sources.tables import read_table


def test_feature_table_round_trip_and_key_checks(spark):
    d = data_dir("sf0.001")
    name = "default.test_features"
    built = features.assemble_features(spark, d)
    stored = write_feature_table(spark, built, name)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, built.collect()))
    assert stored.columns == list(built.columns)
    props = table_properties(spark, name)
    assert props.get("primary_keys") == "review_id"
    before = read_feature_table(spark, name).count()
    with pytest.raises(KeyViolation):
        write_feature_table(spark, built.unionByName(built.limit(1)), name)
    with pytest.raises(KeyViolation):
        write_feature_table(spark, built.withColumn("review_id", F.lit(None).cast("long")), name)
    assert read_feature_table(spark, name).count() == before
    with pytest.raises(LookupError):
        read_feature_table(spark, "default.no_such_table")


def test_build_feature_table_laws(spark):
    rows = features.build_feature_table(spark, data_dir("sf0.01"), "default.test_build").collect()
    keys = [r.review_id for r in rows]
    assert len(keys) == len(set(keys))
    assert all(len(r.padded_sequences) == 120 and all(0 <= v < 10_000 for v in r.padded_sequences) for r in rows)
    assert {r.labels for r in rows} <= {0, 1}


def test_upsert_equals_full_build_with_stored_vocabulary(spark):
    d = data_dir("sf0.01")
    merged = {r.review_id: r for r in features.upsert_feature_table(spark, d, n_batches=3, name="default.test_live").collect()}
    full = {r.review_id: r for r in features.assemble_features(spark, d).collect()}
    assert set(merged) == set(full)
    for k, r in full.items():
        assert (r.sentiment_compound, r.labels) == (merged[k].sentiment_compound, merged[k].labels)
    # Merging the last batch again changes nothing.
    before = sorted(map(tuple, spark.table("default.test_live").collect()))
    batch = features.later_batches(read_table(spark, d, "reviews"), features.FIRST_BUILD_BEFORE, 3)[-1]
    from reelsense.operators.sentiment import SentimentRules

    features.merge_batch(spark, batch, SentimentRules.from_tables(spark, d), "default.test_live")
    assert sorted(map(tuple, spark.table("default.test_live").collect())) == before


def test_merging_an_earlier_batch_again_does_not_bring_a_removed_review_back(spark):
    from reelsense.operators.sentiment import SentimentRules

    d, name = data_dir("sf0.001"), "default.test_removed"
    features.first_build(spark, d, name=name)
    rules = SentimentRules.from_tables(spark, d)
    # Made-up deliveries: a review arrives, then a correction of it with a bad label.
    row = read_table(spark, d, "reviews").filter("split = 'train'").limit(1).withColumn("review_id", F.lit(-5).cast("long"))
    good = row.withColumn("text", F.lit("a good film").cast("binary")).withColumn("label", F.lit(1).cast("long"))
    good = good.withColumn("ingested_at", F.lit("2026-03-01 00:00:00").cast("timestamp"))
    bad = good.withColumn("label", F.lit(9).cast("long")).withColumn("ingested_at", F.lit("2026-03-02 00:00:00").cast("timestamp"))
    present = []
    for batch in (good, bad, good, bad):
        features.merge_batch(spark, batch, rules, name)
        present.append(spark.table(name).filter("review_id = -5").count())
    assert present == [1, 0, 0, 0]
    assert spark.table(name + features.REMOVED_SUFFIX).filter("review_id = -5").count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_quarantine_cover_every_delivery(spark, scale):
    d = data_dir(scale)
    table = f"default.test_bronze_{scale.replace('.', '_')}"
    good = reviews.ingest_review_files(spark, d, table)
    bad = reviews.quarantine_invalid_reviews(spark, d)
    distinct = read_table(spark, d, "reviews").select("review_id", "ingested_at").distinct()
    keys = good.select("review_id", "ingested_at").unionByName(bad.select("review_id", "ingested_at"))
    assert keys.count() == distinct.count() == keys.distinct().count()
    again = reviews.ingest_review_files(spark, d, table)
    assert again.count() == good.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_reviews_one_row_per_key(spark, scale):
    d = data_dir(scale)
    rows = reviews.dedupe_reviews(spark, d)
    assert rows.count() == read_table(spark, d, "reviews").select("review_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_checks_cover_every_request(spark, scale):
    d = data_dir(scale)
    ok = serving.score_request_log(spark, d).select("request_id")
    bad = serving.validate_requests(spark, d).select("request_id")
    total = read_table(spark, d, "scoring_requests").select("request_id").distinct().count()
    assert ok.count() + bad.count() == total == ok.unionByName(bad).distinct().count()


def test_feature_matrix_equals_the_feature_table_projection(spark):
    d = data_dir("sf0.01")
    full = features.to_feature_matrix(features.assemble_features(spark, d))
    fast = features.feature_matrix(spark, d)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, full.collect()))


def test_ingest_returns_its_own_input(spark):
    table = "default.ingest_own_input"
    first = reviews.ingest_review_files(spark, data_dir("sf0.001"), table).count()
    second = reviews.ingest_review_files(spark, data_dir("sf0.01"), table).count()
    alone = reviews.ingest_review_files(spark, data_dir("sf0.01"), "default.ingest_alone").count()
    stored = spark.table(table).count()
    assert second == alone and stored <= first + second
    assert reviews.ingest_review_files(spark, data_dir("sf0.001"), table).count() == first
    assert spark.table(table).count() == stored


def test_label_reports_do_not_read_text(spark):
    for job in (reviews.split_label_balance, reviews.label_rating_consistency):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "text#" not in plan.split("Relation")[0]


def test_huge_values_fall_into_the_end_bins(spark):
    from reelsense.operators.drift import bin_of

    values = spark.createDataFrame([(-1e300,), (0.05,), (1.0,), (1e25,)], "x double")
    assert [r[0] for r in values.select(bin_of(values.x, 0.0, 1.0)).collect()] == [0, 0, 9, 9]
