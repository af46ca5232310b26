"""Token jobs: the sequence tokeniser, the vocabulary, id sequences and text profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.text import sequence_tokens
from reelsense.operators.broadcast import broadcast_if_small
from reelsense.operators.splits import FOLDS
from reelsense.operators.splits import kfold_assign as assign_folds
from reelsense.operators.vocabulary import MAX_LEN, NUM_WORDS, checked_vocabulary, encode_tokens, fit_vocabulary, pad
from reelsense.plans.common import decoded_current_reviews, training_reviews

# Relative standard deviation of the distinct-word estimate.
DISTINCT_RSD = 0.01
TOP_WORDS = 100
# Words that a frequent-items sketch keeps count of.
TRACKED_WORDS = 100_000
# Larger tables of word weights are joined by a shuffle.
MAX_BROADCAST_WORDS = 200_000


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case words of every current, decodable review as the sequence encoder splits them."""
    docs = decoded_current_reviews(spark, data_dir)
    return docs.select("review_id", sequence_tokens("text").alias("tokens"))


def training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the train rows a feature table is built from."""
    return training_reviews(spark, data_dir).select("review_id", sequence_tokens("text").alias("tokens"))


def fit_train_vocabulary(spark: SparkSession, data_dir: str, num_words: int = NUM_WORDS) -> DataFrame:
    """The capped vocabulary fitted on the training texts: word, token_id (2..), n."""
    return fit_vocabulary(training_tokens(spark, data_dir), "review_id", num_words)


def _tokens_and_vocabulary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training tokens and the vocabulary fitted on them, each worked out once."""
    tokens = training_tokens(spark, data_dir).checkpoint(eager=True)
    return tokens, fit_vocabulary(tokens, "review_id").checkpoint(eager=True)


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training review's words as vocabulary ids, full length, unknown words as 1."""
    tokens, vocabulary = _tokens_and_vocabulary(spark, data_dir)
    return encode_tokens(tokens, vocabulary, "review_id")


def pad_sequences(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Training id sequences cut or zero-padded at the end to exactly ``max_len`` entries."""
    tokens, vocabulary = _tokens_and_vocabulary(spark, data_dir)
    ids = encode_tokens(tokens, vocabulary, "review_id", max_len=max_len)
    return ids.select("review_id", pad(F.col("ids"), max_len).alias("padded_sequences"))


def encode_with_saved_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary: DataFrame | None = None, max_len: int = MAX_LEN
) -> DataFrame:
    """Test and unsupervised reviews encoded with the train vocabulary, padded, no refit."""
    if vocabulary is None:
        vocabulary = fit_train_vocabulary(spark, data_dir)
    docs = decoded_current_reviews(spark, data_dir, ["test", "unsupervised"]).select(
        "review_id", "split", sequence_tokens("text").alias("tokens")
    )
    ids = encode_tokens(docs.select("review_id", "tokens"), vocabulary, "review_id", max_len=max_len)
    return docs.select("review_id", "split").join(ids, "review_id").select(
        "review_id", "split", pad(F.col("ids"), max_len).alias("padded_sequences")
    )


def word_weights(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How far each vocabulary word speaks for label 1: ``word`` and ``weight``, the difference of smoothed log shares.

    ``reviews`` holds ``label`` (0 or 1) and ``tokens``.
    """
    known = F.broadcast(vocabulary.select("word"))  # capped by the vocabulary's size
    uses = reviews.select("label", F.explode("tokens").alias("word")).join(known, "word")
    counts = uses.groupBy("word").agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)]).checkpoint(eager=True)
    total = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).first()

    def share(c: int) -> Column:
        return F.log((F.col(f"n{c}") + 1) / F.lit(float((total[f"n{c}"] or 0) + total.words)))

    return counts.select("word", (share(1) - share(0)).alias("weight"))


def classify_test_reviews_by_words(spark: SparkSession, data_dir: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Classify the test split by word weights learned on the train split, every use of a word counted.

    Weights add up as decimals, so a result doesn't depend on their order.
    """
    train = training_reviews(spark, data_dir).select("review_id", "label", sequence_tokens("text").alias("tokens")).checkpoint(eager=True)
    sizes = train.agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)]).first()
    if not sizes.n0 or not sizes.n1:
        raise ValueError("a class has no training reviews")
    weights = word_weights(train, fit_vocabulary(train, "review_id", num_words))
    prior = math.log(sizes.n1 / sizes.n0)
    docs = decoded_current_reviews(spark, data_dir).filter((F.col("split") == "test") & F.col("label").isin(0, 1))
    words = docs.select("review_id", "label", F.explode_outer(sequence_tokens("text")).alias("word"))
    total = F.sum(F.col("weight").cast("decimal(18,15)")).cast("double")
    scored = words.join(F.broadcast(weights), "word", "left").groupBy("review_id", "label").agg(total.alias("total"))
    log_odds = F.coalesce("total", F.lit(0.0)) + F.lit(prior)
    return scored.select("review_id", "label", log_odds.alias("log_odds")).withColumn("predicted", (F.col("log_odds") > 0).cast("int"))


def oov_rate_by_split(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Share of each split's tokens outside the train vocabulary, and documents over the cap."""
    vocabulary = checked_vocabulary(fit_train_vocabulary(spark, data_dir))
    docs = decoded_current_reviews(spark, data_dir).select("review_id", "split", sequence_tokens("text").alias("tokens"))
    per_doc_oov = (
        docs.select("review_id", F.explode("tokens").alias("word"))
        .join(vocabulary, "word", "left")
        .groupBy("review_id")
        .agg(F.count(F.when(F.col("token_id").isNull(), 1)).alias("oov"))
    )
    per_doc = docs.select("review_id", "split", F.size("tokens").alias("n_tokens")).join(per_doc_oov, "review_id", "left")
    return (
        per_doc.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.sum("n_tokens").cast("long").alias("tokens"),
            F.coalesce(F.sum("oov"), F.lit(0)).cast("long").alias("oov_tokens"),
            F.count(F.when(F.col("n_tokens") > max_len, 1)).alias("truncated_docs"),
        )
        .select(
            "split",
            "docs",
            "tokens",
            "oov_tokens",
            F.try_divide(F.col("oov_tokens"), F.col("tokens")).alias("oov_rate"),
            "truncated_docs",
        )
    )


def token_length_stats(spark: SparkSession, data_dir: str, cap: int = MAX_LEN) -> DataFrame:
    """Token-count profile per (split, label): documents, empties, mean, longest, over and under the cap."""
    docs = decoded_current_reviews(spark, data_dir).select(
        "split", "label", F.size(sequence_tokens("text")).alias("length")
    )
    length = F.col("length")
    return docs.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(length == 0, 1)).alias("empty_docs"),
        F.avg(length).alias("mean_tokens"),
        F.max(length).cast("long").alias("max_tokens"),
        F.count(F.when(length > cap, 1)).alias("over_120"),
        F.count(F.when(length < cap, 1)).alias("under_120"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per split and over all splits (HyperLogLog++ sketches)."""
    docs = decoded_current_reviews(spark, data_dir).select("split", sequence_tokens("text").alias("tokens"))

    def sizes(frame: DataFrame) -> DataFrame:
        words = frame.select("split", F.explode("tokens").alias("word"))
        doc_counts = frame.groupBy("split").agg(F.count(F.lit(1)).alias("docs"))
        distinct = words.groupBy("split").agg(F.approx_count_distinct("word", DISTINCT_RSD).alias("distinct_words"))
        return doc_counts.join(distinct, "split", "left").select(
            "split", "docs", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")
        )

    return sizes(docs).unionByName(sizes(docs.withColumn("split", F.lit("all"))))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words over all current reviews.

    Each task keeps a frequent-items sketch of at most ``TRACKED_WORDS`` words,
    however large the vocabulary, and the sketches are merged.  An estimate is
    never below the exact count, and above it by less than 0.002 per cent of
    all words; it is exact while no more distinct words than that occur.
    """
    docs = decoded_current_reviews(spark, data_dir).select(sequence_tokens("text").alias("tokens"))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(TRACKED_WORDS))
    found = docs.select(F.explode("tokens").alias("word")).agg(top.alias("top"))
    return found.select(F.explode("top").alias("w")).select(F.col("w.item").alias("word"), F.col("w.count").alias("est_count"))


def find_mislabelled_reviews(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Training reviews whose words contradict their label, judged by the reviews of the other folds only.

    ``log_odds`` above 0 speaks for label 1.  A review's own fold has no part in
    it, so neither has its own label.
    """
    docs = assign_folds(
        training_reviews(spark, data_dir).select("review_id", "label", "rating", sequence_tokens("text").alias("tokens")), "review_id"
    ).checkpoint(eager=True)
    folds = range(1, FOLDS + 1)
    cells = [(f, c) for f in folds for c in (0, 1)]

    def per_cell() -> list[Column]:
        return [F.count_if((F.col("fold") == f) & (F.col("label") == c)).alias(f"n{f}_{c}") for f, c in cells]

    def outside(fold: int, label: int) -> Column:
        return sum((F.col(f"n{f}_{label}") for f in folds if f != fold), F.lit(0))

    counts = docs.select("fold", "label", F.explode("tokens").alias("word")).groupBy("word").agg(*per_cell()).checkpoint(eager=True)
    reviews = docs.agg(*per_cell()).select(*[outside(f, c).alias(f"n{f}_{c}") for f, c in cells]).first()
    totals = counts.agg(
        *[F.coalesce(F.sum(outside(f, c)), F.lit(0)).alias(f"n{f}_{c}") for f, c in cells],
        *[F.count_if(outside(f, 0) + outside(f, 1) > 0).alias(f"words{f}") for f in folds],
    ).first()

    def weight(f: int) -> Column:
        def share(c: int) -> Column:
            return F.log((outside(f, c) + 1) / F.lit(float(max(totals[f"n{f}_{c}"] + totals[f"words{f}"], 1))))

        return F.when(outside(f, 0) + outside(f, 1) > 0, share(1) - share(0))

    weights = broadcast_if_small(counts.select("word", F.array(*[weight(f) for f in folds]).alias("weights")), MAX_BROADCAST_WORDS)
    prior = F.array(*[F.lit(math.log((reviews[f"n{f}_1"] + 1) / (reviews[f"n{f}_0"] + 1))) for f in folds])
    # Weights add up as decimals, so a result doesn't depend on their order.
    total = F.sum(F.get("weights", F.col("fold") - 1).cast("decimal(18,15)")).cast("double")
    keys = ["review_id", "label", "rating", "fold"]
    scored = docs.select(*keys, F.explode_outer("tokens").alias("word")).join(weights, "word", "left").groupBy(*keys).agg(total.alias("total"))
    scored = scored.withColumn("log_odds", F.coalesce("total", F.lit(0.0)) + F.get(prior, F.col("fold") - 1))
    contradicts = F.when(F.col("label") == 1, F.col("log_odds") < -tolerance).otherwise(F.col("log_odds") > tolerance)
    return scored.filter(contradicts).select("review_id", "label", "rating", "log_odds")
