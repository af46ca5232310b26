"""From raw documents to token files: the steps of a training corpus, each a stage of its own.

``STAGES`` lists them in order.  A stage takes ``(spark, docs, data_dir)`` and
returns a DataFrame; :func:`run` writes each result as Parquet below the
cluster's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsense.llm.common import read_corpus
from reelsense.llm.decontamination import drop_contaminated
from reelsense.llm.language_id import keep_identified
from reelsense.llm.mixing import mix_sources
from reelsense.llm.ngram_join import keep_one_per_group
from reelsense.llm.token_files import default_tokenizer, tokenize_corpus
from reelsense.session import fresh_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose language is not recognised."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to 5 per cent or more."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its share of the words."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, write the token files, and list where each document is in them."""
    return tokenize_corpus(docs, default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("source_mix", weigh_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the result of the last."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
