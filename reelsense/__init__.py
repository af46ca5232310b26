"""Distributed sentiment features, training and model monitoring on Spark.

The package turns labelled movie reviews into lexicon sentiment scores and
token-id sequences, stores them as a keyed feature table, assigns seeded
folds and holdouts, trains and cross-validates a small dense classifier with
data-parallel SGD, scores whole tables, and reports classification metrics,
serving health and population drift.

Layout:

* ``sources``    declared schemas, table readers, the feature table and the
                 model registry (catalog tables written to the shared folder).
* ``functions``  Column-expression helpers (UTF-8 checks, tokenisers, hashing,
                 the network's forward pass, binning).
* ``operators``  DataFrame -> DataFrame building blocks (dedupe, validation,
                 sentiment, vocabulary, splits, scoring, metrics, drift,
                 training).
* ``plans``      end-to-end jobs over a folder of input tables.
* ``streaming``  Structured Streaming versions of the ingest, scoring and
                 monitoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
