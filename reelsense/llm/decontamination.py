"""Find and remove benchmark passages in training documents.

Every run of ``WINDOW`` benchmark words has a fingerprint in a broadcast hash
table.  Documents are read once, and the run at each of their word positions is
looked up there.  The few documents that hit are read again, and their words at
the hits are compared with the benchmark's.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus, row_keys, small_side

WINDOW = 13
BROADCAST_WINDOWS = 1_000_000

#: ASCII characters that are neither digits nor letters, and the words between them in original text.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TAIL = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$"

_DOCUMENT_MARK = 0


def folded_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for a null."""
    spaced = F.translate(
        text, SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase
    )
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def _fingerprint(words: Column, at: Column, length: int) -> Column:
    """A hash of four words of the run of ``length`` words that begins at ``at``."""
    return F.xxhash64(F.lit(length), *[F.get(words, at + (length - 1) * k // 3) for k in range(4)])


def _fingerprints(words: str, length: int) -> Column:
    """The fingerprints of all runs of ``length`` words."""
    begins = F.sequence(F.lit(0), F.size(words) - length)
    return F.transform(begins, lambda i: _fingerprint(F.col(words), i, length))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(length, run, items)``: each distinct run of words, with the ids (as text) of the items that have it.

    An item of fewer words than ``window`` is one run; one without words has
    none.  A null id counts as an empty one, and repeated items count once.
    """
    words = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), folded_words(F.col("text")).alias("words")
    ).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))
    return (
        words.select("item", F.explode(runs).alias("run"))
        .groupBy("run")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .select(F.size("run").alias("length"), "run", "items")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark words in each document, one row per distinct document (``copies`` counts repeated rows).

    Columns: ``doc_id``, ``key_a``, ``key_b`` (see :func:`reelsense.llm.common.row_keys`),
    ``copies``, ``n_words``, ``n_hit`` (words inside any benchmark run), ``spans``
    (begin and length of each run found, in words) and ``items`` (ids as text,
    sorted).  A null or empty text has no words.  An empty benchmark hits
    nothing.  More than :data:`BROADCAST_WINDOWS` runs are looked up in several
    passes, so a broadcast never outgrows that number.
    """
    runs = benchmark_windows(benchmark, window).checkpoint(eager=True)
    found = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    lengths = sorted(found) or [window]
    passes = -(-sum(found.values()) // BROADCAST_WINDOWS) or 1
    part = F.pmod(F.xxhash64("run"), F.lit(passes))
    key = F.coalesce(*[F.when(F.col("length") == n, _fingerprint(F.col("run"), F.lit(0), n)) for n in lengths])
    mark = docs.sparkSession.range(1).select(F.lit(_DOCUMENT_MARK).cast("long").alias("key"))
    parts = [runs.where(part == i) for i in range(passes)]
    tables = [p.select(key.alias("key")).distinct() for p in parts]
    tables[0] = tables[0].unionByName(mark)
    places = reduce(DataFrame.unionByName, [_look_up(docs, table, lengths) for table in tables])
    rows = (
        places.groupBy("doc_id", "key_a", "key_b")
        .agg(
            F.sum(F.when(F.col("length") == 0, 1).otherwise(0)).alias("copies"),
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set(F.when(F.col("length") > 0, F.struct("begin", "length"))).alias("places"),
        )
        .checkpoint(eager=True)
    )
    candidates = small_side(rows.where(F.size("places") > 0).select("key_a", "key_b", "places"))
    key_a, key_b = row_keys()
    read_again = (
        docs.select("text", key_a.alias("key_a"), key_b.alias("key_b"))
        .join(candidates, ["key_a", "key_b"])
        .select("key_a", "key_b", "places", folded_words(F.col("text")).alias("words"))
    )
    read = F.transform(
        "places",
        lambda p: F.struct(
            p["begin"].alias("begin"),
            p["length"].alias("length"),
            F.transform(F.sequence(F.lit(0), p["length"] - 1), lambda k: F.get("words", p["begin"] + k)).alias("run"),
        ),
    )
    seen = read_again.select("key_a", "key_b", F.explode(read).alias("at")).select("key_a", "key_b", "at.*")
    hits = reduce(
        DataFrame.unionByName, [seen.join(F.broadcast(p.select("run", "items")), "run") for p in parts]
    )
    grouped = hits.groupBy("key_a", "key_b").agg(
        F.array_sort(F.collect_set(F.struct("begin", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["begin"] + span["length"]).alias("end"),
            (
                seen["words"]
                + F.greatest(F.lit(0), span["begin"] + span["length"] - F.greatest(seen["end"], span["begin"]))
            ).alias("words"),
        ),
        lambda seen: seen["words"].cast("long"),
    )
    found_in = grouped.select("key_a", "key_b", "spans", "items", covered.alias("n_hit"))
    return (
        rows.drop("places")
        .join(found_in, ["key_a", "key_b"], "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    )


def _look_up(docs: DataFrame, table: DataFrame, lengths: list[int]) -> DataFrame:
    """Where runs of documents have a fingerprint in ``table``; the mark gives a row of length 0 per document."""
    key_a, key_b = row_keys()
    words = docs.select("doc_id", key_a.alias("key_a"), key_b.alias("key_b"), folded_words(F.col("text")).alias("words"))
    parts, ends = [F.array(F.lit(_DOCUMENT_MARK).cast("long"))], [F.lit(1)]
    for n in lengths:
        parts.append(F.when(F.size("words") >= n, _fingerprints("words", n)).otherwise(F.array().cast("array<long>")))
        ends.append(ends[-1] + F.greatest(F.lit(0), F.col("n_words") - (n - 1)))
    places = words.select("doc_id", "key_a", "key_b", F.size("words").alias("n_words"), F.concat(*parts).alias("keys"))
    # An outer explode: for an inner one Spark infers a filter that would split the text again for every word.
    hits = places.select("doc_id", "key_a", "key_b", "n_words", F.posexplode_outer("keys").alias("place", "key")).join(
        F.broadcast(table), "key"
    )
    length, begin = F.when(F.col("place") < 1, 0), F.when(F.col("place") < 1, 0)
    for n, start, end in zip(lengths, ends[:-1], ends[1:], strict=True):
        length = length.when(F.col("place") < end, n)
        begin = begin.when(F.col("place") < end, F.col("place") - start)
    return hits.select("doc_id", "key_a", "key_b", "n_words", begin.alias("begin"), length.alias("length"))


def is_contaminated(least_share_pct: int = 5) -> Column:
    """Whether benchmark words make up at least ``least_share_pct`` per cent of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * least_share_pct)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_share_pct: int = 5) -> DataFrame:
    """The documents that are not contaminated, unchanged, with the columns they came with."""
    bad = find_contamination(docs, benchmark).where(is_contaminated(least_share_pct)).select("key_a", "key_b")
    key_a, key_b = row_keys()
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(whole, key_a.alias("key_a"), key_b.alias("key_b"))
    return keyed.join(small_side(bad), ["key_a", "key_b"], "left_anti").select("doc.*")


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the benchmark runs cut out of their ``text``; other columns stay."""
    found = find_contamination(docs, benchmark).where("n_hit > 0").select("key_a", "key_b", "spans")
    key_a, key_b = row_keys()
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(whole, key_a.alias("key_a"), key_b.alias("key_b"))
    text = F.col("doc.text")
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    left = F.filter(
        pieces,
        lambda _, i: ~F.exists("spans", lambda s: (i >= s["begin"]) & (i < s["begin"] + s["length"])),
    )
    cut = F.concat(F.array_join(left, ""), F.regexp_extract(text, TAIL, 0))
    joined = keyed.join(small_side(found), ["key_a", "key_b"], "left")
    return joined.select(
        *[(F.when(F.col("spans").isNull(), text).otherwise(cut) if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in each row of ``documents``."""
    found = find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
