"""Quality rules: text statistics, and a decision list learned from labelled documents.

The list names what makes a document poor.  Rules are learned one after the
other from labelled statistics: each grows by the threshold that gains most,
is pruned on rows it has not seen, and takes the rows it covers away.  The
result is an ordered ``CASE WHEN`` that Spark evaluates by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus
from reelsense.llm.wordscan import WHITESPACE, find_words, mix, ngram_hashes, text_chunks, word_mask

MOST_LABELLED = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines", "n_chars")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"

#: What rules are made of; each is a Spark expression over the counts.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "double(n_words)",
}


def _per_text(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each text, how many of its bytes are ``chosen`` (a table by byte value)."""
    places = np.flatnonzero(chosen[data])
    return np.diff(np.searchsorted(places, offsets))


def _table(values: bytes | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The :data:`COUNTS` of consecutive texts, one row each."""
    is_word = word_mask(WHITESPACE)
    words = find_words(data, offsets, is_word)
    begins = ~_table(range(0x80, 0xC0))
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    return np.stack(
        [
            words.counts,
            _per_text(data, offsets, begins & is_word),
            _per_text(data, offsets, _table(SYMBOLS)),
            _repeated_lines(data, offsets, cuts),
            _repeated_words(words.first, *ngram_hashes(words, 3)),
            _per_text(data, offsets, _table(range(65, 91))),
            _per_text(data, offsets, _table(MARKS)),
            np.diff(np.searchsorted(cuts[:-1], offsets)),
            _per_text(data, offsets, begins),
        ],
        axis=1,
    )


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    ends = cuts[1:] - (data[cuts[1:] - 1] == 10)
    lines = [data[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), ends.tolist(), strict=True)]
    text = (np.searchsorted(offsets, cuts[:-1], side="right") - 1).tolist()
    seen: set[tuple[int, bytes]] = set()
    repeated = np.zeros(len(offsets) - 1, dtype=np.int64)
    for line in zip(text, lines, strict=True):
        if line in seen:
            repeated[line[0]] += bool(line[1].strip(WHITESPACE))
        seen.add(line)
    return repeated


def _repeated_words(first_word: np.ndarray, windows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words inside three-word windows that occur at least twice in their text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = mix(windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, place, uses = np.unique(own, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(uses[place] > 1)
    start = first_word[owner[repeated]] + repeated - first[owner[repeated]]
    inside = np.zeros(first_word[-1], dtype=bool)
    for k in range(3):
        inside[start + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[first_word])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [text_counts(data, offsets) for _, _, data, offsets in text_chunks(batch["text"])]
        counts = np.concatenate([*parts, np.zeros((0, len(COUNTS)), np.int64)]).astype(np.int64)
        yield pa.record_batch([batch["doc_id"], *map(pa.array, counts.T)], names=["doc_id", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every row's ``text``; all are 0 for a null or empty one."""
    return docs.select("doc_id", "text").mapInArrow(_count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Condition:
    """A measure on one side of a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, list(MEASURES).index(self.measure)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


def covers(rule: list[Condition], rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *[c.holds(rows) for c in rule]])


def _best_condition(rows: np.ndarray, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain on the poor rows it keeps."""
    before = np.log2(max(poor.mean(), 1e-9))
    best: tuple[float, Condition | None] = (0.0, None)
    for k, measure in enumerate(MEASURES):
        order = np.argsort(rows[:, k], kind="stable")
        values, hits = rows[order, k], np.cumsum(poor[order])
        cuts = np.flatnonzero(np.diff(values) > 0)
        for above in (False, True):
            good = hits[-1] - hits[cuts] if above else hits[cuts]
            size = len(rows) - cuts - 1 if above else cuts + 1
            gain = good * (np.log2(np.maximum(good / size, 1e-9)) - before) if len(cuts) else np.zeros(0)
            if len(gain) and gain.max() > best[0] + 1e-9:
                at = cuts[gain.argmax()]
                best = float(gain.max()), Condition(measure, above, float((values[at] + values[at + 1]) / 2))
    return best


def learn_rules(rows: np.ndarray, poor: np.ndarray, most_rules: int = 12, least_precision: float = 0.9, seed: int = 1) -> list[list[Condition]]:
    """Ordered rules for ``poor`` rows; ``rows`` has a column for each of :data:`MEASURES`.

    Learning ends when no rule is right for ``least_precision`` of the unseen
    rows that it covers.  Without rows of both kinds there are no rules.
    """
    rng, rules = np.random.default_rng(seed), []
    while len(rules) < most_rules and 0 < poor.sum() < len(poor):
        unseen = rng.random(len(rows)) < 1 / 3
        grow, known = rows[~unseen], poor[~unseen]
        rule: list[Condition] = []
        while 0 < known.sum() < len(known) and len(rule) < 5:
            _, condition = _best_condition(grow, known)
            if condition is None:
                break
            rule.append(condition)
            keep = condition.holds(grow)
            grow, known = grow[keep], known[keep]

        def worth(part: list[Condition]) -> float:
            covered = poor[unseen][covers(part, rows[unseen])]
            return (2 * covered.sum() - len(covered)) / max(1, len(covered))

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        if not rule or (worth(rule) + 1) / 2 < least_precision:
            break
        rules.append(rule)
        left = ~covers(rule, rows)
        rows, poor = rows[left], poor[left]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false at the first rule that covers a row, else true."""
    listed = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        condition = F.lit(True)
        for part in rule:
            condition = condition & part.column()
        listed = listed.when(condition, F.lit(False))
    return listed.otherwise(F.lit(True))


def learn_quality_rules(statistics: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> list[list[Condition]]:
    """Learn from the documents with a ``quality`` of 0 or 1, at most ``most_labelled`` of them, chosen by hash."""
    measures = [F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]
    labelled = statistics.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id", "quality").limit(most_labelled)
    table = np.array(sample.select("quality", *measures).collect(), dtype=float).reshape(-1, 1 + len(MEASURES))
    return learn_rules(table[:, 1:], table[:, 0] == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each row of ``documents``, the fixed limits it fails, and whether it is kept."""
    statistics = text_statistics(read_corpus(spark, data_dir, "documents")).checkpoint(eager=True)
    rules = learn_quality_rules(statistics, read_corpus(spark, data_dir, "labels"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )
