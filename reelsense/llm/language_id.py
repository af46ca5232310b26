"""Language identification with a small byte-level convolutional network.

The network reads windows of a fixed number of bytes.  Filters of several
widths slide over the bytes, each keeps its strongest response in the window,
and a softmax layer turns these into language probabilities.  A text's
probabilities are the mean over windows that cover all of it.  Training runs in
numpy on a bounded number of labelled windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelsense.llm.common import read_corpus
from reelsense.llm.wordscan import text_chunks

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12
TRAIN_WINDOWS = 700
UNKNOWN = "und"
_BATCH = 256


@dataclass
class ByteConvNet:
    """``filters[w][k]`` holds the weight of every byte value at offset k of the filters of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window, and where it was."""
        best, places = [], []
        for width, table in self.filters.items():
            span = windows.shape[1] - width + 1
            response = table[0][windows[:, :span]]
            for k in range(1, width):
                response += table[k][windows[:, k : k + span]]
            at = response.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        features = np.maximum(self.pooled(windows)[0], 0)
        return softmax(features @ self.out + self.out_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 10, seed: int = 1) -> ByteConvNet:
    """Fit the network by mini-batch Adam; ``labels`` index ``languages``."""
    rng = np.random.default_rng(seed)
    n_features = FILTERS * len(WIDTHS)
    net = ByteConvNet(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(n_features, np.float32),
        rng.normal(0, 0.3, (n_features, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.filters.values(), net.bias, net.out, net.out_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            step += 1
            for weight, slope, mean, square in zip(weights, _slopes(net, windows[rows], labels[rows]), means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return net


def _slopes(net: ByteConvNet, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """The gradient of the mean cross-entropy by each group of weights."""
    raw, places = net.pooled(windows)
    features = np.maximum(raw, 0)
    error = softmax(features @ net.out + net.out_bias)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ net.out.T) * (raw > 0)
    rows, column = np.arange(len(labels))[:, None], np.arange(FILTERS)
    slopes = []
    for i, (width, table) in enumerate(net.filters.items()):
        own, slope = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(table)
        for k in range(width):
            np.add.at(slope[k], (windows[rows, places[i] + k], column[None, :]), own)
        slopes.append(slope)
    return [*slopes, back.sum(axis=0), features.T @ error, error.sum(axis=0)]


def window_matrix(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Windows of bytes from ``start``; what lies beyond ``end`` is 0."""
    at = start[:, None] + np.arange(WINDOW)
    inside = at < end[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def is_held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_language_model(docs: DataFrame, windows_per_language: int = TRAIN_WINDOWS) -> ByteConvNet:
    """Train on about ``windows_per_language`` windows of each language, one per document at a random place.

    The bound holds however many documents are labelled.  Held-out rows and
    rows without a language are not read.  Without labelled text the model
    knows no language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~is_held_out())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return ByteConvNet([], {}, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, windows_per_language / n)])
    begin = F.pmod(F.xxhash64("doc_id", F.lit(12)), F.greatest(F.lit(1), F.length("text") - WINDOW + 1)).cast("int") + 1
    sample = (
        labelled.where("text IS NOT NULL")
        .where(draw < share[F.col("lang")])
        .select("lang", F.substring("text", begin, F.lit(WINDOW)).alias("part"), "doc_id")
        .orderBy("doc_id", "part")
        .limit(2 * windows_per_language * len(counts))
        .collect()
    )
    languages = sorted(counts)
    parts = [np.frombuffer(r["part"].encode()[:WINDOW].ljust(WINDOW, b"\0"), dtype=np.uint8) for r in sample]
    labels = np.array([languages.index(r["lang"]) for r in sample], dtype=np.int64)
    return train_network(np.array(parts, dtype=np.uint8).reshape(-1, WINDOW), labels, languages)


def _predict(net: ByteConvNet, columns: list[str]) -> Callable:
    """Texts are in the column ``text``, or in the field of that name of the struct ``doc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"] if "text" in batch.schema.names else pc.struct_field(batch["doc"], "text")
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            total = np.zeros((len(batch), max(1, len(net.languages))))
            if net.languages:
                for lo, hi, data, offsets in text_chunks(texts):
                    total[lo:hi] = _mean_probabilities(net, data, offsets)
            best = total.argmax(axis=1)
            names = np.array([*net.languages, UNKNOWN], dtype=object)
            known = has_letter & (total.max(axis=1) > 0)
            lang = pa.array(names[np.where(known, best, len(net.languages))], pa.string())
            score = pa.array(np.where(known, np.minimum(total.max(axis=1), 1), 0.0))
            yield pa.record_batch([*[batch[c] for c in columns], lang, score], names=[*columns, "lang_pred", "score"])

    return run


def _mean_probabilities(net: ByteConvNet, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the mean over its windows, which follow each other without a gap."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    total = np.zeros((len(counts), len(net.languages)))
    for at in range(0, len(owner), _BATCH):
        rows = slice(at, at + _BATCH)
        np.add.at(total, owner[rows], net.probabilities(window_matrix(data, start[rows], offsets[owner[rows] + 1])))
    return total / np.maximum(counts, 1)[:, None]


def identify_languages(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """The documents as ``doc``, a struct of all their columns, with ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    schema = StructType([whole.schema["doc"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return whole.mapInArrow(_predict(net, ["doc"]), schema)


def keep_identified(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The documents whose language is recognised with at least ``least_score``, unchanged."""
    found = identify_languages(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each row of ``documents``."""
    docs = read_corpus(spark, data_dir, "documents")
    net = fit_language_model(docs)
    rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return rows.mapInArrow(
        _predict(net, ["doc_id", "held_out"]), "doc_id long, held_out boolean, lang_pred string, score double"
    )
