"""Classification metrics as aggregates: loss, accuracy, confusion cells and the per-class report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.network import bce

CLASSES = (0, 1)


def loss_accuracy_columns(label: str = "label", probability: str = "probability", predicted: str = "predicted"):
    """Aggregate columns: n, mean clipped cross-entropy, share of correct classes."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(bce(F.col(label), F.col(probability))).alias("loss"),
        F.avg((F.col(predicted) == F.col(label)).cast("double")).alias("accuracy"),
    ]


def loss_and_accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: rows used, loss and accuracy (both null for no rows); null labels left out."""
    return scored.filter(F.col(label).isNotNull()).agg(*loss_accuracy_columns(label))


def confusion_cells(scored: DataFrame, label: str = "label", predicted: str = "predicted", by: Sequence[str] = ()) -> DataFrame:
    """Counts of every (actual, predicted) class pair, zero cells included (per ``by`` group)."""
    by = list(by)
    counts = (
        scored.filter(F.col(label).isNotNull())
        .groupBy(*by, F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Spread counts over the fixed 2 x 2 grid so empty cells appear as 0.
    cells = [
        F.coalesce(F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))), F.lit(0)).alias(f"c{a}{p}")
        for a in CLASSES
        for p in CLASSES
    ]
    wide = counts.groupBy(*by).agg(*cells)
    if not by:
        wide = counts.agg(*cells)
    stack = ", ".join(f"{a}, {p}, c{a}{p}" for a in CLASSES for p in CLASSES)
    return wide.selectExpr(*by, f"stack(4, {stack}) as (actual, predicted, n)").select(
        *by, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def classification_report(cells: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted means.

    ``cells`` is the output of :func:`confusion_cells` (four rows); the report
    is a single aggregate over them followed by a fixed set of output rows.
    """
    def cell(a: int, p: int):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0))

    wide = cells.agg(*[cell(a, p).alias(f"c{a}{p}") for a in CLASSES for p in CLASSES])

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    c = {f"{a}{p}": F.col(f"c{a}{p}") for a in CLASSES for p in CLASSES}
    total = c["00"] + c["01"] + c["10"] + c["11"]
    per = {}
    for k in CLASSES:
        other = 1 - k
        tp = c[f"{k}{k}"]
        predicted = tp + c[f"{other}{k}"]
        actual = tp + c[f"{k}{other}"]
        precision = ratio(tp, predicted)
        recall = ratio(tp, actual)
        f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
        per[k] = (precision, recall, f1, actual)
    metrics = wide.select(
        *[e.alias(f"{name}{k}") for k in CLASSES for name, e in zip(("p", "r", "f", "s"), per[k])],
        ratio(c["00"] + c["11"], total).alias("acc"),
        total.alias("total"),
    )

    def row(name: str, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support"))

    s0, s1, tot = F.col("s0"), F.col("s1"), F.col("total")

    def weighted(a: str, b: str):
        return ratio(F.col(a) * s0 + F.col(b) * s1, tot)

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), s0),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), tot),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, tot),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), tot),
    )
    return metrics.select(F.inline(rows))
