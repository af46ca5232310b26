"""Population stability index of features between a baseline and a current window.

Values are binned with exact decimal arithmetic into equal-width bins (lower
edges inclusive, the top edge in the last bin, out-of-range values in the
nearest end bin), counted with one grouped aggregate per side, spread over
the full bin grid, and combined as sum((c - b) * ln(c / b)) with both shares
floored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 10
SHARE_FLOOR = 1e-6
DRIFT_THRESHOLD = 0.2

# Feature name -> (position in the request vector, range low, range high).
SCORE_FEATURES: Mapping[str, tuple[int, float, float]] = {
    "neg": (0, 0.0, 1.0),
    "neu": (1, 0.0, 1.0),
    "pos": (2, 0.0, 1.0),
    "compound": (3, -1.0, 1.0),
}


def bin_of(x: Column, lo: float, hi: float, bins: int = BINS) -> Column:
    """The 0-based equal-width bin of ``x`` over [lo, hi], clamped to the end bins."""
    # Clamped as a double: a huge value has no decimal of this scale.
    xd = F.least(F.greatest(x.cast("double"), F.lit(float(lo))), F.lit(float(hi))).cast("decimal(38,18)")
    raw = F.floor((xd - F.lit(lo).cast("decimal(38,18)")) * F.lit(bins) / F.lit(hi - lo).cast("decimal(38,18)"))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")


def long_bins(df: DataFrame, features: Mapping[str, tuple[Column, float, float]], by: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature): the feature name and its bin."""
    entries = [F.struct(F.lit(name).alias("feature"), bin_of(col, lo, hi).alias("bin")) for name, (col, lo, hi) in features.items()]
    return df.select(*by, F.explode(F.array(*entries)).alias("_e")).select(*by, "_e.feature", "_e.bin")


def bin_counts(df: DataFrame, features: Mapping[str, tuple[Column, float, float]], by: Sequence[str] = ()) -> DataFrame:
    return long_bins(df, features, by).groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))


def psi(
    baseline_counts: DataFrame,
    current_counts: DataFrame,
    by: Sequence[str] = (),
    bins: int = BINS,
    floor: float = SHARE_FLOOR,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """PSI per (``by``..., feature) from two bin-count tables (columns ..., feature, bin, n).

    The baseline may omit the ``by`` columns; one baseline then serves every
    group.  Only groups with rows on both sides are reported.  Output: ``by``...,
    feature, psi, drifted, baseline_n, current_n.
    """
    by = list(by)
    b_by = [c for c in by if c in baseline_counts.columns]
    b_tot = baseline_counts.groupBy(*b_by, "feature").agg(F.sum("n").alias("baseline_n"))
    c_tot = current_counts.groupBy(*by, "feature").agg(F.sum("n").alias("current_n"))
    groups = c_tot.join(b_tot, [*b_by, "feature"])
    grid = groups.select(*by, "feature", "baseline_n", "current_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = (
        grid.join(baseline_counts.withColumnRenamed("n", "b_n"), [*b_by, "feature", "bin"], "left")
        .join(current_counts.withColumnRenamed("n", "c_n"), [*by, "feature", "bin"], "left")
        .fillna(0, ["b_n", "c_n"])
    )
    bs = F.greatest(F.col("b_n") / F.col("baseline_n"), F.lit(floor))
    cs = F.greatest(F.col("c_n") / F.col("current_n"), F.lit(floor))
    value = F.sum((cs - bs) * F.log(cs / bs))
    return (
        full.groupBy(*by, "feature", "baseline_n", "current_n")
        .agg(value.alias("psi"))
        .select(
            *by,
            "feature",
            "psi",
            (F.col("psi") >= F.lit(threshold)).alias("drifted"),
            F.col("baseline_n").cast("long"),
            F.col("current_n").cast("long"),
        )
    )


def drift_starts(daily_counts: DataFrame, bins: int = BINS) -> DataFrame:
    """The day from which each feature's values differ most from those before it.

    ``daily_counts`` has columns day, feature, bin, n.  Every day but the first
    is a candidate.  Its ``gain`` is how much likelier the values are under two
    distributions, one up to it and one from it on, than under one; the
    earliest day wins a tie.  ``psi`` compares the two parts.  A feature seen on
    a single day gives no row.
    """
    # One row per feature and day, so a window holds as many rows as there are days.
    daily = daily_counts.groupBy("feature", "day").pivot("bin", list(range(bins))).agg(F.sum("n")).fillna(0)
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def each_bin(over) -> Column:
        return F.array(*[F.sum(F.col(str(i))).over(over) for i in range(bins)])

    parts = daily.select("feature", "day", each_bin(earlier).alias("before"), each_bin(whole).alias("total"))
    parts = parts.filter(F.col("before")[0].isNotNull())
    parts = parts.withColumn("after", F.zip_with("total", "before", lambda t, b: t - b))

    def log_likelihood(counts: str) -> Column:
        size = sum((F.col(counts)[i] for i in range(1, bins)), F.col(counts)[0])
        terms = [F.when(F.col(counts)[i] > 0, F.col(counts)[i] * F.log(F.col(counts)[i] / size)).otherwise(0.0) for i in range(bins)]
        return sum(terms[1:], terms[0])

    gain = F.round(log_likelihood("before") + log_likelihood("after") - log_likelihood("total"), 6) + F.lit(0.0)
    best = F.max_by(F.struct("day", "gain", "before", "after"), F.struct("gain", -F.unix_date("day")))
    starts = parts.withColumn("gain", gain).groupBy("feature").agg(best.alias("_b")).select("feature", "_b.*")

    def counts_of(part: str) -> DataFrame:
        return starts.select("feature", F.posexplode(part).alias("bin", "n"))

    stability = psi(counts_of("before"), counts_of("after"), bins=bins)
    return starts.join(stability, "feature").select(
        "feature", F.col("day").alias("start_day"), "gain", "psi", "drifted",
        F.col("baseline_n").alias("before_n"), F.col("current_n").alias("after_n"),
    )
