"""Score rows with registered model weights, entirely in Spark expressions.

A model version is 369 numbers.  Scoring with one version unrolls them into
literal arithmetic, one projection per layer with each unit a sum of
products, which whole-stage code generation compiles into tight loops.
Scoring rows that name their own version (or with every version) pivots the
registry to one row per version, broadcasts it after a size check, and
evaluates the layers as array expressions: unrolling several versions into
one expression would outgrow what code generation can compile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.functions.network import dense, predicted_class
from reelsense.operators.broadcast import broadcast_if_small

LAYERS = (1, 2, 3)
FEATURE_WIDTH = 4
# A registry holds a handful of versions; above this the join is shuffled.
REGISTRY_BROADCAST_MAX_ROWS = 100_000
# Versions whose weights may be unrolled into one expression.
LITERAL_MAX_VERSIONS = 32


def collect_models(weights: DataFrame, max_versions: int = LITERAL_MAX_VERSIONS) -> dict | None:
    """{(model_name, version): [(weights, bias, activation) per layer]} for complete versions.

    Returns None when the registry holds more than ``max_versions`` versions;
    the number of rows read is bounded by the check.
    """
    limit = max_versions * len(LAYERS) + 1
    rows = weights.select("model_name", "version", "layer", "activation", "weights", "bias").limit(limit).collect()
    if len(rows) >= limit:
        return None
    models: dict = {}
    for r in rows:
        models.setdefault((r.model_name, int(r.version)), {})[int(r.layer)] = (r.weights, r.bias, r.activation)
    return {k: [v[layer] for layer in LAYERS] for k, v in models.items() if set(v) >= set(LAYERS)}


def _activate_literal(z: F.Column, activation: str) -> F.Column:
    if activation == "relu":
        return F.greatest(z, F.lit(0.0))
    if activation == "sigmoid":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    if activation == "tanh":
        return F.tanh(z)
    return z


def forward_literal(rows: DataFrame, models: dict, features: str = "features") -> DataFrame:
    """Add ``probability`` from one model's weights as literal arithmetic, one projection per layer."""
    if len(models) != 1:
        raise ValueError("literal scoring takes exactly one model version")
    (layers,) = models.values()
    out = rows
    prev: list[F.Column] = [F.get(F.col(features), i) for i in range(FEATURE_WIDTH)]
    names: list[str] = []
    for layer, (w, b, act) in enumerate(layers):
        exprs = []
        for j in range(len(b)):
            z = F.lit(float(b[j]))
            for i, x in enumerate(prev):
                z = z + x * F.lit(float(w[i][j]))
            exprs.append(_activate_literal(z, act).alias(f"_l{layer}_{j}"))
        out = out.select("*", *exprs)
        if names:
            out = out.drop(*names)
        names = [f"_l{layer}_{j}" for j in range(len(b))]
        prev = [F.col(n) for n in names]
    return out.withColumnRenamed(names[0], "probability")


def model_table(weights: DataFrame) -> DataFrame:
    """One row per complete (model_name, version): w1, b1, a1 .. w3, b3, a3."""
    cols = []
    for layer in LAYERS:
        pick = F.col("layer") == layer
        cols += [
            F.first(F.when(pick, F.col("weights")), ignorenulls=True).alias(f"w{layer}"),
            F.first(F.when(pick, F.col("bias")), ignorenulls=True).alias(f"b{layer}"),
            F.first(F.when(pick, F.col("activation")), ignorenulls=True).alias(f"a{layer}"),
        ]
    complete = F.lit(True)
    for layer in LAYERS:
        complete = complete & F.col(f"w{layer}").isNotNull() & F.col(f"b{layer}").isNotNull()
    return weights.groupBy("model_name", "version").agg(*cols).filter(complete)


def forward(scored: DataFrame, features: str = "features") -> DataFrame:
    """Add ``probability`` to rows carrying the model columns of :func:`model_table`."""
    out = scored.withColumn("_h1", dense(F.col(features), F.col("w1"), F.col("b1"), F.col("a1")))
    out = out.withColumn("_h2", dense(F.col("_h1"), F.col("w2"), F.col("b2"), F.col("a2")))
    out = out.withColumn("_h3", dense(F.col("_h2"), F.col("w3"), F.col("b3"), F.col("a3")))
    return out.withColumn("probability", F.get(F.col("_h3"), 0)).drop(
        "_h1", "_h2", "_h3", *[f"{p}{layer}" for layer in LAYERS for p in ("w", "b", "a")]
    )


def checked_features(features: str = "features") -> F.Column:
    """The feature vector, raising on a null, NaN or wrong-width input."""
    x = F.col(features)
    ok = x.isNotNull() & (F.size(x) == FEATURE_WIDTH) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v))
    return F.when(ok, x).otherwise(F.raise_error(F.lit("feature vector is null, NaN or not of width 4")))


def score_with_version(
    rows: DataFrame,
    weights: DataFrame,
    model_name: str,
    version: int,
    features: str = "features",
    strict: bool = True,
) -> DataFrame:
    """Score every row with one (model_name, version); adds probability and predicted."""
    x = checked_features(features) if strict else F.col(features)
    one = collect_models(weights.filter((F.col("model_name") == model_name) & (F.col("version") == version)))
    if one:
        out = forward_literal(rows.withColumn(features, x), one, features)
        return out.withColumn("predicted", predicted_class(F.col("probability")))
    model = model_table(weights.filter((F.col("model_name") == model_name) & (F.col("version") == version)))
    model = broadcast_if_small(model.withColumnRenamed("model_name", "_model"), REGISTRY_BROADCAST_MAX_ROWS)
    keyed = rows.withColumn(features, x).withColumn("_model", F.lit(model_name))
    out = forward(keyed.join(model, "_model"), features).drop("_model")
    return out.withColumn("predicted", predicted_class(F.col("probability")))


def _is_version(name_col: str, version_col: str):
    def cond(key) -> F.Column:
        return (F.col(name_col) == F.lit(key[0])) & (F.col(version_col) == F.lit(key[1]))

    return cond


def with_known_version(
    rows: DataFrame, weights: DataFrame, name_col: str = "model_name", version_col: str = "model_version"
) -> DataFrame:
    """Add ``_known``: the served (model name, version) has weights for every layer."""
    models = collect_models(weights)
    if models is not None:
        cond = _is_version(name_col, version_col)
        known = F.lit(False)
        for key in models:
            known = known | cond(key)
        return rows.withColumn("_known", F.coalesce(known, F.lit(False)))
    keys = model_table(weights).select(
        F.col("model_name").alias(name_col), F.col("version").alias(version_col), F.lit(True).alias("_known")
    )
    joined = rows.join(broadcast_if_small(keys, REGISTRY_BROADCAST_MAX_ROWS), [name_col, version_col], "left")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def score_served(
    rows: DataFrame,
    weights: DataFrame,
    features: str = "features",
    name_col: str = "model_name",
    version_col: str = "model_version",
) -> DataFrame:
    """Add ``probability`` from the version named on each row (null for unknown versions or features)."""
    model = broadcast_if_small(
        model_table(weights).withColumnRenamed("model_name", name_col).withColumnRenamed("version", version_col),
        REGISTRY_BROADCAST_MAX_ROWS,
    )
    return forward(rows.join(model, [name_col, version_col], "left"), features)


def score_with_every_version(rows: DataFrame, weights: DataFrame, features: str = "features") -> DataFrame:
    """Score each row with every registered version of every model: one output row per (row, model_name, version).

    The registry is small and size-checked, so the pairing is a broadcast
    equi-join on the model name, not a shuffle of the rows.
    """
    model = broadcast_if_small(model_table(weights), REGISTRY_BROADCAST_MAX_ROWS)
    names = [r.model_name for r in weights.select("model_name").distinct().orderBy("model_name").collect()]
    named = rows.withColumn("model_name", F.explode(F.array(*map(F.lit, names)).cast("array<string>")))
    out = forward(named.join(model, "model_name"), features)
    return out.withColumn("predicted", predicted_class(F.col("probability")))
