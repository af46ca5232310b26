"""A model registry kept as two catalog tables: versions (with stages) and layer weights.

Every change writes complete new contents and moves the table in one step
(see :mod:`reelsense.sources.catalog`), so a reader never sees half a change,
and checks run before anything is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.sources.catalog import replace_table
from reelsense.sources.tables import MODEL_VERSIONS, MODEL_WEIGHTS

MODEL_NAME = "sentiment_classifier"
PRODUCTION, STAGING, ARCHIVED, NO_STAGE = "Production", "Staging", "Archived", "None"
LAYERS = (1, 2, 3)


class RegistryError(ValueError):
    """The registry cannot serve or apply the request."""


class ModelRegistry:
    """Versions and weights of registered models, stored as catalog tables."""

    def __init__(self, spark: SparkSession, prefix: str = "default.registry"):
        self.spark = spark
        self.versions_table = f"{prefix}_model_versions"
        self.weights_table = f"{prefix}_model_weights"

    @classmethod
    def create(
        cls, spark: SparkSession, versions: DataFrame, weights: DataFrame, prefix: str = "default.registry"
    ) -> "ModelRegistry":
        """A registry holding copies of the given tables."""
        reg = cls(spark, prefix)
        replace_table(spark, reg.versions_table, versions.select(*MODEL_VERSIONS.names), comment="Model versions")
        replace_table(spark, reg.weights_table, weights.select(*MODEL_WEIGHTS.names), comment="Model layer weights")
        return reg

    def versions(self) -> DataFrame:
        return self.spark.table(self.versions_table)

    def weights(self) -> DataFrame:
        return self.spark.table(self.weights_table)

    def production_version(self, model_name: str = MODEL_NAME) -> int:
        """The one version whose stage is exactly 'Production'; none or several raise."""
        rows = (
            self.versions()
            .filter((F.col("model_name") == model_name) & (F.col("stage") == PRODUCTION))
            .select("version")
            .distinct()
            .limit(2)
            .collect()
        )
        if len(rows) != 1:
            raise RegistryError(f"{model_name} has {len(rows) or 'no'} Production versions")
        version = int(rows[0].version)
        self.require_weights(model_name, version)
        return version

    def staging_version(self, model_name: str = MODEL_NAME) -> int:
        rows = (
            self.versions()
            .filter((F.col("model_name") == model_name) & (F.col("stage") == STAGING))
            .agg(F.max("version"))
            .collect()
        )
        if rows[0][0] is None:
            raise RegistryError(f"{model_name} has no Staging version")
        return int(rows[0][0])

    def require_weights(self, model_name: str, version: int) -> None:
        """Raise unless the version has weights for every layer."""
        layers = {
            int(r.layer)
            for r in self.weights()
            .filter((F.col("model_name") == model_name) & (F.col("version") == version))
            .select("layer")
            .distinct()
            .collect()
        }
        missing = set(LAYERS) - layers
        if missing:
            raise RegistryError(f"{model_name} v{version} has no weights for layers {sorted(missing)}")

    def next_version(self, model_name: str = MODEL_NAME) -> int:
        """One above every number in use, also that of a registration that stored weights but no version row."""
        used = self.versions().select("model_name", "version").unionByName(self.weights().select("model_name", "version"))
        top = used.filter(F.col("model_name") == model_name).agg(F.max("version")).collect()[0][0]
        return int(top or 0) + 1

    def promote(self, model_name: str, version: int) -> DataFrame:
        """Make ``version`` Production and archive the version it replaces, in one table change."""
        exists = self.versions().filter((F.col("model_name") == model_name) & (F.col("version") == version)).limit(1).count()
        if not exists:
            raise RegistryError(f"{model_name} v{version} is not registered")
        self.require_weights(model_name, version)
        same = F.col("model_name") == model_name
        stage = (
            F.when(same & (F.col("version") == version), F.lit(PRODUCTION))
            .when(same & (F.col("stage") == PRODUCTION), F.lit(ARCHIVED))
            .otherwise(F.col("stage"))
        )
        changed = self.versions().withColumn("stage", stage).select(*MODEL_VERSIONS.names)
        return replace_table(self.spark, self.versions_table, changed, comment="Model versions")

    def register(
        self,
        model_name: str,
        layer_rows: DataFrame,
        description: str | None = None,
        run_ref: str | None = None,
        created_at: dt.datetime | None = None,
        version: int | None = None,
    ) -> int:
        """Append a new version (stage 'None') and its layer rows; existing rows stay unchanged.

        ``layer_rows`` holds layer, activation, weights and bias.
        """
        version = self.next_version(model_name) if version is None else version
        weights = layer_rows.select(
            F.lit(model_name).alias("model_name"),
            F.lit(version).cast("long").alias("version"),
            F.col("layer").cast("long"),
            "activation",
            "weights",
            "bias",
        )
        run_ref = run_ref or uuid.uuid4().hex
        created_at = created_at or dt.datetime.now(dt.timezone.utc)
        new_version = self.spark.createDataFrame(
            [(model_name, version, NO_STAGE, created_at, run_ref, description)], MODEL_VERSIONS
        )
        replace_table(self.spark, self.weights_table, self.weights().unionByName(weights), comment="Model layer weights")
        replace_table(self.spark, self.versions_table, self.versions().unionByName(new_version), comment="Model versions")
        return version

    def layer_rows(self, model_name: str, version: int) -> DataFrame:
        return self.weights().filter((F.col("model_name") == model_name) & (F.col("version") == version))


def layers_to_rows(spark: SparkSession, layers: Sequence[tuple[int, str, list, list]]) -> DataFrame:
    """A layer table from (layer, activation, weights, bias) tuples of one small model."""
    return spark.createDataFrame(
        [(int(a), b, [list(map(float, r)) for r in c], list(map(float, d))) for a, b, c, d in layers],
        "layer long, activation string, weights array<array<double>>, bias array<double>",
    )
