"""Which buildings and design stages can be reported, and what the others lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.operators import catalog as C

SCOPE = ["construction_object_id", "stage"]
KEY = [*SCOPE, "model_type"]


def _typed(frames: dict[str, DataFrame]) -> DataFrame:
    """The frames of each model type on top of each other, with ``model_type``."""
    return reduce(DataFrame.unionByName,
                  [df.withColumn("model_type", F.lit(model_type)) for model_type, df in frames.items()])


def report_readiness(requests: DataFrame, scopes: DataFrame, active: dict[str, DataFrame],
                     versions: dict[str, DataFrame], calcs: DataFrame, filled: dict[str, DataFrame]) -> DataFrame:
    """One row per requested (building, stage) and model type.

    ``status`` names the first thing missing: a design stage, a model, a
    version, a calculation or rows; else it is ``ready``.  ``scopes`` are the
    existing design stages.  ``active``, ``versions`` and ``filled`` hold, per
    model type, the active models, the versions in use and the scopes for
    which the reports' base table has rows.
    """
    wanted = requests.select(*SCOPE, F.explode(F.array(F.lit(V.MODEL_PREMISE), F.lit(V.MODEL_VOLUMES))).alias(
        "model_type")).distinct()
    staged = scopes.select(*SCOPE).distinct().withColumn("has_stage", F.lit(True))
    models = _typed({k: df.select(*SCOPE) for k, df in active.items()}).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("models"))
    newest = C.latest_calc(calcs).select("model_version_id", "created_at")
    in_use = _typed({k: df.select(*SCOPE, "model_version_id", "version_index") for k, df in versions.items()}).join(
        newest, "model_version_id", "left").groupBy(*KEY).agg(
        F.max("version_index").alias("version_index"), F.max("created_at").alias("calculated_at"))
    rows = _typed({k: df.select(*SCOPE) for k, df in filled.items()}).distinct().withColumn("has_rows", F.lit(True))
    status = (
        F.when(F.col("has_stage").isNull(), "no stage").when(F.col("models").isNull(), "no model")
        .when(F.col("version_index").isNull(), "no version").when(F.col("calculated_at").isNull(), "no calculation")
        .when(F.col("has_rows").isNull(), "no rows").otherwise("ready")
    )
    return (
        wanted.join(staged, SCOPE, "left").join(models, KEY, "left").join(in_use, KEY, "left").join(rows, KEY, "left")
        .select(*KEY, status.alias("status"), F.coalesce("models", F.lit(0).cast("long")).alias("models"),
                "version_index", "calculated_at")
    )
