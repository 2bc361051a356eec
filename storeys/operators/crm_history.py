"""The sales extract against the model as it was when the extract was exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.operators import catalog as C
from storeys.operators import crm as CR
from storeys.operators import premises as P
from storeys.operators.joins import join_bounded
from storeys.operators.ordered import running
from storeys.operators.premise_reports import SCOPE
from storeys.session import checkpoint_dir


def versions_in_force(instants: DataFrame, models: DataFrame, model_stages: DataFrame, stages: DataFrame,
                      model_versions: DataFrame) -> DataFrame:
    """``instants`` (building, stage, at) with the premises version in force then.

    That is the highest version number among those created by then, over all
    active models of the building and stage; ties go to the latest created,
    then to the smallest id.  ``newer_versions`` counts those created later.
    Versions and instants are sorted together by time and the highest version
    so far is carried forward, so no instant is paired with every version.
    """
    active = C.active_models(models, model_stages, stages, V.MODEL_PREMISE).select("model_id", *SCOPE)
    versions = model_versions.select("model_version_id", "model_id", "version_index", "created_at").join(active, "model_id")
    strength = Window.partitionBy(*SCOPE).orderBy("version_index", "created_at", F.desc("model_version_id"))
    version = F.struct(F.row_number().over(strength).alias("strength"), "model_version_id", "version_index")
    events = versions.select(*SCOPE, F.col("created_at").alias("at"), F.lit(False).alias("asks"), version.alias("version"),
                             "model_version_id")
    asked = instants.select(*SCOPE, "at", F.lit(True).alias("asks"), F.lit(None).cast(events.schema["version"].dataType)
                            .alias("version"), F.lit(None).cast("string").alias("model_version_id")).distinct()
    passed = running(events.unionByName(asked), SCOPE, ["at", "asks", "model_version_id"],
                     sums={"older": (~F.col("asks")).cast("long")}, maxima={"found": F.col("version")})
    known = versions.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("versions"))
    return passed.where("asks").join(known, SCOPE, "left").select(
        *SCOPE, "at", "found.model_version_id", "found.version_index",
        (F.coalesce("versions", F.lit(0)) - F.col("older")).alias("newer_versions"))


def crm_as_of(crm: DataFrame, models: DataFrame, model_stages: DataFrame, stages: DataFrame, model_versions: DataFrame,
              calcs: DataFrame, param_values: DataFrame, params: DataFrame, calcs_bound: int | None = None) -> DataFrame:
    """Each sales lot of each design stage against the lots of the version in
    force when it was exported.

    ``crm`` is :func:`storeys.operators.crm.crm_clean` output with
    ``exported_at``.  ``status`` tells whether there was no version yet, the
    version has no values, it has no such lot, or the lot matched.
    """
    checkpoint_dir(crm.sparkSession)
    scopes = C.stage_scopes(model_stages, stages).where("stage IS NOT NULL").select(*SCOPE).distinct()
    sales = crm.join(scopes, "construction_object_id").withColumnRenamed("exported_at", "at")
    versions = versions_in_force(sales.select(*SCOPE, "at").distinct(), models, model_stages, stages, model_versions)
    newest = C.latest_calc(calcs).select("model_version_id", "calc_id")
    # One row per instant: far fewer than sales rows, and used three times.
    asked = versions.join(newest, "model_version_id", "left").checkpoint()
    chosen = asked.where("calc_id IS NOT NULL").select(*SCOPE, "calc_id").distinct()
    filled = join_bounded(param_values.select("calc_id"), chosen.select("calc_id"), "calc_id", "left_semi",
                          calcs_bound).distinct().withColumn("filled", F.lit(True))

    by_calc = [*SCOPE, "calc_id"]
    parts = P.premise_parts(param_values, params, chosen, calcs_bound)
    lots = CR.view_from_candidates(CR.lot_candidates(parts, by_calc), by_calc).select(
        F.col("calc_id").alias("lot_calc"), F.col("premise_no").alias("premise_no_bim"), F.col("total_area").alias("bim_area"),
        *[F.col(k).alias(f"lot_{k}") for k in CR.MATCH_KEYS])
    same = F.col("calc_id") == F.col("lot_calc")
    for k in CR.MATCH_KEYS:
        same &= F.col(k).eqNullSafe(F.col(f"lot_{k}"))
    matched = sales.join(asked.join(filled, "calc_id", "left"), [*SCOPE, "at"]).join(lots, same, "left")
    total_crm, total_bim = (F.coalesce(c, F.lit(0.0)) for c in ("total_area", "bim_area"))
    status = (F.when(F.col("model_version_id").isNull(), "no version").when(F.col("filled").isNull(), "no values")
              .when(F.col("premise_no_bim").isNull(), "no lot").otherwise("matched"))
    return matched.select(
        "crm_id", *SCOPE, "model_version_id", "version_index", "newer_versions",
        F.col("premise_no").alias("premise_no_crm"), "premise_no_bim", total_crm.alias("total_crm"),
        total_bim.alias("total_bim"), (total_crm - total_bim).alias("total_delta"), status.alias("status"))
