"""Buildings against their own earlier stages and against the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeys.functions import sum_values
from storeys.operators import volumes as VO
from storeys.operators.joins import join_bounded
from storeys.operators.premise_reports import SCOPE
from storeys.session import checkpoint_dir
from storeys.sources.spec import spec_measures

FIGURE = ["report", "section", "ordinal"]


def stage_drift(passport: DataFrame, stages: DataFrame) -> DataFrame:
    """Every passport figure of a building against the design stage before.

    ``passport`` has one row per scope and figure (``report``, ``section``,
    ``ordinal``) with ``item`` and ``value``, and is read twice.  Stages follow
    ``model_stage_order``, then the title.  A figure that one of the two stages
    lacks has a null value there.
    """
    order = stages.groupBy(F.col("title").alias("stage")).agg(F.min("model_stage_order").alias("place"))
    in_building = Window.partitionBy("construction_object_id").orderBy(F.col("place").asc_nulls_last(), "stage")
    steps = passport.select(*SCOPE).distinct().join(F.broadcast(order), "stage", "left").select(
        *SCOPE, F.lag("stage").over(in_building).alias("before"), F.lead("stage").over(in_building).alias("after"))
    # A figure is the new one in the step that leads to its stage, the old one in the next.
    roles = F.filter(F.array(
        F.struct(F.col("before").alias("old_stage"), F.col("stage").alias("new_stage"), F.lit(True).alias("is_new")),
        F.struct(F.col("stage").alias("old_stage"), F.col("after").alias("new_stage"), F.lit(False).alias("is_new")),
    ), lambda r: r["old_stage"].isNotNull() & r["new_stage"].isNotNull())
    moved = passport.join(steps, SCOPE).select("construction_object_id", *FIGURE, "item", "value", F.inline(roles)).groupBy(
        "construction_object_id", "old_stage", "new_stage", *FIGURE).agg(
        F.min("item").alias("item"), F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
    delta = F.round(F.col("new_value") - F.col("old_value"), 2)
    return moved.select(
        "construction_object_id", "old_stage", "new_stage", "report", "ordinal", "section", "item", "old_value", "new_value",
        delta.alias("delta"), (F.try_divide(delta, F.abs("old_value")) * 100).alias("delta_pct"))


def material_intensity(elements: DataFrame, calcs: DataFrame, spec: DataFrame, floor_areas: DataFrame,
                       calcs_bound: int | None = None) -> DataFrame:
    """Material quantities per square metre of each building and stage, beside the
    portfolio's figure for the stage.

    ``elements`` is :func:`storeys.operators.volumes.located_elements` output and
    ``floor_areas`` :func:`storeys.operators.premise_reports.sfa_gfa` output; a
    scope without areas has totals only.
    """
    checkpoint_dir(elements.sparkSession)
    scopes = calcs.where("construction_object_id IS NOT NULL AND stage IS NOT NULL").select("calc_id", *SCOPE)
    totals = join_bounded(elements, scopes, "calc_id", "inner", calcs_bound).join(
        F.broadcast(spec_measures(spec)), "element_class").groupBy(*SCOPE, "element_class", "measure").agg(
        sum_values(VO.measure_value()).alias("total"))
    areas = floor_areas.groupBy(*SCOPE).agg(
        F.sum(F.when(F.col("item").endswith("sfa"), F.col("area"))).alias("sellable_area"),
        F.sum(F.when(F.col("item").endswith("gfa"), F.col("area"))).alias("gross_area"))
    rows = totals.join(areas, SCOPE, "left").checkpoint()
    # Stages, classes and measures are fixed dictionaries, so the portfolio's figures are few.
    portfolio = rows.where("gross_area > 0").groupBy("stage", "element_class", "measure").agg(
        (F.sum("total") / F.sum("gross_area")).alias("stage_per_gross_m2"))
    return rows.join(F.broadcast(portfolio), ["stage", "element_class", "measure"], "left").select(
        *SCOPE, "element_class", "measure", "total", "sellable_area", "gross_area",
        F.try_divide("total", "sellable_area").alias("per_sellable_m2"),
        F.try_divide("total", "gross_area").alias("per_gross_m2"), "stage_per_gross_m2")
