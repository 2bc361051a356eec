"""What changed between two versions of a building model.

Each model's version in use is compared with the one before it.  Both
calculations are pivoted in one pass, each row knowing on which side it
stands, so a comparison costs one read of the values and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import sum_values
from storeys.operators import catalog as C
from storeys.operators import premise_reports as R
from storeys.operators import premises as P
from storeys.operators import volumes as VO
from storeys.operators.eav import pivot_first
from storeys.operators.joins import join_bounded
from storeys.sources.spec import spec_measures


def compared_calcs(versions: DataFrame, model_versions: DataFrame, calcs: DataFrame,
                   param_values: DataFrame, calcs_bound: int | None = None) -> DataFrame:
    """The two calculations to compare for each model, one row each.

    ``versions`` are the versions in use (with building, stage and model).
    Each meets the same model's highest lower version; only versions whose
    newest calculation has values take part, equal version numbers go to the
    smallest id, and models without both sides are left out.  ``is_new`` tells
    the sides apart; ``old_version`` and ``new_version`` stand on both rows.
    """
    used = versions.select("model_id", "construction_object_id", "stage", "model_name",
                           F.col("version_index").alias("used_version")).distinct()
    known = (
        model_versions.select("model_id", "model_version_id", "version_index")
        .join(used, "model_id").where(F.col("version_index") <= F.col("used_version"))
        .join(C.latest_calc(calcs).select("model_version_id", "calc_id"), "model_version_id")
    )
    filled = join_bounded(param_values.select("calc_id"), known.select("calc_id"), "calc_id", "left_semi",
                          calcs_bound).distinct()
    is_new = F.col("version_index") == F.col("used_version")
    side = Window.partitionBy("model_id", "is_new").orderBy(F.col("version_index").desc(), "model_version_id")
    model = Window.partitionBy("model_id")
    return (
        known.join(filled, "calc_id", "left_semi").withColumn("is_new", is_new)
        .withColumn("_place", F.row_number().over(side)).where("_place = 1")
        .withColumn("old_version", F.max(F.when(~F.col("is_new"), F.col("version_index"))).over(model))
        .withColumn("new_version", F.max(F.when(F.col("is_new"), F.col("version_index"))).over(model))
        .where("old_version IS NOT NULL AND new_version IS NOT NULL")
        .select("construction_object_id", "stage", "model_id", "model_name", "old_version", "new_version",
                "calc_id", "is_new")
    )


def _new(value: Column) -> Column:
    return F.when(F.col("is_new"), value)


def _old(value: Column) -> Column:
    return F.when(~F.col("is_new"), value)


def lot_changes(param_values: DataFrame, params: DataFrame, compared: DataFrame,
                calcs_bound: int | None = None) -> DataFrame:
    """Sellable lots that were added, removed, changed or left alone.

    ``compared`` comes from :func:`compared_calcs`.  A lot has changed when the
    sum of its part areas (to two decimals) or its number of rooms has.
    """
    parts = P.premise_parts(param_values, params, compared, calcs_bound)
    sides = compared.select("calc_id", "model_id", "old_version", "new_version", "is_new")
    sold = R.sellable(parts).where(F.col("lot_no").isNotNull()).select(*R.SCOPE, "calc_id", "set", "lot_no", "area", "rooms")
    area = F.coalesce(F.col("area"), F.lit(0.0))
    lots = (
        join_bounded(sold, sides, "calc_id", "inner", calcs_bound)
        .groupBy(*R.SCOPE, "model_id", "old_version", "new_version", "set", "lot_no")
        .agg(F.round(F.sum(_old(area)), 2).alias("old_area"), F.round(F.sum(_new(area)), 2).alias("new_area"),
             F.min(_old(F.col("rooms"))).alias("old_rooms"), F.min(_new(F.col("rooms"))).alias("new_rooms"))
    )
    same = (F.col("old_area") == F.col("new_area")) & F.col("old_rooms").eqNullSafe(F.col("new_rooms"))
    change = (F.when(F.col("old_area").isNull(), "added").when(F.col("new_area").isNull(), "removed")
              .when(same, "unchanged").otherwise("changed"))
    delta = F.coalesce("new_area", F.lit(0.0)) - F.coalesce("old_area", F.lit(0.0))
    return lots.select(*R.SCOPE, "model_id", "old_version", "new_version", "set", "lot_no", change.alias("change"),
                       "old_area", "new_area", F.round(delta, 2).alias("area_delta"), "old_rooms", "new_rooms")


def quantity_changes(param_values: DataFrame, params: DataFrame, compared: DataFrame, spec: DataFrame,
                     calcs_bound: int | None = None) -> DataFrame:
    """Old and new total of each take-off measure per model and element class.

    A class that one version lacks totals 0 there.  ``delta_pct`` is null when
    there was nothing before.
    """
    measures = spec_measures(spec).distinct()
    # Only the class and the measures are read; no other title matters here.
    titles = measures.select(F.col("measure").alias("title")).distinct()
    needed = params.join(F.broadcast(titles), "title", "left_semi").unionByName(
        params.where(F.col("title") == V.ELEMENT_CLASS_TITLE)).select(*params.columns).distinct()
    chosen = VO.elements_of_class(param_values, params, compared, spec, calcs_bound)
    values = VO.element_values(param_values, needed, compared, chosen, calcs_bound)
    elements = pivot_first(values, VO.ELEMENT_KEY, F.col("family_rank")).withColumn(
        "element_class", F.col("attrs")[V.ELEMENT_CLASS_TITLE])
    amount = VO.measure_value()
    totals = (
        join_bounded(elements, compared, "calc_id", "inner", calcs_bound)
        .join(F.broadcast(measures), "element_class")
        .groupBy("construction_object_id", "stage", "model_id", "model_name", "old_version", "new_version",
                 "element_class", "measure")
        .agg(sum_values(_old(amount)).alias("old_total"), sum_values(_new(amount)).alias("new_total"))
    )
    return totals.withColumn("delta", F.round(F.col("new_total") - F.col("old_total"), 3)).withColumn(
        "delta_pct", F.try_divide(F.col("delta"), F.col("old_total")) * 100)
