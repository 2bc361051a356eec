"""How single values and elements live on from one calculation or version to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.operators import volumes as VO
from storeys.operators.eav import pivot_first
from storeys.operators.joins import join_bounded
from storeys.operators.ordered import running

VALUE_KEY = ["model_version_id", "model_version_element_id", "param_id", "value"]


def value_history(param_values: DataFrame, params: DataFrame, calcs: DataFrame,
                  calcs_bound: int | None = None) -> DataFrame:
    """The periods over which each element's parameter kept a value.

    A version's calculations that have values are numbered by time (equal times
    by descending id).  A period is an unbroken run of them in which the element
    has the value; ``valid_to`` is when the calculation after the run was made,
    null while the value still holds.  Repeated rows count once.  Values are
    shuffled once, by element, parameter and value.
    """
    filled = join_bounded(param_values.select("calc_id"), calcs.select("calc_id"), "calc_id", "left_semi",
                          calcs_bound).distinct()
    in_time = Window.partitionBy("model_version_id").orderBy("created_at", F.desc("calc_id"))
    numbered = calcs.join(filled, "calc_id", "left_semi").select(
        "calc_id", "model_version_id", "created_at", F.row_number().over(in_time).alias("number"),
        F.lead("created_at").over(in_time).alias("next_at"))
    rows = join_bounded(param_values.select("calc_id", *VALUE_KEY[1:]), numbered, "calc_id", "inner", calcs_bound)
    # Within a run, the number of the calculation and the row's rank rise together.
    rank = F.row_number().over(Window.partitionBy(*VALUE_KEY).orderBy("number"))
    held = rows.repartition(*VALUE_KEY).dropDuplicates([*VALUE_KEY, "calc_id"]).withColumn("run", F.col("number") - rank)
    runs = held.groupBy(*VALUE_KEY, "run").agg(
        F.min(F.struct("number", "calc_id", "created_at")).alias("first"),
        F.max(F.struct("number", "calc_id", "next_at")).alias("last"), F.count(F.lit(1)).alias("calcs"))
    return runs.join(F.broadcast(params.select("param_id", "title")), "param_id", "left").select(
        "model_version_id", "model_version_element_id", "param_id", "title", "value",
        F.col("first.calc_id").alias("first_calc_id"), F.col("last.calc_id").alias("last_calc_id"), "calcs",
        F.col("first.created_at").alias("valid_from"), F.col("last.next_at").alias("valid_to"))


def element_matches(param_values: DataFrame, params: DataFrame, compared: DataFrame, spec: DataFrame,
                    calcs_bound: int | None = None) -> DataFrame:
    """Elements of each volumes model's old and new version, paired by what they are.

    ``compared`` comes from :func:`storeys.operators.changes.compared_calcs`.
    Element ids change between versions, so elements are the same when all their
    titles and texts are.  The first of several equal old elements is paired with
    the first new one, and so on; the rest stay alone.  Elements are numbered by
    :func:`~storeys.operators.ordered.running`, so thousands of equal ones are
    no burden on one task, and the numbered sides meet one to one.
    """
    chosen = VO.elements_of_class(param_values, params, compared, spec, calcs_bound)
    elements = pivot_first(VO.element_values(param_values, params, compared, chosen, calcs_bound),
                           VO.ELEMENT_KEY, F.col("family_rank"))
    sides = compared.select("calc_id", "construction_object_id", "stage", "model_id", "old_version", "new_version", "is_new")
    content = F.sha2(F.to_json(F.array_sort(F.map_entries("attrs"))), 256)
    rows = join_bounded(elements, sides, "calc_id", "inner", calcs_bound).select(
        "construction_object_id", "stage", "model_id", "old_version", "new_version", "is_new",
        F.col("attrs")[V.ELEMENT_CLASS_TITLE].alias("element_class"), content.alias("content"),
        F.col("model_version_element_id").alias("element_id"))
    numbered = running(rows, ["model_id", "is_new", "content"], ["element_id"], sums={"place": F.lit(1).cast("long")})
    met = numbered.groupBy("construction_object_id", "stage", "model_id", "old_version", "new_version", "element_class",
                           "content", "place").agg(
        F.max(F.when(~F.col("is_new"), F.col("element_id"))).alias("old_element_id"),
        F.max(F.when(F.col("is_new"), F.col("element_id"))).alias("new_element_id"))
    status = (F.when(F.col("old_element_id").isNull(), "added").when(F.col("new_element_id").isNull(), "removed")
              .otherwise("kept"))
    return met.drop("content", "place").withColumn("status", status)
