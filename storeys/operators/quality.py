"""Data-quality logs of the element table, taken before defaults are filled.

They answer: how many elements does each model version contribute, which
sections map to which morphotype, how many elements lack a location, which
locations have no morphotype or floor type, and how many values each column
is missing.  Element rows can repeat through location matches, so element
counts are distinct (calc_id, model_version_element_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ["construction_object_id", "stage"]


def _elements():
    return F.count_distinct("calc_id", "model_version_element_id")


def model_element_counts(elements: DataFrame) -> DataFrame:
    """Elements per building, stage, model name and version."""
    return elements.groupBy(*SCOPE, "model_name", "version_index").agg(_elements().alias("elements"))


def section_morphotypes(elements: DataFrame) -> DataFrame:
    """Elements per model, section and morphotype, where both are known."""
    e = elements.filter(F.col("section").isNotNull() & F.col("morphotype").isNotNull())
    return e.groupBy(*SCOPE, "model_name", "section", "morphotype").agg(_elements().alias("elements"))


def missing_locations(elements: DataFrame) -> DataFrame:
    """Per scope: elements, and how many lack a section or a floor."""
    per_element = elements.groupBy(*SCOPE, "calc_id", "model_version_element_id").agg(
        F.max(F.col("section").isNull().cast("int")).alias("_ns"),
        F.max(F.col("floor").isNull().cast("int")).alias("_nf"),
    )
    return per_element.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum("_ns").cast("bigint").alias("no_section"),
        F.sum("_nf").cast("bigint").alias("no_floor"),
    )


def unmapped_locations(elements: DataFrame) -> DataFrame:
    """Elements per model, section and floor lacking a morphotype or a floor type."""
    e = elements.filter(F.col("section").isNotNull() & F.col("floor").isNotNull())
    missing = F.array_compact(F.array(
        F.when(F.col("morphotype").isNull(), F.lit("morphotype")),
        F.when(F.col("floor_type").isNull(), F.lit("floor_type")),
    ))
    x = e.select(*SCOPE, "model_name", "section", "floor", "calc_id", "model_version_element_id",
                 F.explode(missing).alias("missing"))
    return x.groupBy(*SCOPE, "model_name", "section", "floor", "missing").agg(_elements().alias("elements"))


def null_profile(elements: DataFrame) -> DataFrame:
    """Null counts of every scalar column and of every attrs title.

    One pass: each element row becomes one (column, is-null) row per scalar
    column and one (attrs.<title>, present) row per title it holds; a single
    aggregation with partial aggregation counts them.  The result has one
    row per column and title (bounded by the parameter dictionary), so the
    total row count is spread to the attrs rows with an unpartitioned window.
    """
    scalar = [f.name for f in elements.schema.fields if f.name != "attrs"]
    entries = F.concat(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("int").alias("is_null"),
                           F.lit(False).alias("is_attr")) for c in scalar]),
        F.transform(F.coalesce(F.map_keys("attrs"), F.array().cast("array<string>")),
                    lambda k: F.struct(F.concat(F.lit("attrs."), k).alias("column_name"),
                                       F.lit(0).alias("is_null"), F.lit(True).alias("is_attr"))),
    )
    counted = elements.select(F.inline(entries)).groupBy("column_name", "is_attr").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_null").alias("_nulls"),
    )
    # Every scalar column is listed even when the table is empty.
    zeros = elements.sparkSession.createDataFrame(
        [(c, False, 0, 0) for c in scalar], "column_name string, is_attr boolean, _n bigint, _nulls bigint"
    )
    g = counted.unionByName(zeros).groupBy("column_name", "is_attr").agg(
        F.sum("_n").alias("_n"), F.sum("_nulls").alias("_nulls"),
    )
    total = F.max(F.when(~F.col("is_attr"), F.col("_n"))).over(Window.partitionBy())
    g = g.withColumn("rows", total)
    return g.select(
        "column_name",
        F.when(F.col("is_attr"), F.col("rows") - F.col("_n")).otherwise(F.col("_nulls")).cast("bigint").alias("nulls"),
        F.col("rows").cast("bigint").alias("rows"),
    )
