"""Structural elements and the volume reports built on them.

:func:`volume_elements` builds one row per element of the take-off spec's
classes, with lineage, section and floor context and an ``attrs`` map of all
its parameters.  The reports then explode the spec's measures and aggregate
per floor (totals), per morphotype and floor type (norms, deviations,
distributions) or per spec row (bill of quantities).

The spec is a fixed, small table and is broadcast.  Elements are selected by
class with a semi join before the other families are read, so the pivot only
sees elements that are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import clean_text, sum_values, floor_title, parse_number
from storeys.operators import catalog as C
from storeys.operators.eav import pivot_first, titled_values
from storeys.operators.joins import join_bounded
from storeys.session import checkpoint_dir
from storeys.sources.spec import spec_measures

ELEMENT_KEY = ["calc_id", "model_version_element_id"]
GROUP = ["element_class", "measure", "morphotype", "floor_type"]
TOTAL_KEY = ["element_class", "measure", "construction_object_id", "stage",
             "morphotype", "section", "floor", "floor_type"]


def family_rank():
    """Family precedence of the first-wins pivot: recognition first."""
    expr = None
    for i, fam in enumerate(V.VOLUME_FAMILIES):
        cond = F.col("family") == fam
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr


def elements_of_class(param_values: DataFrame, params: DataFrame, calcs: DataFrame,
                      spec: DataFrame, calcs_bound: int | None = None) -> DataFrame:
    """(calc_id, element) of the chosen calculations whose class name, trimmed,
    is a spec class.  Only the class-name parameter is read."""
    class_param = params.filter(
        (F.col("family") == "recognition") & (F.col("title") == V.ELEMENT_CLASS_TITLE)
    ).select("param_id")
    classes = spec.select("element_class").distinct()
    rows = param_values.join(F.broadcast(class_param), "param_id", "left_semi")
    return (
        join_bounded(rows, calcs.select("calc_id"), "calc_id", "left_semi", calcs_bound)
        .join(F.broadcast(classes), F.trim(F.col("value")) == classes["element_class"], "left_semi")
        .select(*ELEMENT_KEY)
        .distinct()
    )


def element_values(param_values: DataFrame, params: DataFrame, calcs: DataFrame, chosen: DataFrame,
                   calcs_bound: int | None = None) -> DataFrame:
    """Titled values of the chosen elements in the four families, stacked.

    Each row carries ``family`` and ``family_rank`` (0 recognition, 1
    standard, 2 calculation, 3 location: the precedence of the first-wins
    pivot).  ``chosen`` holds (calc_id, model_version_element_id).
    """
    in_calcs = join_bounded(param_values, calcs.select("calc_id"), "calc_id", "left_semi", calcs_bound)
    return (
        titled_values(in_calcs, params, V.VOLUME_FAMILIES)
        .join(chosen, ELEMENT_KEY, "left_semi")
        .select(*ELEMENT_KEY, "value_id", "param_id", "family", "title", "value",
                family_rank().alias("family_rank"))
    )


# Sections and floors are read from the location family alone.
LOCATION_RANK = V.VOLUME_FAMILIES.index("location")

LINEAGE = ["construction_object_id", "object_name", "stage", "model_id", "model_name", "version_index"]


def element_lineage(elements: DataFrame, calcs: DataFrame, construction_objects: DataFrame,
                    calcs_bound: int | None = None) -> DataFrame:
    """Elements (any frame with calc_id) with their building, building name,
    stage, model name and version; the frame's own columns are kept."""
    lineage = calcs.select("calc_id", "construction_object_id", "stage", "model_id", "model_name",
                           "version_index")
    names = construction_objects.select("construction_object_id", F.col("name").alias("object_name"))
    # Names join the few chosen calculations, so elements meet one small table.
    named = lineage.join(names, "construction_object_id", "left")
    return join_bounded(elements, named, "calc_id", "inner", calcs_bound)


def enrich_location(elements: DataFrame, object_sections: DataFrame, object_floors: DataFrame) -> DataFrame:
    """Add section and floor context: the section of the same building whose
    title equals ``section``, then that section's floor titled ``floor``.

    Both joins are left joins: unmatched elements keep nulls, and repeated
    matches repeat the element.
    """
    sections = C.section_dim(object_sections)
    floors = C.floor_dim(object_sections, object_floors).select(
        "construction_object_section_id", "floor", "floor_type", "floor_is_parking"
    )
    return (
        elements.join(sections, ["construction_object_id", "section"], "left")
        .join(floors, ["construction_object_section_id", "floor"], "left")
    )


def located_elements(param_values: DataFrame, params: DataFrame, calcs: DataFrame, spec: DataFrame,
                     calcs_bound: int | None = None) -> DataFrame:
    """(calc_id, element, element_class, section, floor_label, floor, attrs) of the
    spec classes' elements.

    Steps: select elements by class (:func:`elements_of_class`), read their
    values in the four families (:func:`element_values`) and pivot with the first
    non-null value per title winning in family order, then smallest value_id.
    ``section`` is the location section title, ``floor_label`` the raw floor
    label and ``floor`` its normalised title.

    ``calcs_bound`` bounds the rows of ``calcs`` (see
    :mod:`storeys.operators.joins`).  The selected elements are joined on the
    element key, so the pivot reuses that partitioning and a very large
    calculation still spreads over all tasks.
    """
    chosen = elements_of_class(param_values, params, calcs, spec, calcs_bound)
    values = element_values(param_values, params, calcs, chosen, calcs_bound)
    wide = pivot_first(values, ELEMENT_KEY, F.col("family_rank"),
                       picked=[(V.SECTION_TITLE, LOCATION_RANK), (V.FLOOR_TITLE, LOCATION_RANK)])
    return wide.select(
        *ELEMENT_KEY,
        F.col("attrs")[V.ELEMENT_CLASS_TITLE].alias("element_class"),
        F.col("picked_0.v").alias("section"),
        F.col("picked_1.raw").alias("floor_label"),
        floor_title("picked_1.raw").alias("floor"),
        "attrs",
    )


def described_elements(located: DataFrame, calcs: DataFrame, object_sections: DataFrame, object_floors: DataFrame,
                       construction_objects: DataFrame, calcs_bound: int | None = None) -> DataFrame:
    """:func:`located_elements` with lineage (:func:`element_lineage`) and section
    and floor context (:func:`enrich_location`)."""
    e = element_lineage(located, calcs, construction_objects, calcs_bound)
    return enrich_location(e, object_sections, object_floors).select(
        "construction_object_id", "object_name", "stage", "model_id", "model_name",
        "version_index", *ELEMENT_KEY, "element_class", "section", "floor_label", "floor",
        "construction_object_section_id", "morphotype", "section_is_parking",
        "floor_type", "floor_is_parking", "attrs",
    )


def volume_elements(param_values: DataFrame, params: DataFrame, calcs: DataFrame,
                    spec: DataFrame, object_sections: DataFrame, object_floors: DataFrame,
                    construction_objects: DataFrame, calcs_bound: int | None = None) -> DataFrame:
    """The wide element table of the spec's classes for all buildings and stages."""
    return described_elements(located_elements(param_values, params, calcs, spec, calcs_bound), calcs,
                              object_sections, object_floors, construction_objects, calcs_bound)


def fill_defaults(elements: DataFrame, columns=("morphotype", "section", "floor", "floor_type")) -> DataFrame:
    """Replace nulls in the report's text columns by the missing marker."""
    return elements.fillna(V.MISSING, subset=list(columns))


def measure_value():
    """The amount an element contributes to ``measure``: 1 for the count
    measure, else its attrs value parsed as a number, 0 when missing."""
    return F.when(F.col("measure") == V.COUNT_MEASURE, F.lit(1.0)).otherwise(
        F.coalesce(parse_number(F.try_element_at(F.col("attrs"), F.col("measure"))), F.lit(0.0))
    )


def floor_totals(elements: DataFrame, spec: DataFrame) -> DataFrame:
    """Total of each spec measure per class, building, stage, section and floor."""
    m = F.broadcast(spec_measures(spec))
    e = fill_defaults(elements).join(m, "element_class")
    return (
        e.groupBy(*TOTAL_KEY)
        .agg(sum_values(measure_value()).alias("total"), F.min("object_name").alias("object_name"))
        .select("element_class", "measure", "construction_object_id", "object_name", "stage",
                "morphotype", "section", "floor", "floor_type", "total")
    )


def floor_norms(totals: DataFrame) -> DataFrame:
    """Unweighted mean of floor totals per class, measure, morphotype and floor type."""
    return totals.groupBy(*GROUP).agg(
        F.avg("total").alias("norm"), F.count(F.lit(1)).alias("floors")
    )


def floor_deviations(totals: DataFrame, norms: DataFrame | None = None) -> DataFrame:
    """Each floor total against its group's norm, as an absolute percentage.

    Norms hold one row per (class, measure, morphotype, floor type): spec
    classes and measures come from the fixed spec, morphotypes and floor types
    from their dictionaries, so the norms are bounded by dictionary sizes and
    broadcast; the floor totals are never shuffled by group.
    """
    if norms is None:
        # Totals (one row per floor) feed both the norms and the join, so they
        # are checkpointed once instead of being recomputed from the elements.
        checkpoint_dir(totals.sparkSession)
        totals = totals.checkpoint()
        norms = floor_norms(totals)
    d = totals.join(F.broadcast(norms.select(*GROUP, "norm")), GROUP)
    return d.select(
        "element_class", "measure", "construction_object_id", "object_name", "stage",
        "morphotype", "section", "floor", "floor_type", "total", "norm",
        (F.abs(F.try_divide(F.col("total") - F.col("norm"), F.col("norm"))) * 100).alias("deviation_pct"),
    )


def floor_distribution(totals: DataFrame) -> DataFrame:
    """Exact count, minimum, quartiles and maximum of floor totals per group.

    The quantile at p interpolates linearly at position p*(n-1) of the sorted
    totals.  Exact ranks come from one global sort: range partitioning splits
    a group holding a large share of the totals over several tasks, and
    ``monotonically_increasing_id`` numbers the rows of each sorted partition
    consecutively.  The numbered rows are checkpointed (to the session's
    checkpoint folder) so every later step sees the same ids; a small table
    of per-(group, partition) counts, bounded by groups x partitions, then
    turns ids into ranks.  No group is ever gathered into one task.
    """
    spark = totals.sparkSession
    checkpoint_dir(spark)
    ordered = (
        totals.select(*GROUP, "total").orderBy(*GROUP, "total")
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_p", F.shiftright(F.col("_id"), 33))
        .checkpoint()
    )
    blocks = ordered.groupBy(*GROUP, "_p").agg(
        F.min("_id").alias("_start"), F.count(F.lit(1)).alias("_rows"),
    )
    in_group = Window.partitionBy(*GROUP)
    blocks = blocks.withColumn(
        "_offset", F.sum("_rows").over(in_group.orderBy("_p")) - F.col("_rows")
    ).withColumn("_n", F.sum("_rows").over(in_group))
    b = F.broadcast(blocks.select(*[F.col(c).alias(f"b_{c}") for c in (*GROUP, "_p", "_start", "_offset", "_n")]))
    cond = None
    for c in (*GROUP, "_p"):
        eq = ordered[c].eqNullSafe(b[f"b_{c}"])
        cond = eq if cond is None else cond & eq
    ranked = ordered.join(b, cond).select(
        *GROUP, "total", F.col("b__n").alias("_n"),
        (F.col("b__offset") + F.col("_id") - F.col("b__start")).alias("_i"),
    )
    positions = {}
    keep = None
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("_n") - 1) * p
        positions[name] = (F.floor(pos), F.ceil(pos), pos - F.floor(pos))
        hit = (F.col("_i") == F.floor(pos)) | (F.col("_i") == F.ceil(pos))
        keep = hit if keep is None else keep | hit
    keep = keep | (F.col("_i") == 0) | (F.col("_i") == F.col("_n") - 1)
    aggs = [
        F.first("_n").alias("floors"),
        F.max(F.when(F.col("_i") == 0, F.col("total"))).alias("min"),
        F.max(F.when(F.col("_i") == F.col("_n") - 1, F.col("total"))).alias("max"),
    ]
    for name, (lo, hi, frac) in positions.items():
        lo_v = F.max(F.when(F.col("_i") == lo, F.col("total")))
        hi_v = F.max(F.when(F.col("_i") == hi, F.col("total")))
        aggs.append((lo_v + (hi_v - lo_v) * F.max(frac)).alias(name))
    return ranked.filter(keep).groupBy(*GROUP).agg(*aggs).select(
        *GROUP, "floors", "min", "q1", "median", "q3", "max"
    )


def floor_distribution_approx(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Like :func:`floor_distribution`, with quartiles from a bounded sketch.

    Each quartile is an actual total whose rank is within n/accuracy of the
    exact position, and memory per group stays bounded whatever its size.
    """
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], accuracy)
    return totals.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("floors"), F.min("total").alias("min"),
        q.alias("_q"), F.max("total").alias("max"),
    ).select(*GROUP, "floors", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max")


def bill_of_quantities(elements: DataFrame, spec: DataFrame, releases: DataFrame) -> DataFrame:
    """Per spec row, measures totalled by building name, stage and the row's keys.

    Missing or empty key values become the missing marker.  ``releases`` maps
    object_name to release_name (see :func:`storeys.operators.catalog.object_releases`).
    """
    rows = spec.select("element_class", "group_keys", F.explode("measures").alias("measure")).distinct()
    e = elements.join(F.broadcast(rows), "element_class")
    group_values = F.transform(
        F.col("group_keys"),
        lambda k: F.coalesce(clean_text(F.try_element_at(F.col("attrs"), k)), F.lit(V.MISSING)),
    )
    g = (
        e.withColumn("group_values", group_values)
        .groupBy("object_name", "stage", "element_class", "group_keys", "group_values", "measure")
        .agg(sum_values(measure_value()).alias("value"))
    )
    return g.join(releases.select("object_name", "release_name"), "object_name", "left").select(
        "object_name", "stage", "element_class", "group_keys", "group_values", "measure",
        "value", "release_name",
    )
