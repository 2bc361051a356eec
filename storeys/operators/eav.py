"""Entity-attribute-value (EAV) operators: titling, conflicts, pivots, profiling.

``param_values`` holds one row per (calculation, element, parameter) and is by
far the largest table.  Every operator here keeps it distributed: values are
titled by a broadcast join to the fixed ``params`` dictionary, and pivots
group by (calc_id, model_version_element_id), a key with many small groups,
so one very large calculation spreads over all tasks instead of landing in
one.  Per-element groups are bounded by the size of the parameter dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import clean_text, floor_title

ELEMENT_KEY = ["calc_id", "model_version_element_id"]


def titled_values(param_values: DataFrame, params: DataFrame,
                  families: Sequence[str] | None = None, how: str = "inner") -> DataFrame:
    """Value rows with their parameter family and title.

    ``params`` is a fixed dictionary, so it is broadcast.  With ``families``
    only those families are kept; ``how='left'`` keeps rows whose parameter is
    missing from the dictionary, with null family and title.
    """
    p = params.select("param_id", "family", "title")
    if families is not None:
        p = p.filter(F.col("family").isin(list(families)))
    return param_values.join(F.broadcast(p), "param_id", how)


def eav_conflicts(param_values: DataFrame, params: DataFrame) -> DataFrame:
    """(calc, element, parameter) triples holding two or more distinct values.

    Values compare as stored.  ``values`` lists the distinct values sorted,
    ``rows`` counts the rows including repeated copies.
    """
    # A triple holds a handful of rows (its copies), so the value set per
    # group is small; one shuffle finds conflicts and lists their values.
    g = param_values.groupBy("calc_id", "model_version_element_id", "param_id").agg(
        F.array_sort(F.collect_set("value")).alias("values"),
        F.count(F.lit(1)).alias("rows"),
    ).filter(F.size("values") > 1)
    p = F.broadcast(params.select("param_id", "family", "title"))
    return (
        g.join(p, "param_id", "left")
        .select("calc_id", "model_version_element_id", "param_id", "family", "title",
                "values", "rows")
    )


def search_parameters(param_values: DataFrame, params: DataFrame, word: str = "Своб") -> DataFrame:
    """Parameters whose title matches a regular expression, ignoring case for
    all Unicode letters, with their use counts (identical rows once)."""
    hits = params.filter(F.col("title").rlike("(?iu)" + word)).select("param_id", "family", "title")
    usage = (
        param_values.join(F.broadcast(hits.select("param_id")), "param_id", "left_semi")
        .dropDuplicates(["value_id"])
        .groupBy("param_id")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.count_distinct("calc_id", "model_version_element_id").alias("elements"),
        )
    )
    return hits.join(usage, "param_id", "left").select(
        "param_id", "family", "title",
        F.coalesce("uses", F.lit(0)).alias("uses"),
        F.coalesce("elements", F.lit(0)).alias("elements"),
    )


def infer_numeric(param_values: DataFrame, params: DataFrame) -> DataFrame:
    """Whether every non-empty value of each (family, title) is a plain number.

    This is the rule that decides a wide column's type: one non-number makes
    the whole column text.  Each row is reduced to two flags before copies
    are removed, so the de-duplicating shuffle carries ids and flags, not the
    value texts.
    """
    t = clean_text("value")
    flags = param_values.select(
        "value_id", "param_id",
        t.isNotNull().cast("int").alias("_filled"),
        F.coalesce(t.rlike(V.NUMBER_PATTERN), F.lit(False)).cast("int").alias("_number"),
    ).dropDuplicates(["value_id"])
    return titled_values(flags, params).groupBy("family", "title").agg(
        F.sum("_filled").cast("bigint").alias("values"),
        F.sum("_number").cast("bigint").alias("numeric_values"),
    ).withColumn(
        "numeric", (F.col("values") > 0) & (F.col("values") == F.col("numeric_values"))
    ).select("family", "title", "values", "numeric_values", "numeric")


def floor_labels(param_values: DataFrame, params: DataFrame) -> DataFrame:
    """Every distinct raw location floor label with its normalised floor title."""
    floor_ids = params.filter(
        (F.col("family") == V.LOCATION_FAMILY) & (F.col("title") == V.FLOOR_TITLE)
    ).select("param_id")
    return (
        param_values.join(F.broadcast(floor_ids), "param_id", "left_semi")
        .dropDuplicates(["value_id"])
        .groupBy(F.col("value").alias("floor_label"))
        .agg(F.count(F.lit(1)).alias("uses"))
        .select("floor_label", floor_title("floor_label").alias("floor"), "uses")
    )


def _previous(arr: Column, i: Column) -> Column:
    """The element before 0-based position ``i`` (the first one when ``i`` is 0)."""
    return F.element_at(arr, F.greatest(i, F.lit(1)))


def pivot_strict(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot titled values to one row per element, flagging conflicts.

    Input rows carry ``keys`` (which must include calc_id and
    model_version_element_id), ``title`` and ``value``.  Values are trimmed and
    empty text is dropped.  The result has ``keys``, ``attrs`` (title -> value)
    and ``conflicts``: the sorted titles holding two different values, which a
    strict pivot must not resolve silently.  One shuffle on the element key.
    """
    v = clean_text("value")
    pairs = F.array_sort(F.collect_set(F.when(v.isNotNull(), F.struct(F.col("title"), v.alias("v")))))
    g = values.groupBy(*keys).agg(pairs.alias("_pairs"))
    p = F.col("_pairs")
    # Pairs are distinct and sorted by title, so a title equal to its
    # predecessor's holds a second value.
    repeated = F.filter(p, lambda x, i: (i > 0) & (x["title"] == _previous(p, i)["title"]))
    first = F.filter(p, lambda x, i: (i == 0) | (x["title"] != _previous(p, i)["title"]))
    return g.select(
        *keys,
        F.map_from_entries(first).alias("attrs"),
        F.array_distinct(F.transform(repeated, lambda x: x["title"])).alias("conflicts"),
    )


def _with_title(entries: Column, title: str, rank: int) -> Column:
    """Entries of one title and rank."""
    return F.filter(entries, lambda x: (x["title"] == F.lit(title)) & (x["rank"] == F.lit(rank)))


def pivot_first(values: DataFrame, keys: Sequence[str], rank: Column,
                picked: Sequence[tuple[str, int]] = ()) -> DataFrame:
    """Pivot titled values to a map, the first value per title winning.

    Precedence is ``rank`` (e.g. the family order), then the smallest value_id.
    Values are trimmed.  Each (title, rank) of ``picked`` adds a column
    ``picked_<i>`` with that title's first value of that rank alone, trimmed
    (``v``) and as stored (``raw``).  Repeated identical rows collapse naturally.
    """
    entry = F.struct(
        F.col("title"), rank.alias("rank"), F.col("value_id"),
        F.trim(F.col("value")).alias("v"), F.col("value").alias("raw"),
    )
    g = values.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    e = F.col("_e")
    first = F.filter(e, lambda x, i: (i == 0) | (x["title"] != _previous(e, i)["title"]))
    out = [*keys, F.map_from_entries(F.transform(first, lambda x: F.struct(x["title"], x["v"]))).alias("attrs")]
    for i, (title, wanted) in enumerate(picked):
        out.append(F.try_element_at(_with_title(e, title, wanted), F.lit(1)).alias(f"picked_{i}"))
    return g.select(*out)
