"""Quantities expected of a building, from what floors like its own needed elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.operators import catalog as C

PAIR = ["element_class", "measure"]
KIND = ["morphotype", "floor_type"]


def quantity_estimate(object_sections: DataFrame, object_floors: DataFrame, norms: DataFrame) -> DataFrame:
    """Per building and each (class, measure) with norms: the sum of its floors' norms.

    A floor's norm is that of its section's morphotype and its own floor type.
    Floors without one add nothing and are counted in ``floors_without_norm``.
    ``norms`` is read twice, so pass a stored table.  It has at most one row per
    take-off measure, morphotype and floor type, which are all fixed lists;
    that bounds what is broadcast and the pairs that pass the driver.
    """
    pairs = norms.select(*PAIR).distinct().collect()
    listed = F.array(*[F.struct(F.lit(p[0]).alias(PAIR[0]), F.lit(p[1]).alias(PAIR[1])) for p in pairs]).cast(
        "array<struct<element_class:string,measure:string>>")
    sections = C.section_dim(object_sections).select("construction_object_section_id", "morphotype")
    floors = (
        C.floor_dim(object_sections, object_floors).join(sections, "construction_object_section_id")
        .fillna(V.MISSING, subset=KIND)
        .groupBy("construction_object_id", *KIND).agg(F.count(F.lit(1)).alias("n"))
    )
    wanted = floors.select("*", F.inline(listed))
    met = wanted.join(F.broadcast(norms.select(*PAIR, *KIND, "norm")), [*PAIR, *KIND], "left")
    return met.groupBy("construction_object_id", *PAIR).agg(
        F.sum(F.coalesce(F.col("norm") * F.col("n"), F.lit(0.0))).alias("estimate"),
        F.sum("n").alias("floors"),
        F.sum(F.when(F.col("norm").isNull(), F.col("n")).otherwise(0)).alias("floors_without_norm"))
