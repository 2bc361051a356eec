"""Parameters that repeat one another under different titles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.functions import clean_text
from storeys.operators.eav import titled_values
from storeys.session import checkpoint_dir

PARAMETER = ["family", "title"]
# Widens the bands of set sizes, for sizes that are estimates.
SLACK = 0.1


def parameter_twins(param_values: DataFrame, params: DataFrame, least: float = 0.8, fewest: int = 2,
                    precision: int = 12) -> DataFrame:
    """Pairs of parameters whose sets of texts are alike, each pair once.

    ``similarity`` is the number of texts both have over the number that either
    has, and at least ``least``.  ``same_places`` is the same for texts together
    with the element that holds them: near 1 the titles are copies of each
    other, near 0 they only share a vocabulary.  Texts are trimmed, empty ones and
    repeated rows do not count.  Parameters of less than ``fewest`` texts are left
    out: flags only ever hold one, so each would match all others.

    Sets are held as theta sketches: exact up to about ``2 ** precision`` texts,
    beyond that within a few per cent.  Sketches are merged before the shuffle,
    so a single row per parameter and task moves, and they are checkpointed, so
    the values are read once.
    Alike sets have alike sizes, so only parameters in neighbouring bands of
    size are compared.
    """
    text = clean_text("value")
    place = F.when(text.isNotNull(), F.xxhash64("calc_id", "model_version_element_id", text))
    sets = titled_values(param_values, params).groupBy(*PARAMETER).agg(
        F.theta_sketch_agg(text, precision).alias("texts"), F.theta_sketch_agg(place, precision).alias("places"))
    checkpoint_dir(sets.sparkSession)
    sized = sets.withColumn("values", F.theta_sketch_estimate("texts")).where(F.col("values") >= max(fewest, 1)).checkpoint()
    band = F.floor(F.log("values") / (math.log(1 / least) + SLACK))
    one = sized.withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    other = sized.select(band.alias("band"), *[F.col(c).alias(f"twin_{c}") for c in sized.columns])

    def shared(c: str):
        return F.theta_sketch_estimate(F.theta_intersection(c, f"twin_{c}"))

    def alike(c: str):
        return shared(c) / F.theta_sketch_estimate(F.theta_union(c, f"twin_{c}", precision))

    return (
        one.join(other, "band").where(F.struct(*PARAMETER) < F.struct("twin_family", "twin_title"))
        .select(*PARAMETER, "twin_family", "twin_title", "values", "twin_values",
                shared("texts").alias("shared_values"), alike("texts").alias("similarity"),
                alike("places").alias("same_places"))
        .where(F.col("similarity") >= least)
    )
