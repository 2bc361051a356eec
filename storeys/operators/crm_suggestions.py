"""Model lots that unmatched sales lots probably mean."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.operators.premise_reports import SCOPE

# Keys of which one may have been mistyped.
PLACE = ["section_no", "floor", "lot_index"]
MAX_GAP = 1.0


def candidate_pairs(reconciled: DataFrame, max_gap: float = MAX_GAP) -> DataFrame:
    """Unmatched sales and model lots of one scope and kind that differ in exactly
    one of section, floor and index, with areas at most ``max_gap`` apart.

    ``reconciled`` is :func:`storeys.operators.crm.crm_reconcile` output of a
    full match, read several times.  Lots only meet when their two other keys
    and the band their area falls in agree, so a floor with thousands of
    lots does not pair them all.
    """
    band = F.floor(F.col("area") / (max_gap + 0.01)).cast("long")
    crm = reconciled.where("_crm AND NOT _bim").select(
        *SCOPE, "kind", *PLACE, "crm_id", "premise_no_crm", F.col("total_crm").alias("area")).withColumn(
        "band", F.explode(F.array(band - 1, band, band + 1)))
    bim = reconciled.where("_bim AND NOT _crm").select(
        *SCOPE, "kind", *PLACE, "premise_no_bim", F.col("total_bim").alias("area")).withColumn("band", band)
    bim = bim.select(*[F.col(c).alias(f"b_{c}") for c in bim.columns])
    gap = F.round(F.abs(F.col("area") - F.col("b_area")), 2)

    def differing_in(key: str) -> DataFrame:
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"b_{c}") for c in (*SCOPE, "band")]
                      + [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in ("kind", *PLACE) if c != key])
        return crm.join(bim, same & ~F.col(key).eqNullSafe(F.col(f"b_{key}"))).select(
            *SCOPE, "crm_id", "kind", "premise_no_crm", F.col("b_premise_no_bim").alias("premise_no_bim"),
            F.lit(key).alias("differs"), F.col(key).cast("int").alias("crm_value"),
            F.col(f"b_{key}").cast("int").alias("bim_value"), gap.alias("area_gap"))

    return reduce(DataFrame.unionByName, map(differing_in, PLACE)).where(F.col("area_gap") <= max_gap)


def accepted_pairs(candidates: DataFrame) -> DataFrame:
    """The candidates accepted in order of area gap, sales id and premise number,
    each only if neither of its lots was accepted before.

    Kinds never share a lot, so every (scope, kind) is decided on its own, in one
    pass over its sorted candidates that remembers the ids of paired lots only.
    """
    group = [*SCOPE, "kind"]

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, paired = None, set()
        for batch in batches:
            keep = []
            for *at, crm_id, premise in zip(*(batch.column(c).to_pylist() for c in (*group, "crm_id", "premise_no_bim"))):
                if at != current:
                    current, paired = at, set()
                free = (0, crm_id) not in paired and (1, premise) not in paired
                keep.append(free)
                if free:
                    paired |= {(0, crm_id), (1, premise)}
            yield batch.filter(pa.array(keep, pa.bool_()))

    ordered = candidates.repartition(*group).sortWithinPartitions(*group, "area_gap", "crm_id", "premise_no_bim")
    return ordered.mapInArrow(accept, candidates.schema)
