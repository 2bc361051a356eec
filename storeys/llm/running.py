"""Running totals over rows that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys.llm.text import stored


def running_totals(rows: DataFrame, value: str, order: Sequence[str | Column], group: str | None = None) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows that come
    earlier in ``order``, those of the same ``group`` only where one is named.

    Rows are range-sorted once and written with the number of their partition.
    Only a partition is summed in order by one task, so a group that holds a
    large share of all rows is spread over many.  Null is a group of its own.
    ``order`` should tell rows apart: ties would fall in one partition.
    """
    groups = [] if group is None else [group]
    keys = [F.col(g).asc_nulls_last() for g in groups]
    placed = stored(rows.orderBy(*keys, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    # At most one row per group and one per partition.
    parts = placed.groupBy(*groups, "_part").agg(F.sum(value).alias("_sum"))
    earlier = parts.select(
        F.col("_part").alias("_of"), *[F.col(g).alias("_in") for g in groups],
        (F.sum("_sum").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_sum")).alias("_earlier"))
    same = F.col("_part") == F.col("_of")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col("_in"))
    so_far = F.sum(value).over(
        Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return placed.join(earlier, same).select(
        *rows.columns, (F.col("_earlier") + so_far - F.col(value)).alias("before"))
