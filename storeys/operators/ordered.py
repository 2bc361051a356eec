"""Running figures over ordered rows, for groups that no single task could hold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys.session import checkpoint_dir


def running(rows: DataFrame, group: Sequence[str], order: Sequence[str], sums: Mapping[str, Column] | None = None,
            maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with running sums and maxima over ``order`` within ``group``,
    each up to and including its own row.

    Rows are range-sorted once; a task runs through its own range only, and
    what earlier ranges of the same group add comes from one small table with a
    row per group and range.  A group that holds most of the rows is so spread
    over many tasks.  ``order`` must tell the rows of a group apart.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    figures = {**sums, **maxima}
    checkpoint_dir(rows.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    placed = (
        rows.withColumns({f"_v_{name}": value for name, value in figures.items()})
        .orderBy(*keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    )

    def added_up(name: str) -> Column:
        return (F.sum if name in sums else F.max)(f"_v_{name}")

    ranges = placed.groupBy(*group, "_range").agg(*[added_up(name).alias(f"_v_{name}") for name in figures])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(*[F.col(c).alias(f"_g_{c}") for c in [*group, "_range"]],
                            *[added_up(name).over(earlier).alias(f"_c_{name}") for name in figures])
    same = F.lit(True)
    for c in [*group, "_range"]:
        same &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    so_far = Window.partitionBy(*group, "_range").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        own, before = added_up(name).over(so_far), F.col(f"_c_{name}")
        return F.coalesce(own + before, own, before) if name in sums else F.greatest(own, before)

    return placed.join(carried, same).select(*rows.columns, *[total(name).alias(name) for name in figures])
