"""Joining rows to a table of counted keys when a few keys hold most of the rows.

A key that holds at least one part in ``SHARE`` of all rows is *heavy*.
Counts add up to the number of rows, so there are at most ``SHARE`` heavy
keys however large the input is: they can always be broadcast.  The other
keys are shuffled, and none of them is large enough to slow down a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 4096


def join_counted(rows: DataFrame, key: str, spread: Column, counted: DataFrame, weight: str,
                 how: str = "left") -> DataFrame:
    """Join ``rows`` to ``counted`` on the column ``key``.

    ``counted`` has one row per key, its column ``weight`` telling how many
    of ``rows`` hold that key (or more), and is read twice, so pass a stored
    table.  ``spread`` is any expression that differs between rows; rows whose
    key is heavy are dealt out by it.  The columns of ``counted`` other than
    ``key`` are added to those of ``rows``, whose names must differ.  ``how``
    is ``left`` or ``inner``.
    """
    total = counted.agg(F.sum(weight)).first()[0] or 0
    added = [c for c in counted.columns if c != key]
    is_heavy = F.col(weight) * SHARE >= F.lit(total)
    packed = counted.select(key, F.struct(*added).alias("_found"), is_heavy.alias("_heavy"))
    heavy = packed.where("_heavy").select(key, F.col("_found").alias("_by_broadcast"))
    light = packed.where(~F.col("_heavy")).select(
        key, F.lit(0).cast("long").alias("_salt"), F.col("_found").alias("_by_shuffle"))
    met = rows.join(F.broadcast(heavy), key, "left")
    # Rows that have found their partner, or never will, can go to any task.
    waits = F.col("_by_broadcast").isNull() & F.col(key).isNotNull()
    salted = met.withColumn("_salt", F.when(waits, F.lit(0).cast("long")).otherwise(F.xxhash64(spread)))
    joined = salted.join(light, [key, "_salt"], "left").withColumn(
        "_found", F.coalesce("_by_broadcast", "_by_shuffle"))
    if how == "inner":
        joined = joined.where(F.col("_found").isNotNull())
    return joined.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in added])
