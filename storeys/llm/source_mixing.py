"""Mixing documents of several sources to target weights by fair queueing.

Each source is a queue of shuffled documents, repeated as often as allowed.  A
document's virtual finish time is the number of words its source has sent once
it is through, divided by the source's target.  Sorted by that time, every
prefix of the mix holds the sources in proportion to their targets; it is cut
where the total budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm.running import running_totals
from storeys.llm.text import stored

SHARE = 1.5
REPEATS = 2

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``sizes``, a stored table (source, source_size, weight), with ``target``.

    The sources share ``share`` times the sum of their sizes by weight.  None
    gets more than ``repeats`` times its size: what is left over goes to the
    others by weight, again and again until none is above.  Weights that are
    null count as 0.
    """
    most = F.col("source_size") * repeats
    weight = F.coalesce(F.col("weight"), F.lit(0)).cast("double")
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # A source that is full at one level stays so at every higher one.
        is_full = most <= weight * level
        spent, open_weight, now_full = sizes.agg(
            F.coalesce(F.sum(F.when(is_full, most)), F.lit(0)), F.coalesce(F.sum(F.when(~is_full, weight)), F.lit(0.0)),
            F.count_if(is_full)).first()
        if now_full == full or not open_weight:
            break
        level, full = (budget - spent) / open_weight, now_full
    return sizes.withColumn("target", F.least(most.cast("double"), weight * level))


def mixture(docs: DataFrame, weights: DataFrame, share: float = SHARE, repeats: int = REPEATS,
            doc_id: str = "doc_id", text: str = "text", source: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: (id, source, size, source_size, target,
    taken, times) and the columns ``keep``, which must not bear these names.

    ``id`` and ``source`` bear their columns' names.  ``weights`` has one row
    (source, weight) per source; a source without one is not taken.  Sizes
    count words.  ``taken`` is how many words the mix takes, ``times`` the
    virtual finish time of each copy taken.  A null text has size 0, a null
    source is a source like others, and rows that repeat an id are documents of
    their own.  The same rows give the same mix whatever their order.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), size.alias("size"), *keep,
                              F.monotonically_increasing_id().alias("row")), "sizes")
    # Equal rows are told apart by their number alone, which may as well be any.
    queued = running_totals(rows, "size", [F.xxhash64("id"), "id", "size", "row"], "source")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col(weights.columns[0]).alias("_source"), F.col(weights.columns[1]).alias("weight"))
    sized = stored(sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
                   .select(F.col("source").alias("_source"), "source_size", "weight"), "source-sizes")
    targets = source_targets(sized, share, repeats).drop("weight")
    sent = F.col("before") + F.col("size")
    times = F.array(*[F.try_divide(sent + F.col("source_size") * i, F.col("target")) for i in range(repeats)])
    timed = stored(queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("all_times", times)
                   .drop("_source", "before"), "virtual-times")

    copies = timed.where("size > 0 AND target > 0").select(
        F.explode("all_times").alias("time"), "source", "id", "row", "size")
    place = ["time", "source", "id", "row"]
    budget = share * (sized.agg(F.sum("source_size")).first()[0] or 0)
    # The first copy that no longer fits; the mix ends before it.
    end = running_totals(copies, "size", place).where(F.col("before") + F.col("size") > budget).agg(
        F.min(F.struct(*place))).first()[0]
    own = F.struct(F.lit(0.0).alias("time"), "source", "id", "row")
    if end is None:
        fits = lambda time: F.lit(True)
    else:
        last = F.struct(*[F.lit(end[name]).cast(kind).alias(name) for name, kind in copies.select(*place).dtypes])
        fits = lambda time: own.withField("time", time) < last
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter("all_times", fits)).otherwise(
        F.array().cast("array<double>"))
    return timed.withColumn("times", taken).select(
        F.col("id").alias(doc_id), F.col("source").alias(source), *keep, "size", "source_size", "target",
        (F.col("size") * F.size("times")).alias("taken"), "times")


def in_order(mixed: DataFrame) -> DataFrame:
    """The copies that a :func:`mixture` takes, one row each, in training order."""
    return mixed.withColumn("time", F.explode("times")).drop("times", "taken").orderBy("time")
