"""Chat examples from dialogues of any number of speakers.

A dialogue gives one example per speaker: that speaker's turns are the
assistant's, everyone else speaks as a user with a name, and a mask marks the
characters to learn from.  System turns stay what they are and are nobody's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys.llm.text import bound, stored

SYSTEM = "system"
UNKNOWN = "unknown"
START, END = "<|im_start|>", "<|im_end|>\n"

# Turns rendered in one row; longer dialogues go on in further parts.
PART_TURNS = 256


def _rendered(turns: Column, speaker: Column) -> Column:
    """Struct of the text of ``turns`` as ``speaker`` sees them, and its mask."""

    def piece(turn: Column) -> Column:
        head = (F.when(turn["name"] == SYSTEM, F.lit(SYSTEM)).when(turn["name"] == speaker, F.lit("assistant"))
                .otherwise(F.concat(F.lit("user name="), turn["name"])))
        return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
                        F.concat(turn["text"], F.lit(END)).alias("body"),
                        (turn["name"] == speaker).alias("own"))

    def joined(pieces: Column) -> Column:
        spans = F.aggregate(
            pieces,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
            lambda state, p: F.struct(
                (state["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
                F.when(p["own"], F.concat(state["spans"], F.array(F.struct(
                    (state["at"] + F.length(p["head"])).alias("start"),
                    (state["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end")))))
                .otherwise(state["spans"]).alias("spans")))["spans"]
        return F.struct(F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                        spans.alias("mask"))

    return bound(F.transform(turns, piece), joined)


def _in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``part``: the turn's rank in its dialogue over :data:`PART_TURNS`.

    The first system turn of part 0 comes again in every later part.  Only dialogues of more than one part are sorted, over as many tasks as their
    turns fill; ranks go on from one task to the next.
    """
    long = stored(rows.groupBy("conversation").count().where(F.col("count") > PART_TURNS).select(
        F.col("conversation").alias("long"), F.floor((F.col("count") - 1) / PART_TURNS).alias("last")), "long-dialogues")
    is_long = F.col("conversation").eqNullSafe(F.col("long"))
    # The row's own number lets equal turns go to several tasks.
    order = ["conversation", "number", "name", "text", "row"]
    turns = rows.join(long, is_long, "left_semi").withColumn("row", F.monotonically_increasing_id())
    placed = stored(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "sorted-turns")
    earlier = Window.partitionBy("held_in").orderBy("in_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(F.col("conversation").alias("held_in"), F.col("task").alias("in_task")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    rank = F.col("at") - F.col("first") + F.col("before")
    ranked = placed.join(starts, F.col("conversation").eqNullSafe(F.col("held_in")) & (F.col("task") == F.col("in_task"))).select(
        *rows.columns, F.floor(rank / PART_TURNS).alias("part"))
    opening = ranked.where((F.col("part") == 0) & (F.col("name") == SYSTEM)).groupBy("conversation").agg(
        F.min(F.struct("number", "name", "text")).alias("turn"))
    repeated = opening.join(long, is_long).select(
        "conversation", "turn.*", F.explode(F.sequence(F.lit(1).cast("long"), "last")).alias("part"))
    return rows.join(long, is_long, "left_anti").withColumn("part", F.lit(0).cast("long")).unionByName(
        ranked).unionByName(repeated)


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text") -> DataFrame:
    """(conversation, speaker, part, n_turns, text, mask) per dialogue and speaker.

    ``mask`` lists the spans, in characters of ``text``, that the speaker wrote;
    the end mark belongs to them.  The first column bears the name of the
    conversation column.  Turns go in order of their number, equal numbers by
    speaker and text, and turns without a number come first.  ``part`` counts
    stretches of :data:`PART_TURNS` turns; later ones repeat the system turn that the
    dialogue opens with.  A turn without speaker is
    by ``unknown``, one without text is empty, repeated turns stay, and turns
    without conversation form one together.  A dialogue of system turns only
    has no speaker and gives no example.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("number"),
        F.coalesce(F.col(speaker), F.lit(UNKNOWN)).alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = _in_parts(rows).groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list(F.struct("number", "name", "text"))).alias("turns"))
    speakers = rows.where(F.col("name") != SYSTEM).select(
        F.col("conversation").alias("held_in"), F.col("name").alias("speaker")).distinct()
    seen = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("held_in"))).select(
        "conversation", "speaker", "part", F.size("turns").cast("long").alias("n_turns"),
        _rendered(F.col("turns"), F.col("speaker")).alias("seen"))
    return seen.select(F.col("conversation").alias(conversation), "speaker", "part", "n_turns", "seen.text", "seen.mask")
