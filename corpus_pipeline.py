"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as Parquet, so a run
that is interrupted loses one stage at most and no stage depends on executors
that may since be gone.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeys.llm import jobs
from storeys.llm.line_dedup import drop_repeated_lines
from storeys.llm.packing import packed_documents
from storeys.llm.quality_classifier import THRESHOLD
from storeys.llm.quality_rules import rated
from storeys.llm.simhash_dedup import near_duplicates
from storeys.llm.text import stored
from storeys.session import tune
from storeys.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdict = "_quality_rules"
    kept = rated(docs, jobs.trusted_documents(spark, sf_dir), into=verdict).where(F.col(verdict)["kept"])
    return kept.select(*docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality score accepts."""
    model = jobs.quality_model(spark, sf_dir)
    return docs.where(model.score(F.col("text")) >= THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more share."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    One row of each group stays, also where ids are missing or repeated; a row
    without id stays only if its whole group has none.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    found = near_duplicates(numbered.select(place.alias("_place"), "text"), "_place")
    firsts = found.where(F.col("_place")["_row"] == F.col("component_id")["_row"]).select(F.col("_place")["_row"].alias("_row"))
    # The kept rows grow with the corpus, so the join shuffles at every size.
    return numbered.join(firsts.hint("merge"), "_row", "left_semi").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and offset of each piece of each document."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; the last one's result."""
    docs = read_table(tune(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-").lower())
    return docs
