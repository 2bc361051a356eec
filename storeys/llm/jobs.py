"""The corpus operators applied to the tables of a data folder.

Every job takes (spark, path) and reads ``documents`` (or, where it says so,
another table) whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeys.llm.bpe_round_trip import round_trip
from storeys.llm.chat_perspectives import perspectives
from storeys.llm.exact_dedup import exact_duplicates
from storeys.llm.license_scan import licence_mentions
from storeys.llm.line_dedup import drop_repeated_lines
from storeys.llm.lm_score import text_scores
from storeys.llm.packing import packed_documents
from storeys.llm.quality_classifier import THRESHOLD, QualityModel, fit
from storeys.llm.quality_rules import rated
from storeys.llm.running import running_totals
from storeys.llm.simhash_dedup import near_duplicates
from storeys.llm.source_mixing import mixture
from storeys.llm.vector_codes import vector_codes
from storeys.session import tune
from storeys.sources.tables import read_table


def _table(spark: SparkSession, path: str, name: str = "documents") -> DataFrame:
    return read_table(tune(spark), path, name)


def repeated_line_removal(spark: SparkSession, path: str) -> DataFrame:
    """What each document keeps once lines found in ten documents or more are gone."""
    cleaned = drop_repeated_lines(_table(spark, path).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_duplicates(_table(spark, path)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it is in."""
    return near_duplicates(_table(spark, path)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The training sequence and offset of each piece of each tokenised document."""
    return packed_documents(_table(spark, path))


def trusted_documents(spark: SparkSession, path: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return _table(spark, path, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = _table(spark, path).select("doc_id", "text")
    return rated(docs, trusted_documents(spark, path)).select("doc_id", "quality.*")


def _held_out(parts: int) -> Column:
    """Whether a document is one of every so many held out; one without id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def quality_model(spark: SparkSession, path: str) -> QualityModel:
    """The quality model, learned from the labels of four documents in five."""
    labels = _table(spark, path, "labels").select("doc_id", "quality").where(~_held_out(5))
    return fit(_table(spark, path), labels)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Learned quality of each document; every fifth is held out from learning."""
    score = quality_model(spark, path).score(F.col("text"))
    return _table(spark, path).select("doc_id", _held_out(5).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def licences(spark: SparkSession, path: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licence_mentions(_table(spark, path))


def chat_perspectives(spark: SparkSession, path: str) -> DataFrame:
    """Each conversation as a chat example from every speaker's side."""
    return perspectives(_table(spark, path, "conversations"))


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of each document; every tenth is held out from learning."""
    docs = _table(spark, path).select("doc_id", "text", _held_out(10).alias("held_out"))
    return text_scores(docs, "held_out")


def token_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return round_trip(_table(spark, path), with_contents=False)


def source_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """(source, weight): the sources in order, null last, get the weights in turn."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    ranked = running_totals(sources, "one", [F.col("source").asc_nulls_last()])
    return ranked.select("source", F.get(F.lit(list(weights)), (F.col("before") % len(weights)).cast("int")).alias("weight"))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, path)
    return mixture(docs, source_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")


def compressed_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Each embedding as a code of four bytes, with its error."""
    return vector_codes(_table(spark, path, "embeddings")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
