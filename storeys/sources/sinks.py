"""Report sinks: one output per element class, and run folders for bundles."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storeys.session import checkpoint_dir


def run_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """The folder a bundle writes to: ``out`` when given, else a fresh folder
    under the session's shared checkpoint location."""
    if out:
        return out.rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_dir(spark).rstrip('/')}/storeys-{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> None:
    """Write a report; with ``partition_by`` one sub-folder per value (e.g. per element class).

    The write fails instead of replacing an existing output.
    """
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("sep", ";")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)


def report_sink(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one output per element class."""
    write_table(df, path, "element_class", fmt)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partition_by: str | None = None) -> None:
    """Write rows range-partitioned and sorted on ``keys``.

    Each file then holds a contiguous range of keys, so readers filtering on
    a building prune files by their min/max statistics, and a key holding a
    large share of the rows is split over several tasks and files instead of
    one.
    """
    w = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a written table with the schema and column order of ``like``
    (partition columns keep their declared types)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
