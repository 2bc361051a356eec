"""File-system helpers for sources and sinks, through Spark's Hadoop file system.

Paths may be local, HDFS or object-store URIs; everything goes through the
Hadoop ``FileSystem`` of the session, so the same code runs on a laptop and a
cluster.  Only listings and single header lines pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted."""
    p, fs = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    return sorted(s.getPath().toString() for s in (statuses or []))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly under ``path`` (or ``path`` itself when it is a file),
    skipping hidden and marker files."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    if fs.getFileStatus(p).isFile():
        return [p.toString()]
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(s.getPath().toString())
    return sorted(out)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def first_line(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str | None:
    """The first line of a text file (a CSV header), without a byte-order mark."""
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine()
    finally:
        stream.close()
    if line is not None and line.startswith("\ufeff"):
        line = line[1:]
    return line
