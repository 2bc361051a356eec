"""Stacking delimited files whose headers differ, by column name.

A multi-file CSV read binds columns by position, so files listing the same
columns in another order, or missing some, would silently swap values.  Here
files are grouped by their header line; each group is read with a schema in
its own header order, and the groups are stacked by name with missing
columns as nulls.  Only one header line per file is read on the driver, of many
files at a time; the rows are read by the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storeys.sources.files import first_line, list_files

# Headers read at the same time; each waits for storage, not for a processor.
HEADERS_AT_ONCE = 32


def _split_header(line: str, sep: str) -> list[str]:
    return [h.strip().strip('"') for h in line.split(sep)]


def csv_union(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
              sep: str = ";", encoding: str = "UTF-8", line_breaks: bool = False) -> DataFrame:
    """Read delimited files with headers and stack them by column name.

    ``paths`` are files or folders of files.  The result has ``schema``'s
    columns and types; a column a file lacks reads as null, a column that is
    not in ``schema`` is dropped.  Empty fields read as null; a quote within a
    quoted field is written twice.  Set ``line_breaks`` when quoted fields may
    hold line breaks: each file is then read by one task instead of in splits.
    """
    files: list[str] = []
    for p in [paths] if isinstance(paths, str) else paths:
        files += list_files(spark, p)
    types = {f.name: f.dataType for f in schema.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: first_line(spark, f, encoding), files))
    for f, line in zip(files, headers):
        if line is None:
            continue
        groups.setdefault(tuple(_split_header(line, sep)), []).append(f)

    frames = []
    for header, group in sorted(groups.items()):
        file_schema = StructType([StructField(h, types.get(h, StringType()), True) for h in header])
        df = (
            spark.read.schema(file_schema)
            .option("header", True)
            .option("sep", sep)
            .option("encoding", encoding)
            .option("escape", '"')
            .option("multiLine", line_breaks)
            .option("mode", "FAILFAST")
            .csv(group)
        )
        frames.append(df.select(*[
            F.col(f"`{c.name}`") if c.name in header else F.lit(None).cast(c.dataType).alias(c.name)
            for c in schema.fields
        ]))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out

