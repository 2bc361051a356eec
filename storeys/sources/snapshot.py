"""Write-once snapshots of a computed DataFrame.

A snapshot folder holds one sub-folder per attempt (``v-<time>-<id>``).  An
attempt counts only once Spark's job commit has written its ``_SUCCESS``
marker, so a run stopped mid-write leaves an uncommitted attempt that readers
never see; the next run writes a fresh attempt beside it and uses that.  When
a committed attempt exists it is read back as is, without touching the
sources.  Nothing is ever deleted: earlier attempts are simply superseded.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeys.sources.files import glob


def committed_attempt(spark: SparkSession, location: str) -> str | None:
    """The newest committed attempt under ``location``, if any."""
    markers = glob(spark, f"{location.rstrip('/')}/v-*/_SUCCESS")
    if not markers:
        return None
    return markers[-1].rsplit("/", 1)[0]


def snapshot(spark: SparkSession, location: str, build: Callable[[], DataFrame],
             schema: StructType | str) -> DataFrame:
    """Return the committed snapshot at ``location``, writing it first when absent.

    ``build`` is called only when no committed attempt exists.  The result is
    always read back from storage with the declared ``schema``.
    """
    found = committed_attempt(spark, location)
    if found is None:
        attempt = f"{location.rstrip('/')}/v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        build().write.mode("errorifexists").parquet(attempt)
        found = attempt
    return spark.read.schema(schema).parquet(found)
