"""The premises value snapshot, brought up to date scope by scope.

A snapshot starts as one folder of rows.  Each refresh adds a folder with the
rows of the scopes that changed, then a small table saying which folder holds
each scope.  That table takes effect as a whole when Spark commits it, so a run
stopped at any point leaves every scope complete, and nothing already written
is touched.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeys.operators.joins import join_bounded
from storeys.operators.premises import SCOPE
from storeys.plans.common import premise_calcs, tables
from storeys.plans.premises import SNAPSHOT_SCHEMA, premise_value_rows
from storeys.session import checkpoint_dir, shared_folder
from storeys.sources import Tables
from storeys.sources.files import glob
from storeys.sources.sinks import write_table
from storeys.sources.snapshot import committed_attempt

SCOPES_SCHEMA = ("construction_object_id string, stage string, action string, calc_ids array<string>, "
                 "rows bigint, folder string")


def snapshot_location(spark: SparkSession, path: str | Tables, location: str | None = None) -> str:
    """``location``, or the shared folder's own place for snapshots of these tables."""
    if location is None:
        source = path.rstrip("/") if isinstance(path, str) else path.identity
        key = hashlib.sha1(source.encode()).hexdigest()[:12]
        location = f"{shared_folder(spark).rstrip('/')}/storeys-snapshots/premise-values-{key}"
    return location.rstrip("/")


def _refreshed_scopes(spark: SparkSession, location: str) -> DataFrame | None:
    """What the last refresh noted, if there was one."""
    markers = glob(spark, f"{location}/scopes-*/_SUCCESS")
    if not markers:
        return None
    return spark.read.schema(SCOPES_SCHEMA).parquet(markers[-1].rsplit("/", 1)[0]).where("action <> 'removed'")


def _held_scopes(spark: SparkSession, location: str) -> DataFrame:
    """(scope, calc_ids, rows, folder) of every scope in the snapshot."""
    noted = _refreshed_scopes(spark, location)
    if noted is None:
        first = committed_attempt(spark, location)
        if first is None:
            noted = spark.createDataFrame([], SCOPES_SCHEMA)
        else:
            noted = (
                spark.read.schema(SNAPSHOT_SCHEMA).parquet(first)
                .groupBy(*SCOPE, "calc_id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*SCOPE).agg(F.array_sort(F.collect_list("calc_id")).alias("calc_ids"), F.sum("n").alias("rows"))
                .withColumn("folder", F.lit(first.rsplit("/", 1)[1]))
            )
    return noted.select(*SCOPE, "calc_ids", "rows", "folder")


def refreshed_rows(spark: SparkSession, location: str) -> DataFrame | None:
    """The rows of a snapshot that has been refreshed, else None."""
    scopes = _refreshed_scopes(spark, location)
    if scopes is None:
        return None
    folders = [row["folder"] for row in scopes.select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(*[f"{location}/{folder}" for folder in folders])
    origin = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return rows.select("*", origin.alias("folder")).join(
        scopes.select(*SCOPE, "folder"), [*SCOPE, "folder"], "left_semi").select(*SNAPSHOT_SCHEMA.names)


def snapshot_refresh(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """Bring the premises value snapshot up to date, rewriting only scopes whose calculations changed.

    Returns one row per scope with what happened to it (``added``, ``removed``,
    ``replaced`` or ``kept``) and its rows now.  Refreshes of one snapshot must
    not overlap: the one that ends last would undo the other's.
    """
    t = tables(spark, path)
    location = snapshot_location(spark, path, location)
    calcs = premise_calcs(t).select(*SCOPE, "calc_id")
    filled = join_bounded(t.param_values.select("calc_id"), calcs.select("calc_id"), "calc_id", "left_semi",
                          t.version_count).distinct()
    current = calcs.join(filled, "calc_id", "left_semi").groupBy(*SCOPE).agg(
        F.array_sort(F.collect_set("calc_id")).alias("current"))
    action = (F.when(F.col("calc_ids").isNull(), "added").when(F.col("current").isNull(), "removed")
              .when(F.col("calc_ids") == F.col("current"), "kept").otherwise("replaced"))
    checkpoint_dir(spark)
    plan = _held_scopes(spark, location).join(current, SCOPE, "full").withColumn("action", action).checkpoint()

    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    changed = plan.where("action IN ('added', 'replaced')").select(*SCOPE, F.explode("current").alias("calc_id"))
    write_table(premise_value_rows(spark, t, changed), f"{location}/rows-{stamp}")
    written = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{location}/rows-{stamp}").groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("written"))
    kept = F.col("action") == "kept"
    noted = plan.join(written, SCOPE, "left").select(
        *SCOPE, "action", F.col("current").alias("calc_ids"),
        F.when(kept, F.col("rows")).otherwise(F.coalesce("written", F.lit(0))).alias("rows"),
        F.when(kept, F.col("folder")).otherwise(F.lit(f"rows-{stamp}")).alias("folder"))
    write_table(noted, f"{location}/scopes-{stamp}")
    return spark.read.schema(SCOPES_SCHEMA).parquet(f"{location}/scopes-{stamp}").select(*SCOPE, "action", "rows")
