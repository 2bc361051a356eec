"""Per-floor material norms, kept up to date model by model.

The store holds every model's own floor sums, so a model that is replaced or
dropped takes its sums with it and only new calculations are read.  Each update
adds one folder of sums, then a table saying which folder holds which
calculation, then the norms.  Nothing already written is touched, and an update
counts once its last table is committed: a run stopped before leaves the norms
as they were.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeys.functions import sum_values
from storeys.operators import volumes as VO
from storeys.operators.joins import join_bounded
from storeys.plans.common import spec, tables, volume_calcs
from storeys.session import checkpoint_dir, shared_folder
from storeys.sources import Tables
from storeys.sources.files import glob
from storeys.sources.sinks import write_table
from storeys.sources.spec import spec_measures

HELD_SCHEMA = "calc_id string, counted string, folder string"
NORMS_SCHEMA = ("element_class string, measure string, morphotype string, floor_type string, "
                "norm double, floors bigint")
# Floor sums of one calculation, before sections and floors are looked up.
SUMS_SCHEMA = "calc_id string, element_class string, measure string, section string, floor string, total double"


def _last_update(spark: SparkSession, location: str) -> str | None:
    """The stamp of the newest complete update."""
    markers = glob(spark, f"{location}/norms-*/_SUCCESS")
    return markers[-1].rsplit("/", 2)[1].removeprefix("norms-") if markers else None


def _floor_sums(t: Tables, calcs: DataFrame) -> DataFrame:
    """Each measure summed per calculation, class, section and floor."""
    sought = spec(t)
    elements = VO.located_elements(t.param_values, t.params, calcs, sought, t.version_count)
    return elements.join(F.broadcast(spec_measures(sought)), "element_class").groupBy(
        "calc_id", "element_class", "measure", "section", "floor").agg(sum_values(VO.measure_value()).alias("total"))


def _norms(t: Tables, sums: DataFrame, calcs: DataFrame) -> DataFrame:
    """Norms from the floor sums of the current calculations."""
    placed = VO.enrich_location(
        join_bounded(sums, calcs.select("calc_id", "construction_object_id", "stage"), "calc_id", "inner", t.version_count),
        t.object_sections, t.object_floors)
    totals = VO.fill_defaults(placed).groupBy(*VO.TOTAL_KEY).agg(sum_values("total").alias("total"))
    return VO.floor_norms(totals)


def norms_update(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """Bring stored per-floor norms up to date, reading only models that changed.

    Returns one row per norm with its stored and its updated value.  Without
    ``location`` the store of these tables lives in the session's shared folder.
    A change of the take-off spec has all models read again; updates of one store
    must not overlap.
    """
    t = tables(spark, path)
    if location is None:
        key = hashlib.sha1(t.identity.encode()).hexdigest()[:12]
        location = f"{shared_folder(spark).rstrip('/')}/storeys-norms/{key}"
    location = location.rstrip("/")
    checkpoint_dir(spark)
    before = _last_update(spark, location)
    held = spark.createDataFrame([], HELD_SCHEMA) if before is None else spark.read.schema(HELD_SCHEMA).parquet(
        f"{location}/held-{before}")
    stored = spark.createDataFrame([], NORMS_SCHEMA) if before is None else spark.read.schema(NORMS_SCHEMA).parquet(
        f"{location}/norms-{before}")

    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # Sums count only for the classes and measures they were made for.
    counted = spec_measures(spec(t)).agg(F.sha2(F.to_json(F.array_sort(F.collect_list(
        F.struct("element_class", "measure")))), 256)).first()[0]
    calcs = volume_calcs(t).withColumn("counted", F.lit(counted))
    plan = calcs.join(held, ["calc_id", "counted"], "left").checkpoint()
    write_table(_floor_sums(t, plan.where("folder IS NULL")), f"{location}/sums-{stamp}")
    write_table(plan.select("calc_id", "counted", F.coalesce("folder", F.lit(f"sums-{stamp}")).alias("folder")),
                f"{location}/held-{stamp}")

    now = spark.read.schema(HELD_SCHEMA).parquet(f"{location}/held-{stamp}")
    folders = [row["folder"] for row in now.select("folder").distinct().collect()]
    sums = spark.read.schema(SUMS_SCHEMA).parquet(*[f"{location}/{f}" for f in folders or [f"sums-{stamp}"]])
    current = sums.withColumn("folder", F.element_at(F.split("_metadata.file_path", "/"), -2)).join(
        now.select("calc_id", "folder"), ["calc_id", "folder"], "left_semi")
    write_table(_norms(t, current, plan), f"{location}/norms-{stamp}")

    updated = spark.read.schema(NORMS_SCHEMA).parquet(f"{location}/norms-{stamp}")
    return stored.select(*VO.GROUP, F.col("norm").alias("old_norm"), F.col("floors").alias("old_floors")).join(
        updated, VO.GROUP, "full").select(
        *VO.GROUP, "old_norm", F.coalesce("old_floors", F.lit(0)).cast("long").alias("old_floors"),
        "norm", F.coalesce("floors", F.lit(0)).cast("long").alias("floors"))
