"""Catalog resolution: buildings, design stages, models, versions and calculations.

The catalog tables are small next to the parameter values, but they grow with
the portfolio, so nothing here is collected to the driver: version and
calculation choices are window functions, and the chosen calculations stay a
DataFrame that later joins the values.  Only ``stages`` (a fixed dictionary of
design stages) is broadcast explicitly; the adaptive planner decides for the
rest from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys import vocabulary as V

LATEST = 999  # version parameter meaning "the highest version"


def stage_scopes(model_stages: DataFrame, stages: DataFrame) -> DataFrame:
    """model_stage_id -> (construction_object_id, stage title, stage_id)."""
    st = F.broadcast(stages.select("stage_id", F.col("title").alias("stage")))
    return model_stages.select("model_stage_id", "stage_id", "construction_object_id").join(
        st, "stage_id", "left"
    )


def archive_policy(model_type: str) -> Column:
    """Whether a model counts as active: premise models while not archived
    (false or null), volumes models only while the flag is unset."""
    if model_type == V.MODEL_VOLUMES:
        return F.col("is_archived").isNull()
    return F.coalesce(F.col("is_archived"), F.lit(False)) == F.lit(False)


def active_models(models: DataFrame, model_stages: DataFrame, stages: DataFrame,
                  model_type: str) -> DataFrame:
    """Models of one type passing the archive policy, with building and stage.

    ``is_deleted`` is ignored.  Models whose stage row is unknown keep null
    building and stage.
    """
    scopes = stage_scopes(model_stages, stages)
    m = models.filter((F.col("model_type") == model_type) & archive_policy(model_type))
    return m.join(scopes, "model_stage_id", "left").select(
        "model_id",
        F.col("name").alias("model_name"),
        "model_type",
        "construction_object_id",
        "stage",
        "is_archived",
        "model_stage_id",
    )


def select_version(models: DataFrame, model_stages: DataFrame, stages: DataFrame,
                   model_versions: DataFrame, version: int = LATEST) -> DataFrame:
    """Premises model versions to report per (building, stage).

    With ``version`` 999 every version whose index equals the highest over
    all the scope's active premise models is kept (ties included); otherwise
    the versions with that index.
    """
    m = active_models(models, model_stages, stages, V.MODEL_PREMISE).filter(
        F.col("construction_object_id").isNotNull() & F.col("stage").isNotNull()
    )
    v = model_versions.select("model_version_id", "model_id", "version_index").join(m, "model_id")
    if version == LATEST:
        scope = Window.partitionBy("construction_object_id", "stage")
        v = v.withColumn("_top", F.max("version_index").over(scope)).filter(
            F.col("version_index") == F.col("_top")
        )
    else:
        v = v.filter(F.col("version_index") == F.lit(version))
    return v.select("construction_object_id", "stage", "model_id", "model_name",
                    "model_version_id", "version_index")


def latest_version(models: DataFrame, model_stages: DataFrame, stages: DataFrame,
                   model_versions: DataFrame) -> DataFrame:
    """Highest version of each volumes model name within each model stage.

    Namesake models in different buildings or stages stay apart; tied versions
    of two same-named models in one stage are both kept.
    """
    m = active_models(models, model_stages, stages, V.MODEL_VOLUMES)
    v = model_versions.select("model_version_id", "model_id", "version_index").join(m, "model_id")
    group = Window.partitionBy("model_stage_id", "model_name")
    v = v.withColumn("_top", F.max("version_index").over(group)).filter(
        F.col("version_index") == F.col("_top")
    )
    return v.select("construction_object_id", "stage", "model_name", "model_id",
                    "model_version_id", "version_index", "model_stage_id")


def latest_calc(calcs: DataFrame) -> DataFrame:
    """The newest calculation of each version (latest created_at, then smallest
    calc_id), with the number of calculations the version has."""
    w = Window.partitionBy("model_version_id")
    ordered = w.orderBy(F.col("created_at").desc_nulls_last(), F.col("calc_id").asc())
    c = calcs.select("calc_id", "model_version_id", "created_at")
    return (
        c.withColumn("calcs", F.count(F.lit(1)).over(w))
        .withColumn("_rn", F.row_number().over(ordered))
        .filter(F.col("_rn") == 1)
        .select("model_version_id", "calc_id", "created_at", "calcs")
    )


def premise_calcs(models: DataFrame, model_stages: DataFrame, stages: DataFrame,
                  model_versions: DataFrame, calcs: DataFrame,
                  version: int = LATEST) -> DataFrame:
    """(construction_object_id, stage, calc_id) of each scope's current premises
    calculations: the selected versions, each with its newest calculation."""
    versions = select_version(models, model_stages, stages, model_versions, version)
    return versions.join(latest_calc(calcs), "model_version_id").select(
        "construction_object_id", "stage", "calc_id", "model_id", "model_name",
        "model_version_id", "version_index",
    )


def volume_calcs(models: DataFrame, model_stages: DataFrame, stages: DataFrame,
                 model_versions: DataFrame, calcs: DataFrame) -> DataFrame:
    """Newest calculation of each latest volumes model version, with lineage."""
    versions = latest_version(models, model_stages, stages, model_versions)
    return versions.join(latest_calc(calcs), "model_version_id").select(
        "construction_object_id", "stage", "model_id", "model_name", "version_index",
        "model_version_id", "calc_id",
    )


def all_requests(construction_objects: DataFrame, stages: DataFrame) -> DataFrame:
    """Every building with every stage title: the default set of requests.

    ``stages`` is the fixed dictionary of design stages (a handful of rows),
    so its titles are read once and expanded per building without a product
    join.
    """
    titles = sorted({r["title"] for r in stages.select("title").distinct().collect()})
    return construction_objects.select(
        "construction_object_id",
        F.explode(F.array(*[F.lit(t) for t in titles])).alias("stage"),
    )


def requests_frame(spark, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """A requests DataFrame from explicit (construction_object_id, stage title) pairs."""
    return spark.createDataFrame(list(pairs), "construction_object_id string, stage string")


def resolve_model_stages(requests: DataFrame, model_stages: DataFrame,
                         stages: DataFrame) -> DataFrame:
    """Resolve (building, stage title) requests to model stages.

    Repeated requests count once; a request with no model stage gives one row
    with a null model_stage_id and ``found`` false.  Request titles are
    trimmed; stage titles compare exactly.
    """
    req = requests.select(
        "construction_object_id", F.trim(F.col("stage")).alias("stage")
    ).distinct()
    st = F.broadcast(stages.select("stage_id", F.col("title").alias("stage")))
    ms = model_stages.select("model_stage_id", "stage_id", "construction_object_id").join(st, "stage_id")
    joined = req.join(
        ms.select("construction_object_id", "stage", "model_stage_id"),
        ["construction_object_id", "stage"],
        "left",
    )
    return joined.select(
        "construction_object_id", "stage", "model_stage_id",
        F.col("model_stage_id").isNotNull().alias("found"),
    )


def object_releases(construction_objects: DataFrame) -> DataFrame:
    """One release name per building name: the smallest non-null one."""
    return construction_objects.groupBy(F.col("name").alias("object_name")).agg(
        F.min("release_name").alias("release_name"),
        F.count(F.lit(1)).alias("objects"),
    )


def section_dim(object_sections: DataFrame) -> DataFrame:
    """Sections with morphotype and parking flag."""
    return object_sections.select(
        "construction_object_id",
        "construction_object_section_id",
        F.col("title").alias("section"),
        F.col("section_type").alias("morphotype"),
        F.col("is_parking").alias("section_is_parking"),
    )


def floor_dim(object_sections: DataFrame, object_floors: DataFrame) -> DataFrame:
    """Floors of known sections with floor type and parking flag."""
    sec = object_sections.select("construction_object_section_id", "construction_object_id")
    return object_floors.join(sec, "construction_object_section_id").select(
        "construction_object_id",
        "construction_object_section_id",
        "construction_object_floor_id",
        F.col("title").alias("floor"),
        "floor_type",
        F.col("is_parking").alias("floor_is_parking"),
    )
