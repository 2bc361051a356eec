"""Catalog and EAV jobs: versions, calculations, releases, dimensions, parameter profiling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from storeys import vocabulary as V
from storeys.operators import catalog as C
from storeys.operators import eav as E
from storeys.operators import parameters
from storeys.plans.common import tables


def select_version(spark: SparkSession, path: str, version: int = C.LATEST) -> DataFrame:
    """Premises model versions to report per building and stage (999: the highest, ties kept)."""
    t = tables(spark, path)
    return C.select_version(t.models, t.model_stages, t.stages, t.model_versions, version)


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Highest version of each volumes model name within each building and stage."""
    t = tables(spark, path)
    return C.latest_version(t.models, t.model_stages, t.stages, t.model_versions).drop("model_stage_id")


def latest_calc(spark: SparkSession, path: str) -> DataFrame:
    """The newest calculation of each model version, with the version's calculation count."""
    return C.latest_calc(tables(spark, path).calcs)


def active_models(spark: SparkSession, path: str, model_type: str = V.MODEL_PREMISE) -> DataFrame:
    """Models of one type that are active under the archive policy, with building and stage."""
    t = tables(spark, path)
    return C.active_models(t.models, t.model_stages, t.stages, model_type).drop("model_stage_id")


def resolve_model_stages(spark: SparkSession, path: str,
                         requests: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Resolve (building, stage title) requests to model stages; default: every pair."""
    t = tables(spark, path)
    req = (C.all_requests(t.construction_objects, t.stages) if requests is None
           else C.requests_frame(spark, requests))
    return C.resolve_model_stages(req, t.model_stages, t.stages)


def object_releases(spark: SparkSession, path: str) -> DataFrame:
    """One release name per building name."""
    return C.object_releases(tables(spark, path).construction_objects)


def section_dim(spark: SparkSession, path: str) -> DataFrame:
    """Sections of every building with morphotype and parking flag."""
    return C.section_dim(tables(spark, path).object_sections)


def floor_dim(spark: SparkSession, path: str) -> DataFrame:
    """Floors of the known sections with floor type and parking flag."""
    t = tables(spark, path)
    return C.floor_dim(t.object_sections, t.object_floors)


def search_parameters(spark: SparkSession, path: str, word: str = "Своб") -> DataFrame:
    """Parameter titles matching a regular expression, case-insensitively, with use counts."""
    t = tables(spark, path)
    return E.search_parameters(t.param_values, t.params, word)


def parameter_twins(spark: SparkSession, path: str, least: float = 0.8) -> DataFrame:
    """Pairs of parameters with different titles but alike values."""
    t = tables(spark, path)
    return parameters.parameter_twins(t.param_values, t.params, least)


def eav_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Element parameters holding several distinct values in one calculation."""
    t = tables(spark, path)
    return E.eav_conflicts(t.param_values, t.params)


def infer_numeric(spark: SparkSession, path: str) -> DataFrame:
    """Per (family, title): whether every non-empty value is a plain number."""
    t = tables(spark, path)
    return E.infer_numeric(t.param_values, t.params)


def normalize_floor(spark: SparkSession, path: str) -> DataFrame:
    """Every raw location floor label with its normalised floor title."""
    t = tables(spark, path)
    return E.floor_labels(t.param_values, t.params)
