"""Shared building blocks of the named jobs: tables, chosen calculations, parts, elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeys.operators import catalog as C
from storeys.operators import premises as P
from storeys.operators import volumes as VO
from storeys.session import tune
from storeys.sources import Tables
from storeys.sources.spec import takeoff_spec_clean


def tables(spark: SparkSession, path: str | Tables) -> Tables:
    """The tables under ``path`` (or ``path`` itself when it already is a set of
    tables, such as :class:`storeys.sources.jdbc.JdbcTables` or
    :class:`storeys.plans.choice.ChosenTables`), with the session tuned for the
    jobs."""
    tune(spark)
    return path if isinstance(path, Tables) else Tables(spark, path)


def premise_calcs(t: Tables, version: int | None = None) -> DataFrame:
    """Each scope's current premises calculations, of the model version given
    here or with the tables, else of the newest."""
    version = t.premise_version if version is None else version
    version = C.LATEST if version is None else version
    return C.premise_calcs(t.models, t.model_stages, t.stages, t.model_versions, t.calcs, version)


def parts(t: Tables, version: int | None = None) -> DataFrame:
    """The premise parts table of every scope at its current version."""
    return P.premise_parts(t.param_values, t.params, premise_calcs(t, version), t.version_count)


def volume_calcs(t: Tables) -> DataFrame:
    """Newest calculations of the latest volumes model versions."""
    return C.volume_calcs(t.models, t.model_stages, t.stages, t.model_versions, t.calcs)


def spec(t: Tables) -> DataFrame:
    """The validated take-off spec."""
    return takeoff_spec_clean(t.takeoff_spec)


def elements(t: Tables) -> DataFrame:
    """The volume elements table of the spec's classes."""
    return VO.volume_elements(
        t.param_values, t.params, volume_calcs(t), spec(t),
        t.object_sections, t.object_floors, t.construction_objects, t.version_count,
    )
