"""Jobs that compare model versions, estimate quantities and tell what can be reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeys import vocabulary as V
from storeys.operators import catalog as C
from storeys.operators import changes as CH
from storeys.operators import estimates, history, portfolio, readiness
from storeys.operators import premise_reports as R
from storeys.operators import volumes as VO
from storeys.plans.common import elements, parts, spec, tables, volume_calcs
from storeys.plans.premises import object_passport
from storeys.session import checkpoint_dir
from storeys.sources import Tables
from storeys.sources.sinks import read_written, run_folder, write_table


def _premise_versions(t: Tables, version: int | None = None) -> DataFrame:
    version = t.premise_version if version is None else version
    return C.select_version(t.models, t.model_stages, t.stages, t.model_versions,
                            C.LATEST if version is None else version)


def _compared(t: Tables, versions: DataFrame) -> DataFrame:
    """The calculations to compare; a small table, kept so the values are searched for it once."""
    checkpoint_dir(t.spark)
    return CH.compared_calcs(versions, t.model_versions, t.calcs, t.param_values, t.version_count).checkpoint()


def lot_changes(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Sellable lots added, removed or changed since the previous version of each premises model."""
    t = tables(spark, path)
    return CH.lot_changes(t.param_values, t.params, _compared(t, _premise_versions(t, version)), t.version_count)


def quantity_changes(spark: SparkSession, path: str) -> DataFrame:
    """Material quantities of each volumes model against its previous version, per class and measure."""
    t = tables(spark, path)
    latest = C.latest_version(t.models, t.model_stages, t.stages, t.model_versions)
    return CH.quantity_changes(t.param_values, t.params, _compared(t, latest), spec(t), t.version_count).select(
        "construction_object_id", "stage", "model_id", "model_name", "old_version", "new_version",
        "element_class", "measure", "old_total", "new_total", "delta", "delta_pct")


def element_matches(spark: SparkSession, path: str) -> DataFrame:
    """Structural elements kept, added and removed since the previous version of each volumes model."""
    t = tables(spark, path)
    latest = C.latest_version(t.models, t.model_stages, t.stages, t.model_versions)
    return history.element_matches(t.param_values, t.params, _compared(t, latest), spec(t), t.version_count).select(
        "construction_object_id", "stage", "model_id", "old_version", "new_version", "element_class",
        "old_element_id", "new_element_id", "status")


def value_history(spark: SparkSession, path: str) -> DataFrame:
    """The periods over which each element's parameter kept a value, across recalculations."""
    t = tables(spark, path)
    return history.value_history(t.param_values, t.params, t.calcs, t.calc_count)


def stage_drift(spark: SparkSession, path: str) -> DataFrame:
    """How every passport figure of a building moved from one design stage to the next."""
    figures = object_passport(spark, path)
    folder = run_folder(spark, None, "drift-figures")
    write_table(figures, folder)
    return portfolio.stage_drift(read_written(spark, folder, figures), tables(spark, path).stages)


def material_intensity(spark: SparkSession, path: str) -> DataFrame:
    """Material quantities per square metre of each building and stage, beside the portfolio's."""
    t = tables(spark, path)
    calcs = volume_calcs(t)
    located = VO.located_elements(t.param_values, t.params, calcs, spec(t), t.version_count)
    return portfolio.material_intensity(located, calcs, spec(t), R.sfa_gfa(parts(t)), t.version_count)


def quantity_estimate(spark: SparkSession, path: str) -> DataFrame:
    """Material quantities expected of each building from the portfolio's per-floor norms."""
    t = tables(spark, path)
    norms = VO.floor_norms(VO.floor_totals(elements(t), spec(t)))
    folder = run_folder(spark, None, "estimate-norms")
    write_table(norms, folder)
    return estimates.quantity_estimate(t.object_sections, t.object_floors, read_written(spark, folder, norms))


def report_readiness(spark: SparkSession, path: str) -> DataFrame:
    """Whether each building and stage can be reported and, if not, what is missing."""
    t = tables(spark, path)
    catalog = (t.models, t.model_stages, t.stages)
    calcs = volume_calcs(t)
    chosen = VO.elements_of_class(t.param_values, t.params, calcs, spec(t), t.version_count)
    return readiness.report_readiness(
        C.all_requests(t.construction_objects, t.stages), C.stage_scopes(t.model_stages, t.stages),
        {kind: C.active_models(*catalog, kind) for kind in (V.MODEL_PREMISE, V.MODEL_VOLUMES)},
        {V.MODEL_PREMISE: _premise_versions(t), V.MODEL_VOLUMES: C.latest_version(*catalog, t.model_versions)},
        t.calcs,
        {V.MODEL_PREMISE: parts(t), V.MODEL_VOLUMES: calcs.join(chosen, "calc_id", "left_semi")})
