"""Volumes jobs: the element table, floor totals, norms, distributions, bill of quantities, quality logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeys.operators import catalog as C
from storeys.operators import quality as Q
from storeys.operators import volumes as VO
from storeys.plans.common import elements, spec, tables, volume_calcs
from storeys.sources.sinks import read_written, report_sink, run_folder, write_clustered, write_table
from storeys.sources.spec import takeoff_spec_clean as clean_spec


def takeoff_spec_clean(spark: SparkSession, path: str) -> DataFrame:
    """The take-off spec with incomplete rows dropped and lists split."""
    return clean_spec(tables(spark, path).takeoff_spec)


def volume_elements(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Wide table of the spec classes' elements with lineage and location context.

    The pivoted elements are written first (``located``); the full table
    (``elements``, range-clustered by building, stage and element) is made from
    them, so that sampling the ranges repeats neither the pivot nor its joins.
    Both go to ``out`` or a fresh folder under the checkpoint folder; the full
    table is returned as written.
    """
    t = tables(spark, path)
    folder = run_folder(spark, out, "volume-elements")
    located = VO.located_elements(t.param_values, t.params, volume_calcs(t), spec(t), t.version_count)
    write_table(located, f"{folder}/located")
    e = VO.described_elements(read_written(spark, f"{folder}/located", located), volume_calcs(t), t.object_sections,
                              t.object_floors, t.construction_objects, t.version_count)
    write_clustered(e, f"{folder}/elements", ["construction_object_id", "stage", "calc_id", "model_version_element_id"])
    return read_written(spark, f"{folder}/elements", e)


def _chosen(t):
    return VO.elements_of_class(t.param_values, t.params, volume_calcs(t), spec(t), t.version_count)


def elements_of_class(spark: SparkSession, path: str) -> DataFrame:
    """(calc_id, element) of the latest volumes calculations whose class is a spec class."""
    return _chosen(tables(spark, path))


def element_values(spark: SparkSession, path: str) -> DataFrame:
    """Titled values of those elements in the four families, with family precedence."""
    t = tables(spark, path)
    return VO.element_values(t.param_values, t.params, volume_calcs(t), _chosen(t), t.version_count)


def element_lineage(spark: SparkSession, path: str) -> DataFrame:
    """Each selected element with its building, building name, stage, model and version."""
    t = tables(spark, path)
    return VO.element_lineage(_chosen(t), volume_calcs(t), t.construction_objects, t.version_count).select(
        *VO.LINEAGE, *VO.ELEMENT_KEY
    )


def fill_defaults(spark: SparkSession, path: str) -> DataFrame:
    """The element table with missing morphotype, section, floor and floor type
    replaced by the missing marker, as the volume reports see it."""
    return VO.fill_defaults(elements(tables(spark, path)))


def floor_totals(spark: SparkSession, path: str) -> DataFrame:
    """Total of each spec measure per class, building, stage, section and floor."""
    t = tables(spark, path)
    return VO.floor_totals(elements(t), spec(t))


def floor_norms(spark: SparkSession, path: str) -> DataFrame:
    """Mean floor total per class, measure, morphotype and floor type."""
    return VO.floor_norms(floor_totals(spark, path))


def floor_deviations(spark: SparkSession, path: str) -> DataFrame:
    """Each floor total against its norm as an absolute percentage deviation."""
    return VO.floor_deviations(floor_totals(spark, path))


def floor_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Exact spread of floor totals per group: count, min, quartiles, max."""
    return VO.floor_distribution(floor_totals(spark, path))


def floor_distribution_approx(spark: SparkSession, path: str) -> DataFrame:
    """Spread of floor totals per group with sketch-based quartiles."""
    return VO.floor_distribution_approx(floor_totals(spark, path))


def bill_of_quantities(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Per spec row, measures totalled by building name, stage and the row's group keys.

    One output per element class is written to ``out`` or a fresh folder under
    the checkpoint folder; the written rows are returned.
    """
    t = tables(spark, path)
    boq = VO.bill_of_quantities(elements(t), spec(t), C.object_releases(t.construction_objects))
    folder = run_folder(spark, out, "bill-of-quantities")
    report_sink(boq, folder)
    return read_written(spark, folder, boq)


def model_element_counts(spark: SparkSession, path: str) -> DataFrame:
    """Quality log: elements per model name and version."""
    return Q.model_element_counts(elements(tables(spark, path)))


def section_morphotypes(spark: SparkSession, path: str) -> DataFrame:
    """Quality log: elements per model, section and morphotype."""
    return Q.section_morphotypes(elements(tables(spark, path)))


def missing_locations(spark: SparkSession, path: str) -> DataFrame:
    """Quality log: elements without a section or a floor."""
    return Q.missing_locations(elements(tables(spark, path)))


def unmapped_locations(spark: SparkSession, path: str) -> DataFrame:
    """Quality log: located elements whose section or floor is not mapped."""
    return Q.unmapped_locations(elements(tables(spark, path)))


def null_profile(spark: SparkSession, path: str) -> DataFrame:
    """Missing values per column of the element table."""
    return Q.null_profile(elements(tables(spark, path)))
