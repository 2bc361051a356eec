"""Catalog, parameter and quality figures, worked out by hand on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

from storeys import vocabulary as V
from storeys.operators import catalog, eav, quality
from storeys.operators.estimates import quantity_estimate
from storeys.operators.readiness import report_readiness
from storeys.sources.tables import SCHEMAS

DAY = datetime(2024, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def rows(df):
    return {tuple(r) for r in df.collect()}


def parameters(spark):
    params = [("p1", "premise", "Площадь"), ("p2", "premise", "Свободная планировка"), ("p3", "location", "Этаж"),
              ("p4", "premise", "НЕСВОБОДНО"), ("p5", "premise", "Пусто")]
    values = [("v1", "c", "e1", "p1", "10.5"), ("v2", "c", "e2", "p1", " -3 "), ("v3", "c", "e2", "p2", "1"),
              ("v4", "c", "e2", "p2", "1 "), ("v5", "c", "e3", "p2", "да"), ("v6", "c", "e1", "p3", "Этаж 02 (отм. +3.300)"),
              ("v7", "d", "e1", "p3", "Этаж 02 (отм. +3.300)"), ("v8", "c", "e3", "p5", "  "), ("v3", "c", "e2", "p2", "1")]
    return table(spark, "param_values", values), table(spark, "params", params)


def test_parameters_are_found_by_word(spark):
    assert rows(eav.search_parameters(*parameters(spark), "своб")) == {
        ("p2", "premise", "Свободная планировка", 3, 2), ("p4", "premise", "НЕСВОБОДНО", 0, 0)}


def test_conflicts_compare_values_as_stored(spark):
    got = eav.eav_conflicts(*parameters(spark)).collect()
    assert [(r["model_version_element_id"], r["param_id"], r["values"], r["rows"]) for r in got] == [("e2", "p2", ["1", "1 "], 3)]


def test_one_text_makes_a_parameter_text(spark):
    assert rows(eav.infer_numeric(*parameters(spark))) == {
        ("premise", "Площадь", 2, 2, True), ("premise", "Свободная планировка", 3, 2, False),
        ("location", "Этаж", 2, 0, False), ("premise", "Пусто", 0, 0, False)}


def test_floor_labels_are_counted_once_each(spark):
    assert rows(eav.floor_labels(*parameters(spark))) == {("Этаж 02 (отм. +3.300)", "Этаж 02", 2)}


def test_requests_meet_their_stages(spark):
    requests = catalog.requests_frame(spark, [("a", " RD "), ("a", "RD"), ("a", "P"), ("b", "RD"), ("b", "rd")])
    stages = table(spark, "stages", [("s1", "RD", "R", 2), ("s2", "P", "P", 1)])
    model_stages = table(spark, "model_stages", [("ms1", "s1", "a"), ("ms2", "s1", "b"), ("ms3", "s1", "b")])
    assert rows(catalog.resolve_model_stages(requests, model_stages, stages)) == {
        ("a", "RD", "ms1", True), ("a", "P", None, False), ("b", "RD", "ms2", True), ("b", "RD", "ms3", True),
        ("b", "rd", None, False)}


def test_one_release_for_each_name(spark):
    objects = [("1", "House", "H1", None, DAY, None), ("2", "House", "H2", "Second", DAY, None),
               ("3", "House", "H3", "First", DAY, None), ("4", "Tower", "T", None, DAY, None)]
    assert rows(catalog.object_releases(table(spark, "construction_objects", objects))) == {("House", "First", 3), ("Tower", None, 1)}


def test_quality_log(spark):
    elements = spark.createDataFrame([
        ("h", "RD", "M", 1, "c", "e1", "S1", "Tower", "F1", "Typical"), ("h", "RD", "M", 1, "c", "e1", "S1", "Tower", "F1", None),
        ("h", "RD", "M", 1, "c", "e2", "S1", None, "F2", None), ("h", "RD", "M", 1, "c", "e3", None, None, None, None),
        ("h", "RD", "N", 2, "d", "e1", "S1", "Tower", None, None)],
        "construction_object_id string, stage string, model_name string, version_index long, calc_id string, "
        "model_version_element_id string, section string, morphotype string, floor string, floor_type string")
    # Element e1 of the first model meets two floors of one title.
    assert rows(quality.model_element_counts(elements)) == {("h", "RD", "M", 1, 3), ("h", "RD", "N", 2, 1)}
    assert rows(quality.section_morphotypes(elements)) == {("h", "RD", "M", "S1", "Tower", 1), ("h", "RD", "N", "S1", "Tower", 1)}
    assert rows(quality.missing_locations(elements)) == {("h", "RD", 4, 1, 2)}
    assert rows(quality.unmapped_locations(elements)) == {
        ("h", "RD", "M", "S1", "F1", "floor_type", 1), ("h", "RD", "M", "S1", "F2", "morphotype", 1),
        ("h", "RD", "M", "S1", "F2", "floor_type", 1)}


def test_estimate_adds_up_the_norms_of_the_floors(spark):
    sections = [("s1", "a", "1", "t", "Tower", False), ("s2", "a", "2", "t", None, False), ("s3", "b", "1", "t", "Slab", False)]
    floors = [(f"f{i}", s, f"F{i}", "t", kind, False) for i, (s, kind) in enumerate(
        [("s1", "Typical"), ("s1", "Typical"), ("s1", "Roof"), ("s2", "Typical"), ("s3", "Typical"), ("lost", "Typical")])]
    norms = spark.createDataFrame(
        [("Walls", "Volume", "Tower", "Typical", 10.0), ("Walls", "Volume", "Tower", "Roof", 3.0),
         ("Walls", "Volume", V.MISSING, "Typical", 0.5), ("Slabs", "Area", "Tower", "Typical", 100.0)],
        "element_class string, measure string, morphotype string, floor_type string, norm double")
    got = quantity_estimate(table(spark, "object_sections", sections), table(spark, "object_floors", floors), norms)
    assert rows(got) == {("a", "Walls", "Volume", 23.5, 4, 0), ("a", "Slabs", "Area", 200.0, 4, 2),
                         ("b", "Walls", "Volume", 0.0, 1, 1), ("b", "Slabs", "Area", 0.0, 1, 1)}


def test_readiness_names_the_first_thing_missing(spark):
    scope = "construction_object_id string, stage string"

    def scopes(*names):
        return spark.createDataFrame([(n, "RD") for n in names], scope)

    def versions(*names):
        return spark.createDataFrame([(n, "RD", f"mv-{n}", 7) for n in names], scope + ", model_version_id string, version_index long")

    premise, volumes = V.MODEL_PREMISE, V.MODEL_VOLUMES
    got = report_readiness(
        scopes(*"abcdef"), scopes(*"bcdef"), {premise: scopes(*"cdef", "f"), volumes: scopes()},
        {premise: versions(*"def"), volumes: versions()},
        table(spark, "calcs", [("1", "mv-e", DAY, True), ("2", "mv-f", DAY, True)]), {premise: scopes("f"), volumes: scopes()})
    status = {(r["construction_object_id"], r["model_type"]): (r["status"], r["models"], r["version_index"]) for r in got.collect()}
    assert [status[n, premise] for n in "abcdef"] == [
        ("no stage", 0, None), ("no model", 0, None), ("no version", 1, None), ("no calculation", 1, 7), ("no rows", 1, 7),
        ("ready", 2, 7)]
    assert [status[n, volumes][0] for n in "abcdef"] == ["no stage"] + ["no model"] * 5
