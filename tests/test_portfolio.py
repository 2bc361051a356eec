"""Stage-to-stage drift and material intensity against figures worked out by hand."""

from __future__ import annotations

import pytest

from storeys.operators.portfolio import material_intensity, stage_drift
from storeys.plans.premises import object_passport
from storeys.sources.spec import takeoff_spec_clean
from storeys.sources.tables import SCHEMAS

from building import write_building


def test_figures_move_from_stage_to_stage(spark):
    stages = [("1", "Plan", "", 3), ("2", "Sketch", "", 1), ("3", "Draft", "", 2), ("4", "Sketch", "", 9)]
    # Building B has no draft, C one stage only; one figure disappears, one is null.
    figures = [("A", "Sketch", 10.0, None), ("A", "Draft", 12.5, None), ("A", "Plan", 0.0, None), ("B", "Plan", 3.0, None),
               ("B", "Sketch", -4.0, None), ("C", "Plan", 1.0, None), ("A", "Draft", 7.0, "S1"), ("A", "Plan", None, "S1")]
    passport = spark.createDataFrame([(b, s, "r", 1, section, "item", value) for b, s, value, section in figures],
                                     "construction_object_id string, stage string, report string, ordinal int, section string, "
                                     "item string, value double")
    got = {(r["construction_object_id"], r["old_stage"], r["new_stage"], r["section"]):
           (r["old_value"], r["new_value"], r["delta"], r["delta_pct"])
           for r in stage_drift(passport, spark.createDataFrame(stages, SCHEMAS["stages"])).collect()}
    assert got == {
        ("A", "Sketch", "Draft", None): (10.0, 12.5, 2.5, 25.0), ("A", "Draft", "Plan", None): (12.5, 0.0, -12.5, -100.0),
        ("B", "Sketch", "Plan", None): (-4.0, 3.0, 7.0, 175.0), ("A", "Sketch", "Draft", "S1"): (None, 7.0, None, None),
        ("A", "Draft", "Plan", "S1"): (7.0, None, None, None)}


def test_passport_figures_are_told_apart(spark):
    rows = object_passport(spark, write_building(spark)).collect()
    keys = {(r["construction_object_id"], r["stage"], r["report"], r["section"], r["ordinal"]) for r in rows}
    assert len(keys) == len(rows) and all(r["item"] for r in rows)


def test_material_per_square_metre(spark):
    elements = spark.createDataFrame(
        [("a", "e1", "Wall", {"Volume": "2"}), ("a", "e2", "Wall", {"Volume": "x"}), ("b", "e3", "Wall", {"Volume": "6.5"}),
         ("c", "e4", "Wall", {}), ("nowhere", "e5", "Wall", {"Volume": "9"})],
        "calc_id string, model_version_element_id string, element_class string, attrs map<string,string>")
    calcs = spark.createDataFrame([("a", "A", "S"), ("b", "B", "S"), ("c", "C", "S"), ("nowhere", None, None)],
                                  "calc_id string, construction_object_id string, stage string")
    areas = spark.createDataFrame(
        [(b, "S", item, area) for b, sizes in (("A", (3.0, 1.0, 8.0, 2.0)), ("B", (0.0, 0.0, 10.0, 0.0)))
         for item, area in zip(("house_sfa", "parking_sfa", "house_gfa", "parking_gfa"), sizes)],
        "construction_object_id string, stage string, item string, area double")
    spec = takeoff_spec_clean(spark.createDataFrame([("Wall", "Volume; Количество", "x")], SCHEMAS["takeoff_spec"]))
    got = {(r["construction_object_id"], r["measure"]): tuple(r)[4:] for r in
           material_intensity(elements, calcs, spec, areas).collect()}
    assert got[("A", "Volume")] == pytest.approx((2.0, 4.0, 10.0, 0.5, 0.2, 8.5 / 20))
    assert got[("A", "Количество")] == pytest.approx((2.0, 4.0, 10.0, 0.5, 0.2, 3 / 20))
    assert got[("B", "Volume")] == (6.5, 0.0, 10.0, None, 0.65, pytest.approx(8.5 / 20))
    assert got[("C", "Volume")] == (0.0, None, None, None, None, pytest.approx(8.5 / 20)) and len(got) == 6
