"""Changes between model versions and the element table, worked out by hand.

All values are made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from storeys import vocabulary as V
from storeys.operators.changes import compared_calcs, lot_changes, quantity_changes
from storeys.operators.volumes import fill_defaults, volume_elements
from storeys.sources.spec import takeoff_spec_clean
from storeys.sources.tables import SCHEMAS

DAY1, DAY2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
COMPARED = ("construction_object_id string, stage string, model_id string, model_name string, old_version bigint, "
            "new_version bigint, calc_id string, is_new boolean")
SIDES = [("house", "RD", "m", "Model", 3, 4, "old", False), ("house", "RD", "m", "Model", 3, 4, "new", True)]


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def value_tables(spark, elements):
    """(param_values, params) of (calculation, element, {(family, title): text})."""
    ids, rows = {}, []
    for calc, element, held in elements:
        for parameter, text in held.items():
            rows.append((f"v{len(rows):03}", calc, element, ids.setdefault(parameter, f"p{len(ids)}"), text))
    # The first row is delivered twice.
    return table(spark, "param_values", [*rows, rows[0]]), table(spark, "params", [(i, *p) for p, i in ids.items()])


def test_each_version_meets_the_filled_one_before(spark):
    versions = [("m-1", "m", 1), ("m-2", "m", 2), ("m-3", "m", 3), ("m-4", "m", 4), ("n-1", "n", 1), ("k-1", "k", 1), ("k-5", "k", 5)]
    calcs = [(f"c-{v}", v, DAY1, True) for v, *_ in versions] + [("late", "m-2", DAY2, True)]
    used = spark.createDataFrame([("m", "house", "RD", "M", 3), ("n", "house", "RD", "N", 1), ("k", "tower", "P", "K", 5)],
                                 "model_id string, construction_object_id string, stage string, model_name string, version_index bigint")
    # Model k's version in use has no values; version 2 of m counts by its newer calculation.
    filled = [c for c, *_ in calcs if c != "c-k-5"]
    got = compared_calcs(
        used, table(spark, "model_versions", [(v, m, i, "p", 1, 1, "", DAY1, None) for v, m, i in versions]),
        table(spark, "calcs", calcs), table(spark, "param_values", [(c, c, "e", "p", "1") for c in filled]))
    assert sorted((r.model_id, r.old_version, r.new_version, r.is_new, r.calc_id) for r in got.collect()) == [
        ("m", 2, 3, False, "late"), ("m", 2, 3, True, "c-m-3")]


def test_lots_added_removed_and_changed(spark):
    def part(lot, area, rooms="1", destination="Жилье", **more):
        held = {"Назначение": destination, "Номер квартиры": lot, "Площадь помещения": area, "Количество комнат": rooms, **more}
        return {("premise", title): text for title, text in held.items() if text is not None}

    elements = [
        ("old", "a1", part("1", "10.10")), ("old", "a2", part("1", "5")), ("new", "a3", part("1", "15.1 ")),  # regrouped
        ("old", "b1", part("2", "20")), ("new", "b2", part("2", "22.5")),                                    # grown
        ("old", "c1", part("3", "30")), ("new", "c2", part("3", "30", "2")),                                 # one room more
        ("old", "d1", part("4", "40")), ("new", "e1", part("5", "50", None)),                                # gone, and new
        ("new", "f1", part("5", "5", destination="Кладовки")),                                               # a pantry, same number
        ("new", "g1", part(None, "60")), ("new", "h1", part("6", "60", destination="МОП")),                  # nothing for sale
    ]
    got = lot_changes(*value_tables(spark, elements), spark.createDataFrame(SIDES, COMPARED))
    assert {(r["set"], r.lot_no): (r.change, r.old_area, r.new_area, r.area_delta, r.old_rooms, r.new_rooms)
            for r in got.collect()} == {
        ("flat", "1"): ("unchanged", 15.1, 15.1, 0.0, 1, 1), ("flat", "2"): ("changed", 20.0, 22.5, 2.5, 1, 1),
        ("flat", "3"): ("changed", 30.0, 30.0, 0.0, 1, 2), ("flat", "4"): ("removed", 40.0, None, -40.0, 1, None),
        ("flat", "5"): ("added", None, 50.0, 50.0, None, None), ("pantry", "5"): ("added", None, 5.0, 5.0, None, 1)}


def element(name, **held):
    """Values of a structural element; the class is read from the recognition family."""
    families = {"Объем": "calculation", "Секция": "location", "Этаж": "location"}
    return {("recognition", V.ELEMENT_CLASS_TITLE): name, **{(families.get(t, "standard"), t): v for t, v in held.items()}}


def test_quantities_before_and_after(spark):
    elements = [
        ("old", "a", element("Стены", Объем="10")), ("old", "b", element("Стены ", Объем="2.5")),
        ("new", "c", element("Стены", Объем="15")), ("new", "d", element("Стены")),
        ("new", "e", element("Балки", Объем="4")), ("new", "f", element("Окна", Объем="100")),
    ]
    spec = takeoff_spec_clean(table(spark, "takeoff_spec", [("Стены", "Объем", "Материал"), ("Балки", "Объем", "Материал")]))
    got = quantity_changes(*value_tables(spark, elements), spark.createDataFrame(SIDES, COMPARED), spec)
    assert sorted((r.element_class, r.measure, r.old_total, r.new_total, r.delta, r.delta_pct) for r in got.collect()) == [
        ("Балки", "Объем", 0.0, 4.0, 4.0, None), ("Стены", "Объем", 12.5, 15.0, 2.5, pytest.approx(20.0))]


def test_elements_know_their_place_and_origin(spark):
    first = element("Стены", Объем="10", Материал="Бетон", Секция="Секция 1 ", Этаж="Этаж 02 (отм. +3.300)")
    # The recognised material wins over the one typed in.
    first["recognition", "Материал"] = "бетон"
    elements = [("new", "a", first), ("new", "b", element("Стены", Секция="Секция 9")), ("new", "c", element("Окна")),
                ("old", "d", element("Стены"))]
    calcs = spark.createDataFrame([("house", "RD", "m", "Model", 4, "mv", "new")], (
        "construction_object_id string, stage string, model_id string, model_name string, version_index bigint, "
        "model_version_id string, calc_id string"))
    got = volume_elements(
        *value_tables(spark, elements), calcs,
        takeoff_spec_clean(table(spark, "takeoff_spec", [("Стены", "Объем", "Материал")])),
        table(spark, "object_sections", [("s1", "house", "Секция 1", "t", "Tower", False), ("s2", "other", "Секция 9", "t", "Slab", True)]),
        table(spark, "object_floors", [("f1", "s1", "Этаж 02", "t", "Typical", False), ("f2", "s2", "Этаж 02", "t", "Roof", False)]),
        table(spark, "construction_objects", [("house", "House", "H", None, DAY1, None)]))
    a, b = sorted(got.collect(), key=lambda r: r.model_version_element_id)
    assert (a.object_name, a.model_name, a.version_index, a.section, a.floor, a.morphotype, a.floor_type) == (
        "House", "Model", 4, "Секция 1", "Этаж 02", "Tower", "Typical")
    assert a.attrs["Материал"] == "бетон" and a.attrs["Объем"] == "10"
    # Another building's section of that name does not count.
    assert (b.section, b.morphotype, b.floor, b.floor_type) == ("Секция 9", None, None, None)
    filled = {r.model_version_element_id: r for r in fill_defaults(got).collect()}["b"]
    assert (filled.section, filled.morphotype, filled.floor_type) == ("Секция 9", V.MISSING, V.MISSING)
