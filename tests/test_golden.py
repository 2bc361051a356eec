"""Reports over a hand-made building, against values worked out by hand."""

from __future__ import annotations

import pytest

from storeys.plans import bundles, premises, sales, volumes

from building import write_building


@pytest.fixture(scope="module")
def path(spark):
    return write_building(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_calculation_only(spark, path):
    parts = premises.premise_parts(spark, path)
    # The stale calculation (areas 999), the archived model and the conflicting
    # element are all left out; the copied row counts once.
    assert parts.count() == 12
    assert parts.filter("area = 999").count() == 0
    assert rows(parts.filter("model_version_element_id = 'e-01'"), "sales_type") == [("1К",)]


def test_quarantine_lists_conflicting_element(spark, path):
    q = premises.premise_quarantine(spark, path)
    assert rows(q, "model_version_element_id", "conflicts") == [("e-99", ["Назначение"])]


def test_lot_counts_and_areas(spark, path):
    s = {r["set"]: (r["lots"], r["area"]) for r in premises.sellable_summary(spark, path).collect()}
    assert s == {"flat": (2, 94.0), "retail": (1, 50.0), "pantry": (1, 5.0), "parking": (1, 13.0)}
    a = {r["set"]: (r["by_part"], r["by_lot"]) for r in premises.sellable_area(spark, path).collect()}
    assert a["flat"] == (94.0, 95.0)


def test_flat_type_mix(spark, path):
    got = rows(premises.flat_type_mix(spark, path), "basis", "type", "flats")
    assert got == [("flat_type", "1К", 1), ("flat_type", "СД", 1), ("sales_type", "1К", 1)]


def test_technical_register(spark, path):
    got = rows(premises.technical_register(spark, path), "location", "equipment", "name")
    assert got == [
        ("Подземная часть, Секция 1", "Сети электроснабжения", "Электрощитовая"),
        ("Секция 1", "Лифт, 4 шт.", "Вертикальный транспорт"),
    ]


def test_object_summary(spark, path):
    got = rows(premises.object_summary(spark, path), "ordinal", "area", "below_ground_area", "count")
    assert got == [(1, 94.0, 0.0, 2), (2, 4.0, 0.0, 0), (3, 20.0, 0.0, 0),
                   (4, 50.0, 50.0, 1), (5, 13.0, 13.0, 1), (6, 5.0, 5.0, 1)]


def test_summer_areas_and_multi_level(spark, path):
    assert rows(premises.summer_areas(spark, path), "name", "area") == [("Балкон", 4.0), ("Терраса", 20.0)]
    assert rows(premises.multi_level_flats(spark, path), "lot_no", "floors") == [("Ж1.2.2", 2)]


def test_area_mismatches(spark, path):
    got = rows(premises.area_mismatches(spark, path), "set", "lot_no", "full_area", "parts_area")
    assert got == [("flat", "Ж1.2.2", 61.0, 60.0), ("parking", "П4.-1.1", None, 13.0)]


def test_sfa_gfa(spark, path):
    got = dict(rows(premises.sfa_gfa(spark, path), "item", "area"))
    assert got == {"house_sfa": 144.0, "house_gfa": 170.0, "parking_sfa": 18.0, "parking_gfa": 100.0}


def test_section_indicators(spark, path):
    ind = premises.section_indicators(spark, path)
    sec1 = dict(rows(ind.filter("section = 'Секция 1'"), "ordinal", "value"))
    assert [sec1[i] for i in range(1, 6)] == [200.0, 15.0, 5.0, 1.0, 2.0]
    park = dict(rows(ind.filter("section = 'Паркинг'"), "ordinal", "value"))
    assert (park[45], park[46]) == (87.0, 87.0)
    # A cell with no matching rows is null, not 0.
    assert park[5] is None
    total = dict(rows(ind.filter("is_total"), "ordinal", "value"))
    assert total[2] == 14.0
    assert ind.select("ordinal").distinct().count() == 48


def test_budget_inputs(spark, path):
    got = dict(rows(premises.budget_inputs(spark, path), "ordinal", "value"))
    assert got[1] == 94.0 + 50.0 + 5.0 + 13.0
    assert (got[9], got[10]) == (118.0, 8.0)
    assert (got[14], got[15], got[16]) == (13.0, 1.0, 13.0)


def test_crm_reconcile(spark, path):
    r = sales.crm_reconcile(spark, path)
    matched = r.filter("premise_no_crm IS NOT NULL AND premise_no_bim IS NOT NULL").collect()
    assert [(m["premise_no_crm"], m["total_delta"], m["indoor_delta"]) for m in matched] == [("Ж1.2.1", 1.0, 30.0)]
    assert r.filter("premise_no_bim IS NULL").count() == 1
    summary = rows(sales.crm_reconcile_summary(spark, path).filter("kind = 'Квартира'"),
                   "matched", "crm_only", "bim_only")
    assert summary == [(1, 1, 1)]


def test_walls(spark, path):
    totals = rows(volumes.floor_totals(spark, path).filter("measure = 'Объем'"),
                  "construction_object_id", "floor", "total")
    assert totals == [("obj-A", "Этаж 02", 30.0), ("obj-A", "Этаж 03", 50.0), ("obj-B", "Этаж 02", 40.0)]
    dev = rows(volumes.floor_deviations(spark, path).filter("measure = 'Объем'"), "total", "norm", "deviation_pct")
    assert dev == [(30.0, 40.0, 25.0), (40.0, 40.0, 0.0), (50.0, 40.0, 25.0)]
    boq = rows(volumes.bill_of_quantities(spark, path), "object_name", "group_values", "measure", "value")
    assert boq == [
        ("A", ["block"], "Количество", 1.0), ("A", ["block"], "Объем", 20.0),
        ("A", ["brick"], "Количество", 2.0), ("A", ["brick"], "Объем", 60.0),
        ("B", ["Не заполнено"], "Количество", 1.0), ("B", ["Не заполнено"], "Объем", 40.0),
    ]


def test_norms_bundle_writes_all_outputs(spark, path, tmp_path):
    out = str(tmp_path / "norms")
    norms = bundles.norms_bundle(spark, path, out)
    assert rows(norms.filter("measure = 'Объем'"), "norm", "floors") == [(40.0, 3)]
    for name in ("norms", "deviations", "distributions"):
        written = spark.read.parquet(f"{out}/{name}")
        assert "element_class" in written.columns
        assert written.count() > 0


def test_reconcile_join_types(spark, path):
    sides = {}
    for how in ("inner", "left", "right", "full"):
        r = sales.crm_reconcile(spark, path, how=how)
        sides[how] = sorted((x.premise_no_crm is not None, x.premise_no_bim is not None) for x in r.collect())
    assert set(sides["inner"]) == {(True, True)}
    assert (True, False) in sides["left"] and (False, True) not in sides["left"]
    assert (False, True) in sides["right"] and (True, False) not in sides["right"]
    assert len(sides["full"]) == len(sides["left"]) + len(sides["right"]) - len(sides["inner"])


def test_pinned_version_and_archive_policy(spark, path):
    from storeys.plans import catalog
    assert rows(catalog.select_version(spark, path, version=1), "model_id") == [("m-prem",)]
    # Version 5 belongs to an archived premises model only.
    assert catalog.select_version(spark, path, version=5).count() == 0
    vol = rows(catalog.active_models(spark, path, model_type="volumes"), "model_id")
    assert vol == [("m-vol-A",), ("m-vol-B",)]
    prem = rows(catalog.active_models(spark, path, model_type="premise"), "model_id")
    assert prem == [("m-prem",)]


def test_report_parameters(spark, path):
    found = rows(premises.find_premises(spark, path, pattern=r"^Ж1\.2\.", columns=("name", "area")),
                 "premise_no", "name", "area")
    assert found == [("Ж1.2.1", "Балкон", 4.0), ("Ж1.2.1", "Комната", 30.0),
                     ("Ж1.2.2", "Комната", 40.0), ("Ж1.2.2", "Терраса", 20.0)]
    assert rows(premises.section_lots(spark, path, set_name="pantry", section_no=4), "lot_no") == [("К4.-1.1",)]
    assert premises.section_lots(spark, path, set_name="flat", section_no=4).count() == 0
    # No flat carries a special feature flag in this building.
    assert premises.flats_with_features(spark, path, sales_rooms=1, min_features=0).count() == 1
    assert premises.flats_with_features(spark, path).count() == 0
