"""Section indicators against a brute-force pandas computation over the parts table."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from storeys.operators.indicators import indicator_names, section_indicators
from storeys.plans.common import parts, tables

SETS = {"flat": "Жилье", "retail": "Ритейл", "pantry": "Кладовки"}


def _sellable(df: pd.DataFrame, name: str) -> pd.DataFrame:
    if name == "parking":
        return df[df.kind == "Машино-место"]
    return df[(df.destination == SETS[name]) & (df.sales_type.fillna("") != "МОП")]


def _count(x):
    return float(x) if x else None


def _area(rows: pd.DataFrame):
    return None if rows.empty else float(rows.area.fillna(0).sum())


def _lots(rows: pd.DataFrame):
    return _count(rows.lot_no.dropna().nunique())


def _net(a, b):
    if a is None and b is None:
        return None
    if a is None or b is None:
        return 0.0
    return max(a - b, 0.0)


def brute_force(df: pd.DataFrame) -> dict:
    out = {}
    df = df[df.section.notna()]
    for (obj, stage, section), p in df.groupby(["construction_object_id", "stage", "section"], dropna=False):
        flats = _sellable(p, "flat")
        flats_l = flats[flats.lot_no.notna()]
        retail = _sellable(p, "retail")
        retail = retail[retail.lot_no.notna()]
        pantry = _sellable(p, "pantry")
        pantry = pantry[pantry.lot_no.notna()]
        parking_sec = "паркинг" in section.lower()
        t, r = flats_l.flat_type, flats_l.rooms
        floors = p.floor.dropna()
        part_one = flats_l[flats_l.lot_part_no.fillna("").str.endswith(".1")]
        common = p[p.kind == "МОП"]
        stalls = p[p.kind == "Машино-место"]
        driveway = p[p.name.isin(["Автостоянка", "Рампа", "Въездная-выездная полоса"])]
        bicycles = common[common.name.fillna("").str.lower().str.contains("велосипедная")]
        mgmt_parts = retail[retail.kind == "Управляющая компания"]
        mgmt = retail[retail.lot_no.isin(mgmt_parts.lot_no)]

        def lots_of(mask):
            return _lots(flats_l[mask])

        v = [
            _area(p[(p.destination == "ГНС") & (p.floor == 1)]),
            float(floors.max()) if len(floors) else None,
            _count(floors.nunique()),
            _count(floors[floors < 0].nunique()),
            _lots(flats_l),
            lots_of(t.isin(["С", "1С", "1К", "1Д", "СП", "СД"]) & r.isin([0, 1])),
            lots_of(t.isin(["1С", "1К", "1Д"])),
            lots_of(t == "С"),
            lots_of((t == "СП") & (r == 1)),
            lots_of((t == "СД") & (r == 1)),
        ]
        for n in (2, 3, 4):
            v += [
                lots_of(t.isin([f"{n}С", f"{n}К", f"{n}Д", "СП", "СД"]) & (r == n)),
                lots_of(t.isin([f"{n}С", f"{n}К", f"{n}Д"])),
                lots_of((t == "СД") & (r == n)),
                lots_of((t == "СП") & (r == n)),
            ]

        def s(col):
            return None if part_one.empty else float(part_one[col].fillna(0).sum())

        common_in = common if parking_sec else common.iloc[0:0]
        common_out = common.iloc[0:0] if parking_sec else common
        pantry_in = pantry if parking_sec else pantry.iloc[0:0]
        pantry_out = pantry.iloc[0:0] if parking_sec else pantry
        v += [
            s("living_area"), s("indoor_area"), s("weighted_area"), _area(flats_l),
            _lots(retail), _lots(mgmt), _lots(pantry), _lots(pantry_out), _lots(pantry_in),
            _count(len(bicycles)), _count(len(stalls)),
            _area(retail), _area(mgmt_parts), _area(pantry), _area(pantry_out), _area(pantry_in),
            _area(bicycles), _area(stalls),
            _count(len(common_out)), _count(len(common_in)), _count(len(driveway)),
            _area(common_out), _net(_area(common_in), _area(stalls)), _net(_area(driveway), _area(stalls)),
            _count(len(p[p.destination == "Техническое"])), _area(p[p.destination == "Техническое"]),
        ]
        for i, value in enumerate(v):
            out[(obj, stage, section, i + 1)] = value
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_indicators_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    p = parts(tables(spark, path))
    got = {}
    for row in section_indicators(p).collect():
        got[(row.construction_object_id, row.stage, row.section, row.ordinal, row.is_total)] = row.value
    expected = brute_force(p.toPandas())
    assert len(indicator_names()) == 48
    cells = {k[:4]: v for k, v in got.items() if not k[4]}
    assert set(cells) == set(expected)
    for key, value in expected.items():
        g = cells[key]
        assert (g is None) == (value is None), key
        if value is not None:
            assert math.isclose(g, value, abs_tol=1e-6), (key, g, value)
    # Object totals are the sums of the section cells, 0 when all are null.
    totals = {}
    for (obj, stage, _, ordinal), value in expected.items():
        totals[(obj, stage, ordinal)] = totals.get((obj, stage, ordinal), 0.0) + (value or 0.0)
    got_totals = {k[:2] + (k[3],): v for k, v in got.items() if k[4]}
    assert set(got_totals) == set(totals)
    for key, value in totals.items():
        assert math.isclose(got_totals[key], value, abs_tol=1e-6), key
