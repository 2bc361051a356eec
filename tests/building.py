"""A small hand-made portfolio written as the source tables, for golden tests.

Values are invented for the tests.  One building ("A") has a premises model
with the twelve parts below, plus odd rows: a stale calculation of the same
version with other values, an archived model with a higher version, a copied
value row, trailing spaces, and one element whose destination holds two
different values.  Two buildings ("A", "B") have four wall elements in a
volumes model.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import SparkSession

from storeys.sources.tables import SCHEMAS

T0 = datetime(2023, 1, 1, 10, 0, 0)
T1 = datetime(2023, 2, 1, 10, 0, 0)

# (id, destination, kind, name, section, section_no, floor, lot_no, area, full_area, flat_type, rooms, sales_type)
PARTS = [
    (1, "Жилье", "Квартира", "Комната", "Секция 1", 1, 2, "Ж1.2.1", 30, 34, "1К", 1, "1К"),
    (2, "Жилье", "Квартира", "Балкон", "Секция 1", 1, 2, "Ж1.2.1", 4, 34, "1К", 1, "1К"),
    (3, "Жилье", "Квартира", "Комната", "Секция 1", 1, 2, "Ж1.2.2", 40, 61, "СД", 2, None),
    (4, "Жилье", "Квартира", "Терраса", "Секция 1", 1, 3, "Ж1.2.2", 20, 61, "СД", 2, None),
    (5, "Ритейл", "Офис", "Зал", "Секция 1", 1, -1, "Р1.-1.1", 50, 50, None, None, None),
    (6, "Кладовки", "Кладовая", "Кладовая", "Паркинг", 4, -1, "К4.-1.1", 5, 5, None, None, None),
    (7, "Кладовки", "МОП", "Коридор", "Секция 1", 1, -1, None, 6, None, None, None, "МОП"),
    (8, "Паркинг", "Машино-место", "Место", "Паркинг", 4, -1, "П4.-1.1", 13, None, None, None, None),
    (9, "Паркинг", "МОП", "Автостоянка", "Паркинг", 4, -1, None, 100, None, None, None, None),
    (10, "МОП", "МОП", "Лестничная клетка", "Секция 1", 1, 15, None, 12, None, None, None, None),
    (11, "Техническое", "Технические помещения", "Электрощитовая", "Секция 1", 1, -1, None, 8, None,
     None, None, None),
    (12, "ГНС", None, "Контур", "Секция 1", 1, 1, None, 200, None, None, None, None),
]

TITLES = {
    "destination": "Назначение", "kind": "Вид помещения", "name": "Имя", "section": "Номер секции",
    "section_no": "Секция число", "floor": "Этаж", "lot_no": "Номер квартиры",
    "area": "Площадь помещения", "full_area": "Площадь квартиры без коэффициентов",
    "flat_type": "Тип квартиры", "rooms": "Количество комнат", "sales_type": "Тип квартиры для продаж",
    "premise_no": "Номер помещения", "lot_index": "Индекс квартиры",
    "sales_rooms": "Количество комнат для продаж",
}
FIELDS = ["id", "destination", "kind", "name", "section", "section_no", "floor", "lot_no", "area",
          "full_area", "flat_type", "rooms", "sales_type"]

# (id, object, floor label, material, volume) of the wall elements.
WALLS = [
    (1, "A", "Этаж 02 (отм. +3.300)", "brick", "10"),
    (2, "A", "Этаж 02 (отм. +3.300)", "block", "20"),
    (3, "A", "Этаж 03 (отм. +6.600)", "brick", "50"),
    (4, "B", "Этаж 02 (отм. +3.300)", None, "40"),
]
WALL_CLASS = "Стены"


def _text(v) -> str:
    return str(v) if not isinstance(v, float) else f"{v:.2f}"


def write_building(spark: SparkSession) -> str:
    """Write the portfolio's tables to a new folder and return its path."""
    folder = tempfile.mkdtemp(prefix="storeys-building-")
    params = [(f"p-{i}", "premise", t) for i, t in enumerate(TITLES.values())]
    params += [("v-class", "recognition", "Имя СК"), ("v-mat", "standard", "Материал"),
               ("v-vol", "calculation", "Объем"), ("v-sec", "location", "Секция"),
               ("v-floor", "location", "Этаж")]
    pid = {t: p for p, f, t in params if f == "premise"}
    values = []
    n = 0

    def add(calc, elem, title_id, value):
        nonlocal n
        n += 1
        values.append((f"val-{n:05d}", calc, elem, title_id, value))

    for row in PARTS:
        part = dict(zip(FIELDS, row))
        elem = f"e-{part['id']:02d}"
        part["premise_no"] = part["lot_no"]
        part["lot_index"] = int(part["lot_no"].split(".")[2]) if part["lot_no"] else None
        part["sales_rooms"] = part["rooms"]
        for field, title in TITLES.items():
            v = part.get(field)
            if v is not None:
                add("calc-new", elem, pid[title], _text(v))
                add("calc-old", elem, pid[title], _text(v) if field != "area" else "999")
    # Odd rows: a copied row (same value_id), a trailing space, a conflicting element.
    values.append(values[0])
    add("calc-new", "e-01", pid["Тип квартиры для продаж"], "1К ")
    add("calc-new", "e-99", pid["Назначение"], "Жилье")
    add("calc-new", "e-99", pid["Назначение"], "Ритейл")
    add("calc-new", "e-99", pid["Площадь помещения"], "7")
    # Volumes: four walls in two buildings.
    for wid, obj, floor, material, volume in WALLS:
        calc = f"calc-vol-{obj}"
        elem = f"w-{wid}"
        add(calc, elem, "v-class", WALL_CLASS)
        if material is not None:
            add(calc, elem, "v-mat", material)
        add(calc, elem, "v-vol", volume)
        add(calc, elem, "v-sec", "Секция 1")
        add(calc, elem, "v-floor", floor)

    rows = {
        "stages": [("st-rd", "Стадия РД", "RD", 3)],
        "construction_objects": [("obj-A", "A", "AA", "Релиз 1", T0, None),
                                 ("obj-B", "B", "BB", None, T0, None)],
        "model_stages": [("ms-A", "st-rd", "obj-A"), ("ms-B", "st-rd", "obj-B")],
        "models": [
            ("m-prem", "ms-A", "c", "Помещения", "premise", "sw", "manual", T0, None, None, False),
            ("m-arch", "ms-A", "c", "Помещения", "premise", "sw", "manual", T0, True, T1, False),
            ("m-vol-A", "ms-A", "c", "Стены", "volumes", "sw", "plugin", T0, None, None, False),
            ("m-vol-B", "ms-B", "c", "Стены", "volumes", "sw", "plugin", T0, None, None, False),
        ],
        "model_versions": [
            ("mv-prem", "m-prem", 1, "p", 1, 1, "", T0, None),
            ("mv-arch", "m-arch", 5, "p", 1, 1, "", T0, None),
            ("mv-vol-A", "m-vol-A", 2, "p", 1, 1, "", T0, None),
            ("mv-vol-B", "m-vol-B", 1, "p", 1, 1, "", T0, None),
        ],
        "calcs": [("calc-new", "mv-prem", T1, True), ("calc-old", "mv-prem", T0, True),
                  ("calc-arch", "mv-arch", T1, True), ("calc-vol-A", "mv-vol-A", T1, True),
                  ("calc-vol-B", "mv-vol-B", T1, True)],
        "params": params,
        "param_values": values,
        "object_sections": [("sec-A", "obj-A", "Секция 1", "t1", "М", False),
                            ("sec-B", "obj-B", "Секция 1", "t1", "М", False)],
        "object_floors": [("f-A2", "sec-A", "Этаж 02", "ft", "Типовой", False),
                          ("f-A3", "sec-A", "Этаж 03", "ft", "Типовой", False),
                          ("f-B2", "sec-B", "Этаж 02", "ft", "Типовой", False)],
        "takeoff_spec": [(WALL_CLASS, "Объем; Количество", "Материал"), ("Балки", None, "Марка")],
        "crm_lots": [
            (1, "obj-A", None, "Наименование", None, None, None, None, None, None, None, None, None, None,
             None, None, T1),
            (2, "obj-A", "AA-Ж1.2.1", "AA-Ж1.2.1", "Квартира", 1, 2, 1, 1, 35.0, 30.0, 4.0, None, None,
             "1К", "1К", T1),
            (3, "obj-A", "AA-Ж1.9.9", "AA-Ж1.9.9", "Квартира", 1, 9, 9, 2, 50.0, 50.0, None, None, None,
             None, None, T1),
        ],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
