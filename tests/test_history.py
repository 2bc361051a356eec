"""Value periods and element pairing against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from storeys.operators.history import element_matches, value_history
from storeys.sources.spec import takeoff_spec_clean
from storeys.sources.tables import SCHEMAS

DAY = datetime(2023, 1, 1)


def test_periods_cover_every_value_once(spark):
    rng = random.Random(3)
    # Calculations at equal times, one without values, and values of an unknown calculation.
    calcs = [(f"c{i:02d}", f"v{i % 3}", DAY + timedelta(days=rng.randint(0, 4)), None) for i in range(18)]
    rows = []
    for calc, version, *_ in [*calcs[:-1], ("lost", "v0")]:
        for element in range(6):
            for value in rng.sample(["1", "1 ", "2"], rng.choice([0, 1, 1, 1, 2])):
                rows.append((f"r{len(rows)}", calc, f"{version}-e{element}", "p1" if element else "p?", value))
    rows += rows[:40]
    got = value_history(spark.createDataFrame(rows, SCHEMAS["param_values"]),
                        spark.createDataFrame([("p1", "premise", "Title")], SCHEMAS["params"]),
                        spark.createDataFrame(calcs, SCHEMAS["calcs"])).collect()

    filled = {r[1] for r in rows}
    order = defaultdict(list)
    for calc, version, at, _ in sorted(sorted(calcs, reverse=True), key=lambda c: c[2]):
        if calc in filled:
            order[version].append((calc, at))
    spread = []
    for r in got:
        run = order[r["model_version_id"]]
        ids = [c for c, _ in run]
        first, last = ids.index(r["first_calc_id"]), ids.index(r["last_calc_id"])
        assert r["calcs"] == last - first + 1 and r["valid_from"] == run[first][1]
        assert r["valid_to"] == (run[last + 1][1] if last + 1 < len(run) else None)
        assert r["title"] == ("Title" if r["param_id"] == "p1" else None)
        spread += [(c, r["model_version_element_id"], r["param_id"], r["value"]) for c in ids[first:last + 1]]
        # A period is as long as it can be.
        around = {(ids[i], *spread[-1][1:]) for i in (first - 1, last + 1) if 0 <= i < len(ids)}
        assert not around & {r[1:] for r in rows}
    assert sorted(spread) == sorted({r[1:] for r in rows if r[1] != "lost"})


def test_equal_elements_are_paired_in_order(spark):
    rng = random.Random(5)
    params = [("cls", "recognition", "Имя СК"), ("vol", "calculation", "Объем"), ("mat", "standard", "Материал")]
    compared = [("b", "S", m, "name", 1, 2, f"{m}-{new}", bool(new)) for m in ("m1", "m2") for new in (0, 1)]
    rows, content = [], defaultdict(lambda: defaultdict(list))
    for *_, calc, new in compared:
        for i in range(120):
            # Most elements are alike; trailing spaces do not count, case does.
            kind = rng.choice([("Стены", "5", None)] * 4 + [("Балки", "5", "brick"), ("Балки", "6", "Brick"), ("Other", "1", None)])
            element = f"{calc}-{rng.randrange(10**9):09d}"
            if kind[0] != "Other":
                content[calc[:2], kind][new].append(element)
            for param, value in zip(("cls", "vol", "mat"), kind):
                if value:
                    rows.append((f"r{len(rows):05d}", calc, element, param, value + rng.choice(["", " "])))
    rows += rows[:50]
    got = element_matches(
        spark.createDataFrame(rows, SCHEMAS["param_values"]), spark.createDataFrame(params, SCHEMAS["params"]),
        spark.createDataFrame(compared, "construction_object_id string, stage string, model_id string, model_name string, "
                              "old_version long, new_version long, calc_id string, is_new boolean"),
        takeoff_spec_clean(spark.createDataFrame([("Стены", "Объем", "x"), ("Балки", "Объем", "x")], SCHEMAS["takeoff_spec"])))
    expected = set()
    for (model, kind), sides in content.items():
        old, new = sorted(sides[False]), sorted(sides[True])
        for i in range(max(len(old), len(new))):
            pair = old[i] if i < len(old) else None, new[i] if i < len(new) else None
            expected.add((model, kind[0], *pair, "added" if pair[0] is None else "removed" if pair[1] is None else "kept"))
    found = [(r["model_id"], r["element_class"], r["old_element_id"], r["new_element_id"], r["status"]) for r in got.collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {f[4] for f in found} == {"kept", "added", "removed"}
