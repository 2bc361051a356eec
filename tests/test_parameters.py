"""Parameters with alike values, against exact sets."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from storeys.operators.parameters import parameter_twins
from storeys.sources.tables import SCHEMAS


def exact_twins(rows, names, least, fewest=2):
    texts, places = defaultdict(set), defaultdict(set)
    for _, calc, element, param, value in rows:
        if value is not None and value.strip(" ") and param in names:
            texts[names[param]].add(value.strip(" "))
            places[names[param]].add((calc, element, value.strip(" ")))
    out = {}
    for a, b in combinations(sorted(t for t in texts if len(texts[t]) >= fewest), 2):
        alike = len(texts[a] & texts[b]) / len(texts[a] | texts[b])
        if alike >= least:
            out[a, b] = (len(texts[a]), len(texts[b]), len(texts[a] & texts[b]), alike,
                         len(places[a] & places[b]) / len(places[a] | places[b]))
    return out


def found_twins(spark, rows, params, **options):
    got = parameter_twins(spark.createDataFrame(rows, SCHEMAS["param_values"]),
                          spark.createDataFrame(params, SCHEMAS["params"]), **options).collect()
    out = {((r[0], r[1]), (r[2], r[3])): tuple(r[4:]) for r in got}
    assert len(out) == len(got)
    return out


def test_small_sets_are_compared_exactly(spark):
    rng = random.Random(1)
    params = [(f"p{i}", rng.choice(["premise", "standard"]), f"Title {i}") for i in range(30)]
    rows = []
    for i, (param, *_) in enumerate(params):
        for element in range(rng.choice([1, 3, 40])):
            # Flags, numbers of shared and of own ranges, padding, empty and missing texts.
            own = f"{i % 4}-{element}" if i % 2 else str(element % 3)
            value = "1" if i > 24 else rng.choice([str(element % 3), f"{element % 3} ", own, "", " ", None])
            rows += [(f"r{len(rows)}", "c", f"e{element}", param, value)] * rng.choice([1, 2])
    rows.append(("lost", "c", "e1", "unknown", "1"))
    names = {p: (family, title) for p, family, title in params}
    for least in (0.3, 0.8, 1.0):
        expected = exact_twins(rows, names, least)
        assert expected and found_twins(spark, rows, params, least=least) == expected
        with_flags = exact_twins(rows, names, least, fewest=1)
        assert len(with_flags) > len(expected) and found_twins(spark, rows, params, least=least, fewest=1) == with_flags


def test_sketched_sets_find_nearly_all_twins(spark):
    # Sets of 3,000 to 6,000 texts in sketches of 1,024, overlapping by 50 to 100 %.
    params = [(f"p{i:02d}", "premise", f"Title {i:02d}") for i in range(16)]
    rows = [(f"{param}-{v}", "c", f"e{v}", param, str(v))
            for i, (param, *_) in enumerate(params) for v in range(i * 200, i * 200 + 3000 + (i % 4) * 1000)]
    names = {p: (family, title) for p, family, title in params}
    expected = exact_twins(rows, names, 0.7)
    found = found_twins(spark, rows, params, least=0.7, precision=10)
    assert len(expected) > 20 and len(expected.keys() & found.keys()) >= 0.9 * len(expected)
    assert found.keys() <= exact_twins(rows, names, 0.6).keys()
    for pair in expected.keys() & found.keys():
        assert abs(expected[pair][3] - found[pair][3]) < 0.1


def test_no_values_give_no_twins(spark):
    assert found_twins(spark, [], [("p", "premise", "Title")]) == {}
