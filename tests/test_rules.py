"""Parameters that determine others, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from storeys.operators import rules as operator
from storeys.operators.rules import parameter_rules

SCHEMA = "calc_id string, model_version_element_id string, attrs map<string,string>, conflicts array<string>, note string"


def brute_force(elements, least):
    """{(title, dependent): (within_calc, elements, exceptions, strength)} and the exceptions."""
    uses = defaultdict(lambda: defaultdict(list))
    for calc, element, attrs, conflicts, _ in elements:
        for (a, x), (b, y) in permutations([kv for kv in attrs.items() if kv[0] not in conflicts], 2):
            for scope in ("", calc):
                uses[a, b, scope != ""][scope, x].append((y, calc, element))
    strong = defaultdict(dict)
    for (a, b, within), groups in uses.items():
        n, guesses, broken = 0, defaultdict(Counter), []
        for (scope, x), found in groups.items():
            if len(found) > 1:
                counts = Counter(y for y, *_ in found)
                expected = max(counts, key=lambda y: (counts[y], y))
                guesses[scope].update(counts)
                n += len(found)
                broken += [(calc, element, a, x, b, y, expected) for y, calc, element in found if y != expected]
        wrong = n - sum(max(g.values()) for g in guesses.values())
        if wrong and 1 - len(broken) / wrong >= least:
            strong[a, b][within] = (n, 1 - len(broken) / wrong, broken)
    rules, exceptions = {}, []
    for pair, levels in strong.items():
        within = min(levels) if len(levels) == 1 else 2 * len(levels[True][2]) < len(levels[False][2])
        n, strength, broken = levels[within]
        rules[pair] = (within, n, len(broken), pytest.approx(strength))
        exceptions += broken
    return rules, exceptions


def invented_elements():
    """Rooms made up for this test: the kind gives the category, the flat gives the
    area in each model, and a few rooms deviate."""
    draw = random.Random(4)
    for i in range(600):
        calc, flat, kind = f"c{i % 3}", draw.randrange(40), draw.choice("abcdef")
        attrs = {"kind": kind, "category": "AB"[kind in "abc"], "flat": str(flat), "area": str(flat * 7 % 31 + 100 * (i % 3)),
                 "colour": draw.choice("rgb"), "flag": "1", "own": str(i)}
        if i % 97 == 0:
            attrs["category"], attrs["area"] = "C", "0"
        yield (calc, f"e{i}", {k: v for k, v in attrs.items() if draw.random() < 0.9}, ["kind"] if i % 50 == 1 else [], "x")


@pytest.mark.parametrize("least", [0.5, 0.9])
def test_rules_and_exceptions_equal_brute_force(spark, least):
    elements = [*invented_elements(), ("c0", "bare", {}, [], None), ("c0", "torn", {"kind": "a"}, ["kind"], None)]
    rules, exceptions = parameter_rules(spark.createDataFrame(elements, SCHEMA).repartition(3), least)
    expected, broken = brute_force(elements, least)
    assert {(r.title, r.dependent): (r.within_calc, r.elements, r.exceptions, r.strength) for r in rules.collect()} == expected
    assert sorted(map(tuple, exceptions.collect())) == sorted(broken)
    # The planted rules are found, each at its level; what never varies or repeats takes no part.
    assert not expected["kind", "category"][0] and expected["flat", "area"][0] and len(broken) > 5
    assert not {"flag", "own"} & {title for pair in expected for title in pair}


def test_no_elements_have_no_rules(spark):
    rules, exceptions = parameter_rules(spark.createDataFrame([], SCHEMA))
    assert rules.count() == exceptions.count() == 0


def test_only_pairs_that_may_be_rules_are_counted(spark):
    elements = operator._numbered(spark.createDataFrame(list(invented_elements()), SCHEMA))
    titles = operator._titles(elements)
    pairs = operator._pairs(elements, titles)
    assert not pairs.where("title = 'own' OR dependent = 'flag'").count()
    candidates = {(r.title, r.dependent, r.within_calc) for r in operator._candidates(pairs, titles, 0.9).collect()}
    assert {("kind", "category", False), ("flat", "area", True)} <= candidates
    # Colours are drawn at random, so they go with every flat in turn.
    assert not {("flat", "colour", False), ("flat", "colour", True)} & candidates


def test_a_calculation_lies_together(spark):
    rows = [(f"c{i % 40}", f"e{i}", {"a": "1"}, [], "x") for i in range(4000)]
    placed = operator._numbered(spark.createDataFrame(rows, SCHEMA).repartition(5)).selectExpr("calc_id", "spark_partition_id() AS part")
    parts = placed.distinct().groupBy("calc_id").count().collect()
    # Most are in one of the eight partitions, and at the ends of these in two.
    assert len(parts) == 40 and sum(r["count"] for r in parts) <= 47
