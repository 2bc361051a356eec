"""Floor-total spreads: exact quartiles against a brute-force computation, and
approximate quartiles within their rank bound."""

from __future__ import annotations

import random

import numpy as np

from storeys.operators.volumes import floor_distribution, floor_distribution_approx

GROUP = ("element_class", "measure", "morphotype", "floor_type")


def _totals(spark):
    rng = random.Random(7)
    rows = []
    # Groups of very different sizes, with ties, one single-total group and a hot group.
    sizes = {"a": 1, "b": 2, "c": 5, "d": 57, "e": 4000}
    for g, n in sizes.items():
        for i in range(n):
            rows.append((g, "Объем", "М", "Типовой", float(rng.choice([rng.randint(0, 50), 7]))))
    return spark.createDataFrame(rows, "element_class string, measure string, morphotype string, "
                                       "floor_type string, total double"), rows


def test_exact_quartiles_match_linear_interpolation(spark):
    df, rows = _totals(spark)
    got = {r.element_class: r for r in floor_distribution(df).collect()}
    for g in {r[0] for r in rows}:
        xs = np.array(sorted(r[4] for r in rows if r[0] == g))
        r = got[g]
        assert r.floors == len(xs)
        assert (r.min, r.max) == (xs.min(), xs.max())
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert abs(getattr(r, name) - np.percentile(xs, p * 100, method="linear")) < 1e-9


def test_approximate_quartiles_within_rank_bound(spark):
    df, rows = _totals(spark)
    exact = {r.element_class: r for r in floor_distribution(df).collect()}
    for r in floor_distribution_approx(df).collect():
        xs = sorted(x[4] for x in rows if x[0] == r.element_class)
        n = len(xs)
        e = exact[r.element_class]
        assert (r.floors, r.min, r.max) == (e.floors, e.min, e.max)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = getattr(r, name)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, f"{name} is not one of the totals"
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_exact_quartiles_when_a_group_spans_many_partitions(spark):
    df, rows = _totals(spark)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.element_class: r for r in floor_distribution(df).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    xs = np.array(sorted(r[4] for r in rows if r[0] == "e"))
    r = got["e"]
    assert r.floors == len(xs)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert abs(getattr(r, name) - np.percentile(xs, p * 100, method="linear")) < 1e-9
