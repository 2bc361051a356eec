"""Running figures against plain Python, with one group that holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from storeys.operators.ordered import running


def test_running_sums_and_maxima(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["cold", None]), i, rng.choice([None, 1, 2, 30])) for i in range(900)]
    df = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "g string, at int, v int").repartition(7)
    got = running(df, ["g"], ["at"], sums={"n": F.lit(1), "total": F.col("v")}, maxima={"top": F.col("v")})
    assert got.columns == ["g", "at", "v", "n", "total", "top"]
    expected, seen = set(), {}
    for g, at, v in rows:
        seen.setdefault(g, []).append(v)
        held = [x for x in seen[g] if x is not None]
        expected.add((g, at, v, len(seen[g]), sum(held) if held else None, max(held, default=None)))
    assert {tuple(r) for r in got.collect()} == expected
