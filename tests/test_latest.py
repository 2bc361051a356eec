"""Which versions and calculations count as the latest, worked out by hand."""

from __future__ import annotations

from datetime import datetime

from storeys.operators.catalog import latest_calc, latest_version
from storeys.sources.tables import SCHEMAS

DAY1, DAY2 = datetime(2024, 1, 1), datetime(2024, 1, 2)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_latest_version_of_each_name(spark):
    def model(i, stage, name, kind="volumes", archived=None):
        return (i, stage, "c", name, kind, "sw", "manual", DAY1, archived, None, False)

    models = [model("m1", "ms1", "Walls"), model("m2", "ms1", "Walls"), model("m3", "ms1", "Slabs"),
              model("m4", "ms2", "Walls"), model("m5", "ms1", "Walls", archived=True), model("m6", "ms1", "Walls", "premise")]
    versions = [("a", "m1", 2), ("b", "m1", 7), ("c", "m2", 7), ("d", "m3", 1), ("e", "m4", 3), ("f", "m5", 9), ("g", "m6", 9)]
    got = latest_version(
        table(spark, "models", models), table(spark, "model_stages", [("ms1", "s", "house"), ("ms2", "s", "tower")]),
        table(spark, "stages", [("s", "Stage", "S", 1)]),
        table(spark, "model_versions", [(v, m, i, "p", 1, 1, "", DAY1, None) for v, m, i in versions]))
    # Two models tie at 7; the archived model and the premises model do not count.
    assert sorted((r["construction_object_id"], r["model_name"], r["model_version_id"]) for r in got.collect()) == [
        ("house", "Slabs", "d"), ("house", "Walls", "b"), ("house", "Walls", "c"), ("tower", "Walls", "e")]


def test_latest_calculation_of_each_version(spark):
    calcs = [("c3", "v1", DAY2, None), ("c2", "v1", DAY2, True), ("c1", "v1", DAY1, True), ("c0", "v2", DAY1, False)]
    got = latest_calc(table(spark, "calcs", calcs)).collect()
    assert sorted(map(tuple, got)) == [("v1", "c2", DAY2, 3), ("v2", "c0", DAY1, 1)]
