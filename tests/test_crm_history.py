"""Sales lots against earlier model versions, and suggestions for mistyped lots."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from storeys.operators.crm_history import versions_in_force
from storeys.operators.crm_suggestions import accepted_pairs, candidate_pairs
from storeys.plans.sales import crm_as_of
from storeys.sources.tables import SCHEMAS, Tables

from building import T0, T1, write_building

DAY = datetime(2023, 1, 1)


def test_versions_in_force_equal_brute_force(spark):
    rng = random.Random(6)
    day = lambda: DAY + timedelta(days=rng.randint(0, 12))
    models = [(f"m{i}", f"ms{i % 3}", "c", "n", "premise", "", "", DAY, True if i == 5 else None, None, False) for i in range(7)]
    versions = [(f"v{i:02d}", f"m{rng.randint(0, 6)}", rng.randint(1, 5), "", 0, 0, "", day(), None) for i in range(60)]
    instants = [(f"b{rng.randint(0, 3) % 3}", "S", DAY + timedelta(days=rng.randint(-2, 14))) for _ in range(80)]
    got = versions_in_force(
        spark.createDataFrame(instants, "construction_object_id string, stage string, at timestamp"),
        spark.createDataFrame(models, SCHEMAS["models"]),
        spark.createDataFrame([(f"ms{i}", "st", f"b{i}") for i in range(3)], SCHEMAS["model_stages"]),
        spark.createDataFrame([("st", "S", "", 1)], SCHEMAS["stages"]),
        spark.createDataFrame(versions, SCHEMAS["model_versions"]))

    def expected(building, stage, at):
        of = [v for v in versions if f"b{int(v[1][1:]) % 3}" == building and v[1] != "m5"]
        known = [v for v in of if v[7] <= at]
        best = min(known, key=lambda v: (-v[2], -v[7].timestamp(), v[0]), default=(None,) * 3)
        return building, stage, at, best[0], best[2], len(of) - len(known)

    assert {tuple(r) for r in got.collect()} == {expected(*i) for i in instants}


class Dated(Tables):
    """The building's tables with sales rows exported at several times, and with
    another time for the only premises version."""

    def _read(self, name):
        table = super()._read(name)
        if name == "crm_lots":
            late = table.withColumn("exported_at", F.lit(T1)).withColumn("crm_id", F.col("crm_id") + 10)
            return table.withColumn("exported_at", F.lit(T0)).unionByName(late).unionByName(late)
        if name == "model_versions":
            return table.withColumn("created_at", F.lit(T0 + timedelta(days=1)))
        return table


def test_lots_meet_the_version_of_their_time(spark):
    got = {r["crm_id"]: r for r in crm_as_of(spark, Dated(spark, write_building(spark))).collect()}
    assert {i: (r["status"], r["newer_versions"], r["version_index"]) for i, r in got.items()} == {
        2: ("no version", 1, None), 3: ("no version", 1, None), 12: ("matched", 0, 1), 13: ("no lot", 0, 1)}
    assert (got[12]["premise_no_bim"], got[12]["total_crm"], got[12]["total_bim"], got[12]["total_delta"]) == ("Ж1.2.1", 35, 34, 1)
    assert (got[2]["total_crm"], got[2]["total_bim"], got[2]["total_delta"]) == (35, 0, 35)


def test_suggestions_equal_one_by_one_choice(spark):
    rng = random.Random(8)
    key = lambda: rng.choice([None, 1, 2, 3])
    lots = [(rng.choice("AB"), "S", rng.choice(["flat", "stall"]), key(), key(), key(), i, None if i < 150 else f"p{i:03d}",
             round(rng.choice([10.0, 10.4, 11.0, 12.004, 30.0]), 3)) for i in range(300)]
    rows = [(b, s, k, x, y, z, i if p is None else None, "c" if p is None else None, p, a if p is None else 0.0,
             a if p else 0.0, p is None, p is not None) for b, s, k, x, y, z, i, p, a in lots]
    reconciled = spark.createDataFrame(rows, "construction_object_id string, stage string, kind string, section_no int, floor int, "
                                       "lot_index int, crm_id long, premise_no_crm string, premise_no_bim string, total_crm double, "
                                       "total_bim double, _crm boolean, _bim boolean").repartition(4)
    pairs = []
    for c in lots[:150]:
        for b in lots[150:]:
            apart, gap = [i for i in (3, 4, 5) if c[i] != b[i]], round(abs(c[8] - b[8]), 2)
            if c[:3] == b[:3] and len(apart) == 1 and gap <= 1:
                pairs.append((gap, c[6], b[7], c[0], apart[0], c[apart[0]], b[apart[0]]))
    used, expected = set(), set()
    for gap, crm_id, premise, building, at, crm_value, bim_value in sorted(pairs):
        if crm_id not in used and premise not in used:
            used |= {crm_id, premise}
            expected.add((building, crm_id, premise, ["section_no", "floor", "lot_index"][at - 3], crm_value, bim_value, gap))
    got = accepted_pairs(candidate_pairs(reconciled)).collect()
    assert {(r["construction_object_id"], r["crm_id"], r["premise_no_bim"], r["differs"], r["crm_value"], r["bim_value"],
             r["area_gap"]) for r in got} == expected
    assert len(got) == len(expected) > 50
