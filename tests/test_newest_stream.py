"""The stream of newest calculations equals the batch job whatever arrives first."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from storeys.operators.catalog import latest_calc
from storeys.sources.tables import SCHEMAS
from storeys.streaming import follow_newest_calcs, newest_calcs

from conftest import spark_rows


def test_any_order_of_arrival_gives_the_batch_result(spark, tmp_path):
    rng = random.Random(7)
    # Equal times within a version, missing times, and a version that holds most calculations.
    calcs = [(f"c{i:03d}", rng.choice(["v1", "v1", "v2", "v3", f"w{i}"]),
              rng.choice([None, *[datetime(2024, 1, d) + timedelta(microseconds=d) for d in range(1, 5)]]), None)
             for i in range(60)]
    for turn in ("mixed", "newest first"):
        if turn == "mixed":
            rng.shuffle(calcs)
        else:
            calcs.sort(key=lambda c: c[2] or datetime(2000, 1, 1), reverse=True)
        arrivals, out, progress = (str(tmp_path / turn / name) for name in ("arrivals", "out", "progress"))
        for start in range(0, len(calcs), 20):
            spark.createDataFrame(calcs[start:start + 20], SCHEMAS["calcs"]).coalesce(1).write.mode("append").parquet(arrivals)
            follow_newest_calcs(spark, arrivals, out, progress).awaitTermination()
            # Each stop picks up where the last one ended.
            so_far = latest_calc(spark.createDataFrame(calcs[:start + 20], SCHEMAS["calcs"]))
            assert spark_rows(newest_calcs(spark, out)) == spark_rows(so_far)


def test_a_stopped_write_is_not_read(spark, tmp_path):
    arrivals, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    spark.createDataFrame([("c1", "v1", datetime(2024, 1, 1), None)], SCHEMAS["calcs"]).write.parquet(arrivals)
    assert newest_calcs(spark, out).collect() == []
    follow_newest_calcs(spark, arrivals, out, str(tmp_path / "progress")).awaitTermination()
    before = spark_rows(newest_calcs(spark, out))
    # What a writer leaves behind when it is stopped before it commits.
    left = tmp_path / "out" / "batch=0000000009" / "v-unfinished"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_bytes(b"half a file")
    assert len(before) == 1 and spark_rows(newest_calcs(spark, out)) == before
