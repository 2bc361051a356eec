"""The refresh stream rebuilds exactly the parts of the scopes new calculations touch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeys.plans import premises
from storeys.sources.tables import TABLE_NAMES, read_table
from storeys.streaming import refresh_parts

from conftest import spark_rows


def _copy_tables(spark, src, dst):
    # calcs becomes a folder of files, the layout a file stream watches.
    for name in TABLE_NAMES:
        read_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_refresh_stream(spark, sf001, tmp_path):
    path = str(tmp_path / "tables")
    _copy_tables(spark, sf001, path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    refresh_parts(spark, path, out, ckpt).awaitTermination()
    first = spark.read.parquet(f"{out}/batch=0000000000/v-*")
    expected = premises.premise_parts(spark, path)
    assert spark_rows(first.select(*expected.columns)) == spark_rows(expected)

    # A recalculation of one version arrives: only its scope is rebuilt.
    calc = read_table(spark, path, "calcs").orderBy("calc_id").limit(1)
    calc.write.mode("append").parquet(os.path.join(path, "calcs.parquet"))
    refresh_parts(spark, path, out, ckpt).awaitTermination()
    second = spark.read.parquet(f"{out}/batch=0000000001/v-*")
    scopes = second.select("construction_object_id", "stage").distinct().collect()
    assert 0 < len(scopes) <= 1
    s = scopes[0]
    again = premises.premise_parts(spark, path).filter(
        (F.col("construction_object_id") == s.construction_object_id) & (F.col("stage") == s.stage)
    )
    assert spark_rows(second.select(*again.columns)) == spark_rows(again)
