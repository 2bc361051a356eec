"""Sources and sinks: CSV stacking by header, write-once snapshots, per-class outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from storeys.sources.csv_union import csv_union
from storeys.sources.sinks import report_sink
from storeys.sources.snapshot import committed_attempt, snapshot

SCHEMA = StructType([
    StructField("lot_id", IntegerType()),
    StructField("code", StringType()),
    StructField("area", DoubleType()),
    StructField("kind", StringType()),
])


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_union_binds_by_header(spark, tmp_path):
    # Made-up extract rows: three files with the same columns in other orders,
    # one lacking a column, one with an extra column and one with a byte-order mark.
    d = str(tmp_path)
    _write(d, "a.csv", "lot_id;code;area;kind\n1;A-1;10.5;Квартира\n2;;;Кладовая\n")
    _write(d, "b.csv", "kind;area;code;lot_id\nОфис;30.25;B-1;3\n")
    _write(d, "c.csv", "code;lot_id;note\nC-1;4;ignored\n")
    _write(d, "d.csv", "\ufefflot_id;code;area;kind\n5;D-1;1.0;Паркинг\n")
    df = csv_union(spark, d, SCHEMA)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        (1, "A-1", 10.5, "Квартира"),
        (2, None, None, "Кладовая"),
        (3, "B-1", 30.25, "Офис"),
        (4, "C-1", None, None),
        (5, "D-1", 1.0, "Паркинг"),
    ]
    assert df.schema == SCHEMA


def test_csv_union_keeps_texts_as_they_are(spark, tmp_path):
    # Made-up values with outer spaces, a line break, a separator and a quote.
    _write(str(tmp_path), "a.csv", 'lot_id;code;kind\n1;"  A-1 ";"two\nlines; ""quoted"""\n2;\\;\n')
    df = csv_union(spark, str(tmp_path), SCHEMA, line_breaks=True)
    assert sorted(tuple(r) for r in df.collect()) == [
        (1, "  A-1 ", None, 'two\nlines; "quoted"'), (2, "\\", None, None)]


def test_csv_union_of_nothing_is_empty(spark, tmp_path):
    assert csv_union(spark, str(tmp_path), SCHEMA).count() == 0


def test_snapshot_written_once_and_reused(spark, tmp_path):
    location = str(tmp_path / "snap")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).select(F.col("id").cast("string").alias("x"))

    schema = StructType([StructField("x", StringType())])
    first = snapshot(spark, location, build, schema)
    assert sorted(r.x for r in first.collect()) == ["0", "1", "2", "3", "4"]
    second = snapshot(spark, location, build, schema)
    assert second.count() == 5
    assert len(calls) == 1


def test_snapshot_ignores_uncommitted_attempt(spark, tmp_path):
    location = tmp_path / "snap"
    # An attempt stopped mid-write: data files but no commit marker.
    partial = location / "v-99991231T000000-deadbeef"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"not parquet")
    assert committed_attempt(spark, str(location)) is None
    schema = StructType([StructField("x", StringType())])
    df = snapshot(spark, str(location), lambda: spark.createDataFrame([("a",)], schema), schema)
    assert [r.x for r in df.collect()] == ["a"]
    assert committed_attempt(spark, str(location)) != str(partial)
    assert partial.exists()


def test_report_sink_one_folder_per_class(spark, tmp_path):
    df = spark.createDataFrame([("Стены", 1.0), ("Плиты", 2.0), ("Стены", 3.0)], "element_class string, v double")
    out = str(tmp_path / "out")
    report_sink(df, out)
    classes = sorted(p for p in os.listdir(out) if p.startswith("element_class="))
    assert classes == ["element_class=Плиты", "element_class=Стены"]
    back = spark.read.parquet(out)
    assert sorted((r.element_class, r.v) for r in back.collect()) == [("Плиты", 2.0), ("Стены", 1.0), ("Стены", 3.0)]
    with pytest.raises(Exception):
        report_sink(df, out)
