"""The command-line runner, and tables read through JDBC with name mapping and splits."""

from __future__ import annotations

from storeys.__main__ import jobs, main
from storeys.plans import premises
from storeys.sources.jdbc import JdbcTables
from storeys.sources.tables import read_table

from conftest import spark_rows


def test_runner_lists_and_writes(spark, sf001, tmp_path, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "sellable_summary" in listed and "write_parts" not in listed
    assert set(listed) == set(jobs())
    out = str(tmp_path / "summary")
    main(["lot_count", sf001, "--out", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(premises.lot_count(spark, sf001))


class _Reader:
    """Stands in for a database: serves the Parquet tables and records calls."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.calls = spark, folder, []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append((url, table, predicates, properties))
        name = table.removeprefix("bim.")
        return read_table(self.spark, self.folder, name)


class _Session:
    def __init__(self, spark, reader):
        self.read = reader
        self._spark = spark

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_jdbc_tables_map_names_and_split_reads(spark, sf001):
    reader = _Reader(spark, sf001)
    names = {n: f"bim.{n}" for n in ("param_values", "calcs")}
    splits = {"param_values": ["h = 0", "h = 1"]}
    t = JdbcTables(_Session(spark, reader), "jdbc:postgresql://db/bim", {"user": "reports"}, names, splits)
    pv = t.param_values
    assert reader.calls[-1] == ("jdbc:postgresql://db/bim", "bim.param_values", ["h = 0", "h = 1"],
                                {"user": "reports"})
    assert [f.name for f in pv.schema.fields] == ["value_id", "calc_id", "model_version_element_id",
                                                  "param_id", "value"]
    assert t.stages.count() == 3
    assert reader.calls[-1][1] == "stages" and reader.calls[-1][2] is None
    assert premises.lot_count(spark, t).count() == premises.lot_count(spark, sf001).count()
