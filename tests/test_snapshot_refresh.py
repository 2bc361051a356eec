"""Refreshing a premises value snapshot over a hand-made building whose model moves on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeys.plans.bundles import eav_snapshot
from storeys.plans.premises import premise_value_rows
from storeys.plans.snapshots import snapshot_refresh
from storeys.sources.tables import Tables

from building import write_building


class Without(Tables):
    """The tables without the given calculations."""

    def __init__(self, spark, path, *calcs):
        super().__init__(spark, path)
        self.gone = calcs

    def _read(self, name):
        table = super()._read(name)
        return table.where(~F.col("calc_id").isin(*self.gone)) if name == "calcs" else table


@pytest.fixture(scope="module")
def path(spark):
    return write_building(spark)


def contents(df):
    return sorted(map(tuple, df.collect()), key=str)


def actions(df):
    return [(r["construction_object_id"], r["action"], r["rows"]) for r in df.collect()]


def test_refresh_follows_the_tables(spark, path, tmp_path):
    location = str(tmp_path / "snapshot")
    fresh = contents(premise_value_rows(spark, path))
    before = Without(spark, path, "calc-new")
    old = contents(eav_snapshot(spark, before, location))
    assert old and old != fresh

    assert actions(snapshot_refresh(spark, path, location)) == [("obj-A", "replaced", len(fresh))]
    assert contents(eav_snapshot(spark, path, location)) == fresh
    assert actions(snapshot_refresh(spark, path, location)) == [("obj-A", "kept", len(fresh))]
    assert contents(eav_snapshot(spark, path, location)) == fresh

    nothing = Without(spark, path, "calc-new", "calc-old")
    assert actions(snapshot_refresh(spark, nothing, location)) == [("obj-A", "removed", 0)]
    assert contents(eav_snapshot(spark, path, location)) == []
    assert actions(snapshot_refresh(spark, path, location)) == [("obj-A", "added", len(fresh))]
    assert contents(eav_snapshot(spark, path, location)) == fresh


def test_a_stopped_refresh_changes_nothing(spark, path, tmp_path):
    location = tmp_path / "snapshot"
    old = contents(eav_snapshot(spark, Without(spark, path, "calc-new"), str(location)))
    snapshot_refresh(spark, Without(spark, path, "calc-new"), str(location))
    # What a run leaves that stopped while it noted the scopes.
    (location / "rows-99999999999999999999-x").mkdir()
    (location / "scopes-99999999999999999999-x").mkdir()
    assert contents(eav_snapshot(spark, path, str(location))) == old
