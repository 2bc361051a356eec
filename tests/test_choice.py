"""Jobs narrowed to chosen buildings, stages and versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeys.plans import bundles, premises, sales, volumes
from storeys.plans.choice import ChosenTables
from storeys.sources import Tables

from building import write_building
from conftest import spark_rows


@pytest.fixture(scope="module")
def scope(spark, sf001):
    return premises.lot_count(spark, sf001).orderBy("construction_object_id", "stage").first()


@pytest.mark.parametrize("job", [premises.lots, premises.section_indicators, sales.crm_reconcile,
                                 volumes.volume_elements])
def test_one_building_equals_its_rows_of_the_full_run(spark, sf001, scope, job):
    building = scope.construction_object_id
    alone = job(spark, ChosenTables(Tables(spark, sf001), buildings=[building]))
    expected = job(spark, sf001).where(F.col("construction_object_id") == building)
    assert spark_rows(alone) == spark_rows(expected)
    assert alone.count() > 0


def test_one_stage(spark, sf001, scope):
    alone = premises.lot_count(spark, ChosenTables(Tables(spark, sf001), stages=[f" {scope.stage} "]))
    assert spark_rows(alone) == spark_rows(premises.lot_count(spark, sf001).where(F.col("stage") == scope.stage))


def test_unknown_building_gives_no_rows(spark, sf001):
    nothing = ChosenTables(Tables(spark, sf001), buildings=["no such building"])
    assert premises.sellable_summary(spark, nothing).count() == 0
    assert volumes.floor_totals(spark, nothing).count() == 0


def test_version(spark):
    source = Tables(spark, write_building(spark))
    assert premises.sellable_summary(spark, ChosenTables(source, version=1)).count() == 4
    assert premises.sellable_summary(spark, ChosenTables(source, version=7)).count() == 0


def test_snapshots_of_different_choices_stay_apart(spark, sf001, scope):
    chosen = ChosenTables(Tables(spark, sf001), buildings=[scope.construction_object_id])
    part, whole = bundles.eav_snapshot(spark, chosen), bundles.eav_snapshot(spark, sf001)
    assert 0 < part.count() < whole.count()
    assert part.select("construction_object_id").distinct().count() == 1
