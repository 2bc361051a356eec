"""Bundles and composite reports agree with the individual jobs they combine."""

from __future__ import annotations

import pytest

from storeys.operators import indicators as I
from storeys.operators import premise_reports as R
from storeys.plans import bundles, premises
from storeys.plans.common import parts, tables

from conftest import spark_rows


@pytest.fixture(scope="module")
def bundle(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("bundle") / "run")
    manifest = {r.report: (r.location, r.rows) for r in bundles.premises_report_bundle(spark, sf001, out).collect()}
    return out, manifest


@pytest.mark.parametrize("name", ["premise_parts", "sellable_summary", "section_indicators", "lots",
                                  "sellable_area", "area_totals", "area_mismatches", "object_summary", "budget_inputs",
                                  "technical_register", "crm_lot_view", "find_premises",
                                  "section_lots", "crm_reconcile", "crm_reconcile_summary"])
def test_bundle_outputs_equal_jobs(spark, sf001, bundle, name):
    out, manifest = bundle
    written = spark.read.parquet(f"{out}/{name}")
    direct = getattr(premises, name, None)
    if direct is None:
        from storeys.plans import sales
        direct = getattr(sales, name)
    expected = direct(spark, sf001)
    assert manifest[name][1] == expected.count()
    assert spark_rows(written.select(*expected.columns)) == spark_rows(expected)


def test_lot_reports_read_the_lot_table_alone(spark, bundle):
    out, _ = bundle
    reports = bundles.premise_reports(spark.read.parquet(f"{out}/premise_parts"), spark.read.parquet(f"{out}/_lots"))
    for name in ("lots", "sellable_area", "sellable_summary", "area_totals", "area_mismatches", "object_summary",
                 "budget_inputs"):
        assert {f.rsplit("/", 2)[1] for f in reports[name].inputFiles()} == {"_lots"}


def test_bundle_reconciles_sales(spark, bundle):
    out, manifest = bundle
    assert manifest["crm_reconcile"][1] > 0
    assert manifest["premise_quarantine"][1] >= 0


def test_passport_is_the_union_of_its_reports(spark, sf001):
    passport = premises.object_passport(spark, sf001)
    p = parts(tables(spark, sf001))
    counts = {r.report: r["count"] for r in passport.groupBy("report").count().collect()}
    assert counts["object_summary"] == 3 * R.object_summary(p).count()
    assert counts["budget_inputs"] == R.budget_inputs(p).count()
    assert counts["sfa_gfa"] == R.sfa_gfa(p).count()
    assert counts["section_indicators"] == I.section_indicators(p).count()


def test_eav_snapshot_reused(spark, sf001, tmp_path):
    location = str(tmp_path / "snap")
    first = bundles.eav_snapshot(spark, sf001, location)
    n = first.count()
    # A second run over a path with no tables still returns the snapshot: the
    # sources are not read again.
    again = bundles.eav_snapshot(spark, str(tmp_path / "no-tables-here"), location)
    assert again.count() == n
