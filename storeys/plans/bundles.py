"""Jobs that write several reports in one run, and the premises value snapshot.

Bundles compute their shared input once, write it as a table and read it
back: the written table cuts the lineage, so the reports that follow neither
recompute the pivot nor depend on executors that may since have been lost.
Every output goes to a fresh folder; nothing existing is replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeys.operators import crm as CR
from storeys.operators import indicators as I
from storeys.operators import premise_reports as R
from storeys.operators import volumes as VO
from storeys.plans.common import elements, spec, tables
from storeys.plans.premises import SNAPSHOT_SCHEMA, premise_value_rows, write_parts
from storeys.plans.sales import RECONCILE_COLUMNS
from storeys.plans.snapshots import refreshed_rows, snapshot_location
from storeys.sources.sinks import read_written, report_sink, run_folder, write_table
from storeys.sources.snapshot import snapshot

# Reports of a bundle written concurrently (separate Spark jobs).
WRITERS = 4

def eav_snapshot(spark: SparkSession, path: str, location: str | None = None) -> DataFrame:
    """The premises value snapshot, written once and read back.

    Without ``location`` the snapshot lives under the session's shared
    checkpoint folder, keyed by the source path, so later runs over the same
    source reuse it without rereading the source tables.  A snapshot that has
    been refreshed is returned as of its last refresh.
    """
    location = snapshot_location(spark, path, location)
    refreshed = refreshed_rows(spark, location)
    if refreshed is not None:
        return refreshed
    return snapshot(spark, location, lambda: premise_value_rows(spark, path), SNAPSHOT_SCHEMA)


def norms_bundle(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Floor norms, deviations and distributions, written per element class.

    Floor totals are computed once and written; the three reports read them
    back.  Returns the norms.
    """
    folder = run_folder(spark, out, "norms")
    t = tables(spark, path)
    write_table(VO.floor_totals(elements(t), spec(t)), f"{folder}/floor_totals")
    totals = spark.read.parquet(f"{folder}/floor_totals")
    norms = VO.floor_norms(totals)
    report_sink(norms, f"{folder}/norms")
    written = read_written(spark, f"{folder}/norms", norms)
    report_sink(VO.floor_deviations(totals, written), f"{folder}/deviations")
    report_sink(VO.floor_distribution(totals), f"{folder}/distributions")
    return written.select(*VO.GROUP, "norm", "floors")


def premise_reports(parts: DataFrame, per_lot: DataFrame) -> dict[str, DataFrame]:
    """Every premises report over one parts table and its lot figures, by name."""
    return {
        "sellable_parts": R.sellable_parts(parts),
        "lots": R.lots(parts, per_lot),
        "sellable_area": R.sellable_area(parts, per_lot),
        "sellable_summary": R.sellable_summary(parts, per_lot),
        "flat_type_mix": R.flat_type_mix(parts),
        "common_area_register": R.common_area_register(parts),
        "classify_equipment": R.classify_equipment(parts),
        "technical_register": R.technical_register(parts),
        "object_summary": R.object_summary(parts, per_lot),
        "budget_inputs": R.budget_inputs(parts, per_lot),
        "flat_windows": R.flat_windows(parts),
        "window_orientation": R.window_orientation(parts),
        "gross_area_by_floor": R.gross_area_by_floor(parts),
        "flats_with_summer_rooms": R.flats_with_summer_rooms(parts),
        "summer_areas": R.summer_areas(parts),
        "multi_level_flats": R.multi_level_flats(parts),
        "area_totals": R.area_totals(parts, per_lot),
        "area_mismatches": R.area_mismatches(parts, per_lot),
        "sfa_gfa": R.sfa_gfa(parts),
        "section_indicators": I.section_indicators(parts),
        "flats_with_features": R.flats_with_features(parts),
        "find_premises": R.find_premises(parts),
        "section_lots": R.section_lots(parts),
        "crm_lot_view": CR.crm_lot_view(parts),
    }


def premises_report_bundle(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Compute and write every premises report for the whole portfolio.

    The parts table (and the quarantined elements) and the figures of each lot are
    written first and read back, so each report starts from storage and the lot
    reports share one shuffle of the parts.  The sales reconciliation and
    its summary are included.  Returns one row per written report with its row count.
    """
    folder = run_folder(spark, out, "premises")
    t = tables(spark, path)
    parts = write_parts(spark, path, folder)
    figures = R.lot_figures(parts)
    write_table(figures, f"{folder}/_lots")
    reports = premise_reports(parts, read_written(spark, f"{folder}/_lots", figures))
    # The reports are independent jobs over the written parts; submitting a
    # few at once keeps the cluster busy while each one's small final stages run.
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        list(pool.map(lambda item: write_table(item[1], f"{folder}/{item[0]}"), reports.items()))
    names = ["premise_parts", "premise_quarantine", *reports]
    scopes = parts.select(*R.SCOPE).distinct()
    view = spark.read.parquet(f"{folder}/crm_lot_view")
    reconciled = CR.crm_reconcile(CR.crm_clean(t.crm_lots), view, scopes)
    write_table(reconciled, f"{folder}/_reconciled")
    matched = read_written(spark, f"{folder}/_reconciled", reconciled)
    write_table(matched.select(*RECONCILE_COLUMNS), f"{folder}/crm_reconcile")
    write_table(CR.crm_reconcile_summary(matched), f"{folder}/crm_reconcile_summary")
    names += ["crm_reconcile", "crm_reconcile_summary"]
    # One job counts every output (the scans read only Parquet row counts);
    # reports that came out empty keep a row with 0.
    listed = spark.createDataFrame([(n, f"{folder}/{n}") for n in names], "report string, location string")
    scans = [(parts if n == "premise_parts" else spark.read.parquet(f"{folder}/{n}")).select(F.lit(n).alias("report"))
             for n in names]
    stacked = scans[0]
    for scan in scans[1:]:
        stacked = stacked.unionByName(scan)
    counts = stacked.groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counts, "report", "left").select(
        "report", "location", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
