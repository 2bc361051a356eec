"""Premises jobs: the parts table and every report built on it, for all scopes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storeys.operators import indicators as I
from storeys.operators import premise_reports as R
from storeys.operators import premises as P
from storeys.operators.eav import titled_values
from storeys.operators.joins import join_bounded
from storeys.operators.rules import parameter_rules as find_rules
from storeys.plans.common import parts, premise_calcs, tables
from storeys.sources.sinks import read_written, run_folder, write_clustered, write_table

SNAPSHOT_SCHEMA = StructType([
    StructField(n, StringType(), True)
    for n in ("construction_object_id", "stage", "calc_id", "model_version_element_id",
              "param_id", "title", "value")
])


def premise_value_rows(spark: SparkSession, path: str, calcs: DataFrame | None = None) -> DataFrame:
    """Titled value rows of every scope's current premises calculation, or of ``calcs``.

    One row per distinct (calc, element, parameter, value), values as stored;
    the title is null when the dictionary lacks the parameter.
    """
    t = tables(spark, path)
    calcs = (premise_calcs(t) if calcs is None else calcs).select("construction_object_id", "stage", "calc_id")
    stored = t.param_values.select("calc_id", "model_version_element_id", "param_id", "value")
    chosen = join_bounded(stored, calcs, "calc_id", "inner", t.version_count)
    return titled_values(chosen, t.params, how="left").select(*SNAPSHOT_SCHEMA.names).distinct()


PARTS_COLUMNS = ["construction_object_id", "stage", "calc_id", "model_version_element_id",
                 "name", "destination", "kind", "category", "lot_no", "lot_part_no", "premise_no",
                 "section", "section_no", "floor", "lot_index", "position", "flat_type", "sales_type",
                 "rooms", "sales_rooms", "area", "full_area", "indoor_area", "summer_area",
                 "living_area", "weighted_area", "balcony_area", "terrace_area", "warm_loggia_area",
                 "cold_loggia_area", "premise_to", "premise_from", "part_to", "part_from", "side",
                 "flags"]


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return parts(tables(spark, path))


def write_parts(spark: SparkSession, path: str, folder: str, version: int | None = None) -> DataFrame:
    """Pivot the current calculations once and write the parts table and its quarantine.

    The pivoted elements are written first (``_elements``); the typed parts
    (stage folders, range-clustered by building) and the quarantined elements
    with their conflicting titles are both derived from that written table,
    so the pivot runs once and later steps never recompute it.  Returns the
    written parts.
    """
    t = tables(spark, path)
    elems = P.premise_elements(t.param_values, t.params, premise_calcs(t, version), t.version_count)
    write_table(elems, f"{folder}/_elements")
    stored = spark.read.parquet(f"{folder}/_elements")
    typed = P.typed_parts(stored.filter(F.size("conflicts") == 0)).select(*PARTS_COLUMNS)
    write_clustered(typed, f"{folder}/premise_parts", [*P.SCOPE, *P.PART_KEY], partition_by="stage")
    write_table(stored.filter(F.size("conflicts") > 0).select(*P.SCOPE, *P.PART_KEY, "conflicts"),
                f"{folder}/premise_quarantine")
    return read_written(spark, f"{folder}/premise_parts", typed)


def premise_parts(spark: SparkSession, path: str, version: int | None = None, out: str | None = None) -> DataFrame:
    """Typed wide table of room parts of every building and stage at its current version.

    The table is written by scope (with the quarantined elements beside it)
    to ``out``, or to a fresh folder under the session's checkpoint folder,
    and returned as written.
    """
    return write_parts(spark, path, run_folder(spark, out, "premise-parts"), version)


def premise_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Elements left out of the parts table because a title holds two values."""
    t = tables(spark, path)
    return P.premise_quarantine(t.param_values, t.params, premise_calcs(t), t.version_count)


def sellable_parts(spark: SparkSession, path: str) -> DataFrame:
    """Sellable parts of every scope in four sets: flats, retail, pantries, stalls."""
    return R.sellable_parts(_parts(spark, path))


def lots(spark: SparkSession, path: str) -> DataFrame:
    """One row per sellable lot with its lot-level figures."""
    return R.lots(_parts(spark, path))


def sellable_area(spark: SparkSession, path: str) -> DataFrame:
    """Sellable area per scope and set, by part and by lot."""
    return R.sellable_area(_parts(spark, path))


def sellable_summary(spark: SparkSession, path: str) -> DataFrame:
    """Sellable area and lot count of each building and stage by set."""
    return R.sellable_summary(_parts(spark, path))


def lot_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of distinct lots per scope and sellable set."""
    return R.sellable_summary(_parts(spark, path)).select(*R.SCOPE, "set", "lots")


def premise_values(spark: SparkSession, path: str) -> DataFrame:
    """Titled value rows of every scope's current premises calculation."""
    return premise_value_rows(spark, path)


def _rules(spark: SparkSession, path: str, least: float) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, path)
    return find_rules(P.premise_elements(t.param_values, t.params, premise_calcs(t), t.version_count), least)


def parameter_rules(spark: SparkSession, path: str, least: float = 0.9) -> DataFrame:
    """Premises parameters that determine another, found in the current values."""
    return _rules(spark, path, least)[0]


def parameter_rule_exceptions(spark: SparkSession, path: str, least: float = 0.9) -> DataFrame:
    """Elements that break such a rule, with the value that the rule would give."""
    return _rules(spark, path, least)[1]


def flat_type_mix(spark: SparkSession, path: str) -> DataFrame:
    """Flats per flat type, by design typology and by sales type."""
    return R.flat_type_mix(_parts(spark, path))


def common_area_register(spark: SparkSession, path: str) -> DataFrame:
    """Common-use rooms for the housing registry form."""
    return R.common_area_register(_parts(spark, path))


def classify_equipment(spark: SparkSession, path: str) -> DataFrame:
    """Building system of each technical room."""
    return R.classify_equipment(_parts(spark, path))


def technical_register(spark: SparkSession, path: str) -> DataFrame:
    """Technical rooms and lifts with location and equipment."""
    return R.technical_register(_parts(spark, path))


def object_summary(spark: SparkSession, path: str) -> DataFrame:
    """Six passport lines of area, below-ground area and count per scope."""
    return R.object_summary(_parts(spark, path))


def budget_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Sixteen cost-calculator inputs per scope."""
    return R.budget_inputs(_parts(spark, path))


def flat_windows(spark: SparkSession, path: str) -> DataFrame:
    """Windows opening from or into flats, curtain walls excluded."""
    return R.flat_windows(_parts(spark, path))


def window_orientation(spark: SparkSession, path: str, fallback: bool = False) -> DataFrame:
    """Compass sides of each flat's windows."""
    return R.window_orientation(_parts(spark, path), fallback)


def gross_area_by_floor(spark: SparkSession, path: str) -> DataFrame:
    """Gross outline area per section and floor."""
    return R.gross_area_by_floor(_parts(spark, path))


def flats_with_summer_rooms(spark: SparkSession, path: str) -> DataFrame:
    """Flat parts with summer area and their outdoor flags."""
    return R.flats_with_summer_rooms(_parts(spark, path))


def summer_areas(spark: SparkSession, path: str) -> DataFrame:
    """Area per kind of summer room inside flats."""
    return R.summer_areas(_parts(spark, path))


def multi_level_flats(spark: SparkSession, path: str) -> DataFrame:
    """Flats spread over more than one floor."""
    return R.multi_level_flats(_parts(spark, path))


def find_premises(spark: SparkSession, path: str, pattern: str = "Ж3.3.2",
                  columns: Sequence[str] = ("name", "floor", "lot_part_no", "lot_index")) -> DataFrame:
    """Parts whose premise number matches a pattern, with chosen columns."""
    return R.find_premises(_parts(spark, path), pattern, columns)


def area_totals(spark: SparkSession, path: str) -> DataFrame:
    """Part area and lot totals of the lot-level areas per scope and set."""
    return R.area_totals(_parts(spark, path))


def area_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Lots whose full area is missing or disagrees with their parts."""
    return R.area_mismatches(_parts(spark, path))


def sfa_gfa(spark: SparkSession, path: str) -> DataFrame:
    """Sellable and gross floor area of house and parking."""
    return R.sfa_gfa(_parts(spark, path))


def section_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Forty-eight indicators per section plus an object total."""
    return I.section_indicators(_parts(spark, path))


def flats_with_features(spark: SparkSession, path: str, sales_rooms: int = 1,
                        min_features: int = 1) -> DataFrame:
    """Flat lots with the given rooms for sale that carry special features."""
    return R.flats_with_features(_parts(spark, path), sales_rooms, min_features)


def section_lots(spark: SparkSession, path: str, set_name: str = "pantry",
                 section_no: int = 4) -> DataFrame:
    """Sellable parts of one set in one section number."""
    return R.section_lots(_parts(spark, path), set_name, section_no)


def object_passport(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """One long table per scope: object summary, cost inputs, SFA/GFA and section indicators.

    Every figure becomes a row (report, ordinal, section, item, value), numbered
    within its report, so the four reports stack into one table keyed by scope.
    The parts table is written once (to ``out`` or a fresh folder under the
    checkpoint folder) and the four reports read it, so the pivot runs once
    instead of once per report.
    """
    folder = run_folder(spark, out, "passport")
    typed = _parts(spark, path)
    write_table(typed, f"{folder}/premise_parts")
    p = read_written(spark, f"{folder}/premise_parts", typed)
    summary = R.object_summary(p)
    measures = ("area", "below_ground_area", "count")
    figures = F.array(*[
        F.struct((F.col("ordinal") * len(measures) - len(measures) + i).alias("ordinal"),
                 F.concat(F.col("item"), F.lit(f".{c}")).alias("item"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(measures, 1)
    ])
    lines = F.array(*map(F.lit, ("house_sfa", "parking_sfa", "house_gfa", "parking_gfa")))
    rows = [
        summary.select(*R.SCOPE, F.lit("object_summary").alias("report"),
                       F.lit(None).cast("string").alias("section"), F.inline(figures)),
        R.budget_inputs(p).select(*R.SCOPE, F.lit("budget_inputs").alias("report"), "ordinal",
                                  F.get(F.lit(R.BUDGET_ITEMS), F.col("ordinal") - 1).alias("item"),
                                  F.lit(None).cast("string").alias("section"), "value"),
        R.sfa_gfa(p).select(*R.SCOPE, F.lit("sfa_gfa").alias("report"),
                            F.array_position(lines, F.col("item")).cast("int").alias("ordinal"), "item",
                            F.lit(None).cast("string").alias("section"), F.col("area").alias("value")),
        I.section_indicators(p).select(*R.SCOPE, F.lit("section_indicators").alias("report"), "ordinal",
                                       F.col("indicator").alias("item"), "section", "value"),
    ]
    return reduce(DataFrame.unionByName, rows).select(*R.SCOPE, "report", "ordinal", "section", "item", "value")
