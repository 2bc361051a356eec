"""Premises reports over the parts table, for every scope at once.

A scope is (construction_object_id, stage).  The sellable sets are flats,
retail, pantries and parking stalls; a part may belong to two sets (a stall
with a flat destination), so sets are attached by exploding an array of the
set names a part qualifies for.  Reports that need several figures per scope
compute them as conditional aggregates of one ``groupBy`` and then turn the
figures into rows with ``inline``; scope-level aggregates rely on partial
(map-side) aggregation, so a scope holding a large share of the rows does not
overload one task.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import contains_ci, first_rule, round2, sum_values

SCOPE = ["construction_object_id", "stage"]

SELLABLE_COLUMNS = ["model_version_element_id", "lot_no", "premise_no", "name", "kind", "section",
                    "section_no", "floor", "lot_index", "position", "area", "full_area"]
LOT_FIGURES = ["area", "full_area", "indoor_area", "summer_area", "living_area", "weighted_area",
               "floor", "section_no", "lot_index", "rooms", "sales_rooms"]


# ---------------------------------------------------------------------------
# Sets
# ---------------------------------------------------------------------------
def not_common_sale(c: str = "sales_type") -> Column:
    """sales_type is not the common-use marker; a null sales_type passes."""
    return ~F.col(c).eqNullSafe(V.SALES_TYPE_COMMON)


def set_condition(set_name: str) -> Column:
    """Whether a part belongs to a sellable set: flats, retail and pantries by
    destination unless sold as common use; parking by the stall kind."""
    if set_name == "parking":
        return F.col("kind") == V.KIND_STALL
    return (F.col("destination") == V.SET_DESTINATIONS[set_name]) & not_common_sale()


@functools.cache
def set_names() -> Column:
    """Array of the sellable sets a part belongs to, in set order."""
    return F.array_compact(F.array(*[
        F.when(set_condition(s), F.lit(s)) for s in V.SETS
    ]))


def with_sets(parts: DataFrame, keep_unsold: bool = False) -> DataFrame:
    """One row per (set, part); with ``keep_unsold`` every part also appears
    once with a null set when it belongs to none.  ``_first`` marks one row
    per part, for figures that must count a part once."""
    explode = F.posexplode_outer if keep_unsold else F.posexplode
    return parts.select("*", explode(set_names()).alias("_pos", "set")).withColumn(
        "_first", F.coalesce(F.col("_pos"), F.lit(0)) == 0
    )


def sellable(parts: DataFrame) -> DataFrame:
    """All premise-parts columns of sellable rows, with ``set``."""
    return with_sets(parts).drop("_pos", "_first")


def sellable_parts(parts: DataFrame) -> DataFrame:
    """The sellable room parts of every scope, one row per (set, part)."""
    return sellable(parts).select(*SCOPE, "set", *SELLABLE_COLUMNS)


def in_parking(c: str = "section") -> Column:
    """Section is a parking section (null for a null section)."""
    return contains_ci(c, V.PARKING_WORD)


def _dsum(c: Column) -> Column:
    """Sum of a column, null when it has no values."""
    return F.sum(c)


def _to_double(c: Column, empty_zero: bool = True) -> Column:
    d = c.cast("double")
    return F.coalesce(d, F.lit(0.0)) if empty_zero else d


def _inline(df: DataFrame, keys: Sequence[str], rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Turn per-key figures into rows: ``rows`` are tuples of columns matching ``names``."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return df.select(*keys, F.inline(F.array(*structs)))


def _d(name: str) -> Column:
    """A decimal figure column as double, 0 when empty."""
    return _to_double(F.col(name))


# ---------------------------------------------------------------------------
# Lots and areas
# ---------------------------------------------------------------------------
def _is(set_name: str) -> Column:
    return F.col("set") == set_name


def _has_lot() -> Column:
    return F.col("lot_no").isNotNull()


def _cond_sum(cond: Column, value: str = "area") -> Column:
    return _dsum(F.when(cond, F.col(value)))


def lot_figures(parts: DataFrame) -> DataFrame:
    """What the lot reports are made from: one row per (scope, set, lot_no).

    Parts outside every set have a null ``set``, parts without a lot a null
    ``lot_no``.  Common and technical figures count a part once, even if it is in
    two sets.  Reports that are given this table as ``per_lot`` do not read the
    parts; those that are not compute just the columns they use.
    """
    name = F.col("name")
    summer, terrace = name.isin(V.SUMMER_ROOM_NAMES), name.contains(V.TERRACE_WORD)
    first = F.col("_first")
    budget_floor = first & (F.col("floor") == V.BUDGET_FLOOR) & F.col("category").isNotNull()
    sums = {
        "summer_rooms": summer & ~terrace,
        "terraces": summer & terrace,
        "below_ground": F.col("floor") <= -1,
        "roof_terrace": name == V.TERRACE,
        "ground_terrace": name == V.GROUND_TERRACE,
        "balcony": name.contains(V.BALCONY_WORD),
        "loggia": name.contains(V.LOGGIA_WORD),
        "common": first & (F.col("kind") == V.KIND_COMMON),
        "technical": first & (F.col("kind") == V.KIND_TECHNICAL),
        "third_floor": budget_floor,
        "third_floor_private": budget_floor & ~F.col("kind").eqNullSafe(V.KIND_COMMON),
        "parking_hall": first & (F.col("category") == V.CATEGORY_PARKING) & name.contains(V.PARKING_HALL_WORD),
    }
    return with_sets(parts, keep_unsold=True).groupBy(*SCOPE, "set", "lot_no").agg(
        *[F.min(c).alias(c) for c in LOT_FIGURES], F.count(F.lit(1)).alias("parts"),
        _dsum(F.col("area")).alias("parts_area"), *[_cond_sum(cond).alias(c) for c, cond in sums.items()],
    )


def lots(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """One row per sellable lot, each figure the minimum over its parts."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    return per_lot.filter(F.col("set").isNotNull() & _has_lot()).select(*SCOPE, "set", "lot_no", *LOT_FIGURES, "parts")


def sellable_area(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """Per scope and set: area summed over parts and over lot full areas."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    figures = []
    for s in V.SETS:
        figures.append(_dsum(F.when(_is(s), F.col("parts_area"))).alias(f"p_{s}"))
        figures.append(_dsum(F.when(_is(s) & _has_lot(), F.col("full_area"))).alias(f"l_{s}"))
    g = per_lot.groupBy(*SCOPE).agg(*figures)
    rows = [(F.lit(s), _to_double(F.col(f"p_{s}")), _to_double(F.col(f"l_{s}"))) for s in V.SETS]
    return _inline(g, SCOPE, rows, ["set", "by_part", "by_lot"])


def sellable_summary(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """Per scope and set: number of lots and sellable area."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    figures = []
    for s in V.SETS:
        figures.append(F.count(F.when(_is(s) & _has_lot(), 1)).alias(f"n_{s}"))
        figures.append(_dsum(F.when(_is(s), F.col("parts_area"))).alias(f"a_{s}"))
    g = per_lot.groupBy(*SCOPE).agg(*figures)
    rows = [(F.lit(s), F.col(f"n_{s}"), _to_double(F.col(f"a_{s}"))) for s in V.SETS]
    return _inline(g, SCOPE, rows, ["set", "lots", "area"])


def area_totals(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """Per scope and set: part area and lot totals of the lot-level areas."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    lot_cols = ["full_area", "weighted_area", "indoor_area", "summer_area", "living_area"]
    figures = []
    for s in V.SETS:
        figures.append(_dsum(F.when(_is(s), F.col("parts_area"))).alias(f"a_{s}"))
        for c in lot_cols:
            figures.append(_dsum(F.when(_is(s) & _has_lot(), F.col(c))).alias(f"{c}_{s}"))
    g = per_lot.groupBy(*SCOPE).agg(*figures)
    rows = [(F.lit(s), _to_double(F.col(f"a_{s}")), *[_to_double(F.col(f"{c}_{s}")) for c in lot_cols])
            for s in V.SETS]
    return _inline(g, SCOPE, rows, ["set", "parts_area", *lot_cols])


def area_mismatches(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """Lots whose full area is missing or differs from the sum of their part
    areas, both rounded to 2 decimals."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    g = per_lot.filter(F.col("set").isNotNull() & _has_lot()).select(
        *SCOPE, "set", "lot_no", "full_area", F.coalesce("parts_area", F.lit(0.0)).alias("parts_area"))
    return g.filter(F.col("full_area").isNull() | (round2("full_area") != round2("parts_area")))


def flat_type_mix(parts: DataFrame) -> DataFrame:
    """Flats per flat type, by design typology and by sales type."""
    flats = sellable(parts).filter(_is("flat"))
    bases = F.array(
        F.struct(F.lit("flat_type").alias("basis"), F.col("flat_type").alias("type")),
        F.struct(F.lit("sales_type").alias("basis"), F.col("sales_type").alias("type")),
    )
    x = flats.select(*SCOPE, "lot_no", F.inline(bases)).filter(F.col("type").isNotNull())
    return x.groupBy(*SCOPE, "basis", "type").agg(F.count_distinct("lot_no").alias("flats"))


def multi_level_flats(parts: DataFrame) -> DataFrame:
    """Flats whose parts lie on more than one floor."""
    flats = sellable(parts).filter(_is("flat") & _has_lot())
    return flats.groupBy(*SCOPE, "lot_no").agg(
        F.count_distinct("floor").alias("floors")
    ).filter(F.col("floors") > 1)


def summer_areas(parts: DataFrame) -> DataFrame:
    """Area of each kind of summer room inside flats."""
    flats = sellable(parts).filter(_is("flat") & F.col("name").isin(V.SUMMER_ROOM_NAMES))
    return flats.groupBy(*SCOPE, "name").agg(sum_values(F.col("area"), empty_zero=False).alias("area"))


def flats_with_summer_rooms(parts: DataFrame) -> DataFrame:
    """Flat parts with summer area, with their outdoor flags."""
    flats = sellable(parts).filter(_is("flat") & (F.col("summer_area") > 0))
    names = ["roof_terrace", "ground_terrace", "balcony", "cold_loggia", "warm_loggia"]
    return flats.select(
        *SCOPE, "model_version_element_id", "lot_no", "summer_area",
        *[F.array_contains("flags", t).alias(n) for n, t in zip(names, V.OUTDOOR_FLAGS)],
    )


def flats_with_features(parts: DataFrame, sales_rooms: int = 1, min_features: int = 1) -> DataFrame:
    """Flat lots with the given rooms for sale carrying enough special features."""
    flats = sellable(parts).filter(_is("flat") & _has_lot())
    feats = sorted(V.FEATURE_FLAGS)
    g = flats.groupBy(*SCOPE, "lot_no").agg(
        F.min("sales_rooms").alias("sales_rooms"),
        *[F.max(F.array_contains("flags", t).cast("int")).alias(f"_f{i}") for i, t in enumerate(feats)],
    )
    features = F.array_compact(F.array(*[F.when(F.col(f"_f{i}") == 1, F.lit(t)) for i, t in enumerate(feats)]))
    return g.select(*SCOPE, "lot_no", "sales_rooms", features.alias("features")).select(
        *SCOPE, "lot_no", "sales_rooms", F.size("features").alias("feature_count"), "features"
    ).filter((F.col("sales_rooms") == sales_rooms) & (F.col("feature_count") >= min_features))


def section_lots(parts: DataFrame, set_name: str = "pantry", section_no: int = 4) -> DataFrame:
    """Sellable parts of one set in one section number."""
    s = sellable(parts).filter(_is(set_name) & (F.col("section_no") == section_no))
    return s.select(*SCOPE, "model_version_element_id", "lot_no", "section", "kind")


def find_premises(parts: DataFrame, pattern: str = "Ж3.3.2",
                  columns: Sequence[str] = ("name", "floor", "lot_part_no", "lot_index")) -> DataFrame:
    """Parts whose premise number contains a match of a regular expression."""
    return parts.filter(F.col("premise_no").rlike(pattern)).select(
        *SCOPE, "model_version_element_id", "premise_no", *columns
    )


def gross_area_by_floor(parts: DataFrame) -> DataFrame:
    """Gross outline area per section and floor."""
    g = parts.filter(
        (F.col("destination") == V.DEST_GROSS) & F.col("section").isNotNull() & F.col("floor").isNotNull()
    )
    return g.groupBy(*SCOPE, "section", "floor").agg(sum_values(F.col("area")).alias("gross_area"))


# ---------------------------------------------------------------------------
# Registers
# ---------------------------------------------------------------------------
def _section_label(c: str = "section_no") -> Column:
    return F.when(F.col(c).isNotNull(), F.concat(F.lit(V.SECTION_PREFIX), F.col(c).cast("string")))


def common_area_register(parts: DataFrame) -> DataFrame:
    """Common-use rooms for the housing registry form."""
    c = parts.filter(F.col("kind") == V.KIND_COMMON)
    return c.select(
        *SCOPE, "model_version_element_id",
        F.replace(F.col("name"), F.lit(V.PARKING_HALL), F.lit(V.PARKING_HALL_REGISTER)).alias("room"),
        _section_label().alias("location"),
        F.lit(V.REGISTER_PURPOSE).alias("purpose"),
        "area", "section_no", "floor",
    )


def equipment_system(c: str = "name") -> Column:
    """Building system of a technical room by the ordered name rules."""
    return first_rule(F.col(c), V.EQUIPMENT_RULES, "")


def classify_equipment(parts: DataFrame) -> DataFrame:
    """Building system of each technical room."""
    t = parts.filter(F.col("destination") == V.DEST_TECHNICAL)
    return t.select(*SCOPE, "model_version_element_id", "name", equipment_system().alias("system"))


def technical_register(parts: DataFrame) -> DataFrame:
    """Technical rooms and one lift row per section with stairwells.

    One pass over the parts: technical rooms and stairwells are kept, and per
    (scope, section number) the highest stairwell gives the lift row, picked
    with a window ordered stairwells first by floor.
    """
    technical = F.col("destination") == V.DEST_TECHNICAL
    stair = (
        (F.col("destination") == V.DEST_COMMON) & not_common_sale()
        & F.coalesce(contains_ci("name", V.STAIRWELL_WORD), F.lit(False))
    )
    x = parts.filter(technical | stair).select(
        *SCOPE, "model_version_element_id", "name", "section_no", "floor",
        F.coalesce(technical, F.lit(False)).alias("_tech"),
    )
    # Only stairwells are ranked; technical rooms are spread out by element.
    per_section = Window.partitionBy(
        *SCOPE, "section_no", F.when(F.col("_tech"), F.col("model_version_element_id"))
    ).orderBy(F.col("floor").desc_nulls_last())
    x = x.withColumn("_rank", F.row_number().over(per_section))
    lift = ~F.col("_tech") & (F.col("_rank") == 1) & F.col("section_no").isNotNull()
    rows = x.filter(F.col("_tech") | lift).select(
        *SCOPE,
        F.when(F.col("_tech"), F.col("name")).otherwise(F.lit(V.LIFT_ROOM_NAME)).alias("name"),
        "section_no", "floor",
        F.when(F.col("_tech"), equipment_system()).otherwise(F.lit(V.SYSTEM_LIFT)).alias("system"),
    )
    equipment = F.when(
        F.col("system") == V.SYSTEM_LIFT,
        F.when(F.col("floor") < V.LIFT_FLOOR_THRESHOLD, F.lit(V.LIFT_LOW)).otherwise(F.lit(V.LIFT_HIGH)),
    ).otherwise(F.col("system"))
    rows = rows.withColumn("equipment", equipment)
    prefix = (
        F.when(F.col("equipment").contains(V.POWER_WORD), F.lit(V.PREFIX_UNDERGROUND))
        .when(F.col("system") == V.SYSTEM_LIFT, F.lit(""))
        .when(F.col("equipment") == "", F.lit(V.PREFIX_ALL_LEVELS))
        .otherwise(F.lit(""))
    )
    location = F.when(F.col("section_no").isNotNull(), F.concat(prefix, _section_label()))
    return rows.select(*SCOPE, location.alias("location"), "equipment", "name", "section_no", "floor")


def flat_windows(parts: DataFrame) -> DataFrame:
    """Windows opening from or into flat parts; curtain walls excluded."""
    w = parts.filter(
        (F.col("destination") == V.DEST_WINDOW)
        & (F.coalesce(F.col("part_to").contains("Ж"), F.lit(False))
           | F.coalesce(F.col("part_from").contains("Ж"), F.lit(False)))
    )
    return w.select(*SCOPE, "model_version_element_id", "destination", "premise_to", "part_to",
                    "premise_from", "part_from", "side")


def window_orientation(parts: DataFrame, fallback: bool = False) -> DataFrame:
    """Compass sides each flat's windows face.

    Items are counted per (premise, side) first, so the per-premise list that
    is assembled holds at most one entry per distinct side.
    """
    w = flat_windows(parts)
    premise = F.coalesce("premise_from", "premise_to") if fallback else F.col("premise_from")
    items = F.filter(F.transform(F.split(F.col("side"), ","), lambda x: F.trim(x)), lambda x: x != "")
    x = w.select(*SCOPE, premise.alias("premise_no"), F.explode_outer(items).alias("item")).filter(
        F.col("premise_no").isNotNull()
    )
    per_side = x.groupBy(*SCOPE, "premise_no", "item").agg(F.count(F.lit(1)).alias("n"))
    g = per_side.groupBy(*SCOPE, "premise_no").agg(
        F.array_sort(F.collect_list(F.when(F.col("item").isNotNull(), F.struct("item", "n")))).alias("_s")
    )
    s = F.col("_s")
    return g.select(
        *SCOPE, "premise_no",
        F.array_join(F.flatten(F.transform(s, lambda e: F.array_repeat(e["item"], e["n"].cast("int")))), ",").alias("sides"),
        F.array_join(F.transform(s, lambda e: e["item"]), ",").alias("distinct_sides"),
        F.size(s).alias("side_count"),
    )


# ---------------------------------------------------------------------------
# Passport figures
# ---------------------------------------------------------------------------
def object_summary(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """Six passport lines per scope: area, below-ground area and count."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    g = per_lot.groupBy(*SCOPE).agg(
        _cond_sum(_is("flat"), "parts_area").alias("flat"),
        _cond_sum(_is("flat"), "summer_rooms").alias("summer"),
        _cond_sum(_is("flat"), "terraces").alias("terr"),
        _cond_sum(_is("retail"), "parts_area").alias("retail"),
        _cond_sum(_is("retail") & F.col("lot_no").rlike(".-"), "parts_area").alias("retail_below"),
        _cond_sum(_is("parking"), "parts_area").alias("parking"),
        _cond_sum(_is("parking"), "below_ground").alias("parking_below"),
        _cond_sum(_is("pantry"), "parts_area").alias("pantry"),
        _cond_sum(_is("pantry"), "below_ground").alias("pantry_below"),
        *[F.count(F.when(_is(s) & _has_lot(), 1)).alias(f"n_{s}") for s in V.SETS],
    )
    d = _d
    zero, none = F.lit(0.0), F.lit(0).cast("bigint")
    rows = [
        (F.lit(1), F.lit("flats"), d("flat"), zero, F.col("n_flat")),
        (F.lit(2), F.lit("summer_no_terraces"), d("summer"), zero, none),
        (F.lit(3), F.lit("terraces"), d("terr"), zero, none),
        (F.lit(4), F.lit("retail"), d("retail"), d("retail_below"), F.col("n_retail")),
        (F.lit(5), F.lit("parking"), d("parking"), d("parking_below"), F.col("n_parking")),
        (F.lit(6), F.lit("pantries"), d("pantry"), d("pantry_below"), F.col("n_pantry")),
    ]
    return _inline(g, SCOPE, rows, ["ordinal", "item", "area", "below_ground_area", "count"])


# What the cost-calculator inputs are, in their order.
BUDGET_ITEMS = ["sellable_area", "flat_area", "retail_area", "pantry_area", "terrace_area", "ground_terrace_area",
                "balcony_area", "loggia_area", "common_area", "technical_area", "third_floor_area",
                "third_floor_private_area", "parking_hall_area", "stall_area", "stalls", "area_per_stall"]


def budget_inputs(parts: DataFrame, per_lot: DataFrame | None = None) -> DataFrame:
    """Sixteen area and count inputs per scope for the cost calculator."""
    per_lot = lot_figures(parts) if per_lot is None else per_lot
    g = per_lot.groupBy(*SCOPE).agg(
        _cond_sum(F.col("set").isNotNull(), "parts_area").alias("all_sets"),
        *[_cond_sum(_is(s), "parts_area").alias(s) for s in V.SETS],
        *[_cond_sum(_is("flat"), c).alias(c) for c in ("roof_terrace", "ground_terrace", "balcony", "loggia")],
        *[_dsum(F.col(c)).alias(c) for c in ("common", "technical", "third_floor", "third_floor_private", "parking_hall")],
        F.count(F.when(_is("parking") & _has_lot(), 1)).alias("stall_lots"),
    )
    d = _d
    ratio = F.when(F.col("stall_lots") > 0, round2(d("parking") / F.col("stall_lots"))).otherwise(F.lit(0.0))
    values = [
        d("all_sets"), d("flat"), d("retail"), d("pantry"),
        d("roof_terrace"), d("ground_terrace"), d("balcony"), d("loggia"),
        round2(d("common")), round2(d("technical")),
        d("third_floor"), d("third_floor_private"), d("parking_hall"),
        d("parking"), F.col("stall_lots").cast("double"), ratio,
    ]
    rows = [(F.lit(i + 1), v) for i, v in enumerate(values)]
    return _inline(g, SCOPE, rows, ["ordinal", "value"])


def sfa_gfa(parts: DataFrame) -> DataFrame:
    """Sellable (SFA) and gross (GFA) floor area of house and parking."""
    inside = in_parking()
    outside = F.col("section").isNotNull() & ~inside
    service = F.col("kind").isin(V.KIND_COMMON, V.KIND_TECHNICAL) & F.col("_first")
    x = with_sets(parts, keep_unsold=True)
    g = x.groupBy(*SCOPE).agg(
        _cond_sum(F.col("set").isin("flat", "retail", "pantry") & outside).alias("house_sfa"),
        _cond_sum(_is("parking") | (_is("pantry") & inside)).alias("parking_sfa"),
        _cond_sum(service & outside).alias("house_service"),
        _cond_sum(service & inside).alias("parking_gfa"),
    )
    d = _d
    rows = [
        (F.lit("house_sfa"), d("house_sfa")),
        (F.lit("parking_sfa"), d("parking_sfa")),
        (F.lit("house_gfa"), _to_double(F.coalesce(F.col("house_sfa"), F.lit(0))
                                        + F.coalesce(F.col("house_service"), F.lit(0)))),
        (F.lit("parking_gfa"), d("parking_gfa")),
    ]
    return _inline(g, SCOPE, rows, ["item", "area"])
