"""Technical and economic indicators per section, with an object total.

Forty-eight figures per section mix three grains: parts (room counts and
areas), lots (flats by type, counted once however many parts they have) and
floors (distinct floors).  The plan aggregates parts to (section, set, lot)
first, so lot conditions become flags and each group notes its floors, then
to the section in one conditional aggregate; distinct floors come from the
noted floors.  The lot aggregate is checkpointed, so the parts are
aggregated only once.  A cell with no matching rows is null; the object total is
the sum of the section cells.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import contains_ci
from storeys.operators.premise_reports import SCOPE, in_parking, with_sets
from storeys.session import checkpoint_dir

KEY = [*SCOPE, "section"]


def _flag(cond: Column) -> Column:
    return F.max(F.coalesce(cond, F.lit(False)).cast("int"))


def _types(*codes: str) -> Column:
    return F.col("flat_type").isin(list(codes))


def _rooms(*n: int) -> Column:
    return F.col("rooms").isin(list(n))


# Lot-type flags of flats: (name, condition), in indicator order 6-22.
@functools.cache
def _flat_type_flags() -> tuple[tuple[str, Column], ...]:
    flags = [
        ("one_room_flats", _types("С", "1С", "1К", "1Д", "СП", "СД") & _rooms(0, 1)),
        ("one_room_flats_1c", _types("1С", "1К", "1Д")),
        ("studio_flats", _types("С")),
        ("one_room_flats_sp", _types("СП") & _rooms(1)),
        ("one_room_flats_sd", _types("СД") & _rooms(1)),
    ]
    for n, word in ((2, "two"), (3, "three"), (4, "four")):
        flags += [
            (f"{word}_room_flats", _types(f"{n}С", f"{n}К", f"{n}Д", "СП", "СД") & _rooms(n)),
            (f"{word}_room_flats_{n}c", _types(f"{n}С", f"{n}К", f"{n}Д")),
            (f"{word}_room_flats_sd", _types("СД") & _rooms(n)),
            (f"{word}_room_flats_sp", _types("СП") & _rooms(n)),
        ]
    return tuple(flags)


def _count_or_null(c: Column) -> Column:
    n = F.count(c)
    return F.when(n > 0, n)


def _sum_or_null(cond: Column, value: str) -> Column:
    """Sum of ``value`` over matching rows; 0 when they have no values; null
    when no row matches."""
    s = F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))
    return F.when(F.count(F.when(cond, 1)) > 0, s)


def _part_conditions() -> dict[str, Column]:
    """Part-level figures (each part counted once): the matching condition."""
    kind, name = F.col("kind"), F.col("name")
    common = kind == V.KIND_COMMON
    return {
        "bicycle": common & F.coalesce(contains_ci("name", V.BICYCLE_WORD), F.lit(False)),
        "stall": kind == V.KIND_STALL,
        "common_out": common & F.coalesce(~in_parking(), F.lit(False)),
        "common_in": common & F.coalesce(in_parking(), F.lit(False)),
        "driveway": name.isin(V.DRIVEWAY_NAMES),
        "technical": F.col("destination") == V.DEST_TECHNICAL,
        "footprint": (F.col("destination") == V.DEST_GROSS) & (F.col("floor") == 1),
    }


@functools.cache
def _lot_aggregates() -> tuple[Column, ...]:
    """Aggregates per (scope, section, set, lot): lot flags, lot sums, part counts."""
    first = F.col("_first")
    part_one = F.coalesce(F.col("lot_part_no").endswith(".1"), F.lit(False))
    area = F.col("area")
    aggs = [_flag(c).alias(n) for n, c in _flat_type_flags()]
    aggs += [
        F.sum(F.when(part_one, F.col("living_area"))).alias("living"),
        F.sum(F.when(part_one, F.col("indoor_area"))).alias("indoor"),
        F.sum(F.when(part_one, F.col("weighted_area"))).alias("weighted"),
        F.count(F.when(part_one, 1)).alias("n_part_one"),
        F.sum(area).alias("a"),
        _flag(F.col("kind") == V.KIND_MANAGEMENT).alias("management"),
        F.sum(F.when(F.col("kind") == V.KIND_MANAGEMENT, area)).alias("a_management"),
        F.max(F.coalesce(in_parking(), F.lit(False)).cast("int")).alias("inside"),
        F.max(F.coalesce(~in_parking(), F.lit(False)).cast("int")).alias("outside"),
        # Floors of the group's parts: at most the building's height.
        F.collect_set("floor").alias("floors_seen"),
    ]
    for n, c in _part_conditions().items():
        aggs.append(F.count(F.when(first & c, 1)).alias(f"n_{n}"))
        aggs.append(F.sum(F.when(first & c, area)).alias(f"a_{n}"))
    return tuple(aggs)


def _lot_count(cond: Column) -> Column:
    return _count_or_null(F.when(cond, 1))


def _part_count(n: str) -> Column:
    c = F.sum(F.col(f"n_{n}"))
    return F.when(c > 0, c)


def _part_sum(n: str) -> Column:
    return F.when(F.sum(F.col(f"n_{n}")) > 0, F.coalesce(F.sum(F.col(f"a_{n}")), F.lit(0.0)))


@functools.cache
def _section_figures() -> tuple[Column, ...]:
    """Aggregates per (scope, section) over the lot rows: one per figure."""
    s = F.col("set")
    has_lot = F.col("lot_no").isNotNull()
    flat_lot = (s == "flat") & has_lot
    retail_lot = (s == "retail") & has_lot
    pantry_lot = (s == "pantry") & has_lot
    pantry_out = pantry_lot & (F.col("outside") == 1)
    pantry_in = pantry_lot & (F.col("inside") == 1)
    mgmt = retail_lot & (F.col("management") == 1)

    def flat_part_one_sum(value: str) -> Column:
        """Sum of a lot-level area over the flats' first parts (".1")."""
        return F.when(F.sum(F.when(flat_lot, F.col("n_part_one"))) > 0,
                      F.coalesce(F.sum(F.when(flat_lot, F.col(value))), F.lit(0.0)))

    figures = {"footprint_area": _part_sum("footprint"), "flats": _lot_count(flat_lot)}
    for n, _ in _flat_type_flags():
        figures[n] = _lot_count(flat_lot & (F.col(n) == 1))
    figures.update({
        "flat_living_area": flat_part_one_sum("living"),
        "flat_indoor_area": flat_part_one_sum("indoor"),
        "flat_weighted_area": flat_part_one_sum("weighted"),
        "flat_area": _sum_or_null(flat_lot, "a"),
        "retail_lots": _lot_count(retail_lot),
        "management_lots": _lot_count(mgmt),
        "pantry_lots": _lot_count(pantry_lot),
        "house_pantry_lots": _lot_count(pantry_out),
        "parking_pantry_lots": _lot_count(pantry_in),
        "bicycle_rooms": _part_count("bicycle"),
        "parking_stalls": _part_count("stall"),
        "retail_area": _sum_or_null(retail_lot, "a"),
        "management_area": _sum_or_null(mgmt, "a_management"),
        "pantry_area": _sum_or_null(pantry_lot, "a"),
        "house_pantry_area": _sum_or_null(pantry_out, "a"),
        "parking_pantry_area": _sum_or_null(pantry_in, "a"),
        "bicycle_area": _part_sum("bicycle"),
        "stall_area": _part_sum("stall"),
        "house_common_rooms": _part_count("common_out"),
        "parking_common_rooms": _part_count("common_in"),
        "driveway_rooms": _part_count("driveway"),
        "house_common_area": _part_sum("common_out"),
        "_parking_common_area": _part_sum("common_in"),
        "_driveway_area": _part_sum("driveway"),
        "technical_rooms": _part_count("technical"),
        "technical_area": _part_sum("technical"),
    })
    return tuple(c.alias(n) for n, c in figures.items())


def _net(a: str, b: str = "stall_area") -> Column:
    """a - b floored at 0; 0 when only one side exists; null when neither."""
    x, y = F.col(a), F.col(b)
    return (
        F.when(x.isNull() & y.isNull(), F.lit(None))
        .when(x.isNull() | y.isNull(), F.lit(0))
        .otherwise(F.greatest(x - y, F.lit(0)))
    )


def indicator_names() -> list[str]:
    """Indicator names in report order (ordinal = position + 1)."""
    return ["footprint_area", "top_floor", "floors", "underground_floors", "flats",
            *[n for n, _ in _flat_type_flags()],
            "flat_living_area", "flat_indoor_area", "flat_weighted_area", "flat_area",
            "retail_lots", "management_lots", "pantry_lots", "house_pantry_lots",
            "parking_pantry_lots", "bicycle_rooms", "parking_stalls", "retail_area",
            "management_area", "pantry_area", "house_pantry_area", "parking_pantry_area",
            "bicycle_area", "stall_area", "house_common_rooms", "parking_common_rooms",
            "driveway_rooms", "house_common_area", "parking_common_net_area",
            "driveway_net_area", "technical_rooms", "technical_area"]


@functools.cache
def _cells() -> Column:
    """The 48 figures of a section as (ordinal, indicator, value) rows."""
    computed = {"parking_common_net_area": _net("_parking_common_area"),
                "driveway_net_area": _net("_driveway_area")}
    return F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(n).alias("indicator"),
                 computed.get(n, F.col(n)).cast("double").alias("value"))
        for i, n in enumerate(indicator_names())
    ]))


def section_indicators(parts: DataFrame) -> DataFrame:
    """48 indicators per (scope, section) and per scope in total (``is_total``)."""
    p = parts.filter(F.col("section").isNotNull())
    # The lot-level aggregate (far smaller than the parts) is checkpointed to
    # the session's checkpoint folder: the figures and the floor counts both
    # read it, so the parts and the pivot beneath them are computed once.
    checkpoint_dir(parts.sparkSession)
    per_lot = with_sets(p, keep_unsold=True).groupBy(*KEY, "set", "lot_no").agg(*_lot_aggregates()).checkpoint()
    figures = per_lot.groupBy(*KEY).agg(*_section_figures())
    floors = per_lot.select(*KEY, F.explode("floors_seen").alias("floor")).distinct().groupBy(*KEY).agg(
        F.max("floor").alias("top_floor"),
        _count_or_null(F.col("floor")).alias("floors"),
        _count_or_null(F.when(F.col("floor") < 0, 1)).alias("underground_floors"),
    )
    sections = figures.join(floors, KEY, "left")
    cells = sections.select(*KEY, _cells())
    # One aggregation yields both levels: each section's cell (a sum over one
    # row) and the object total (the sum over its sections).
    section = F.col("section")
    g = cells.groupingSets(
        [[*SCOPE, "ordinal", "indicator", section], [*SCOPE, "ordinal", "indicator"]],
        *SCOPE, "ordinal", "indicator", section,
    ).agg(F.sum("value").alias("value"), F.grouping("section").alias("_level"))
    is_total = F.col("_level") == 1
    value = F.when(is_total, F.coalesce(F.col("value"), F.lit(0.0))).otherwise(F.col("value"))
    return g.select(*SCOPE, "section", "ordinal", "indicator", value.cast("double").alias("value"),
                    is_total.alias("is_total"))
