"""Reconciliation of the model's sellable lots against the sales (CRM) extract.

The extract lists lots on sale per building; the model side restates each
scope's sellable lots in the extract's terms (kind, section, floor, index and
areas).  Both sides are matched per scope on (kind, section_no, floor,
lot_index) with null-safe equality in a full outer join, so lots missing on
either side are reported, and repeated keys show up as every pair instead of
being hidden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.operators.premise_reports import SCOPE, with_sets

MATCH_KEYS = ["kind", "section_no", "floor", "lot_index"]
AREAS = ["total", "indoor", "balcony", "loggia", "terrace"]

CRM_COLUMNS = ["crm_id", "construction_object_id", "code", "premise_no", "kind", "section_no", "floor",
               "lot_index", "rooms", "total_area", "indoor_area", "balcony_area", "loggia_area",
               "terrace_area", "sales_type", "flat_type"]


def crm_clean(crm_lots: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Drop title rows and rows without a code; derive premise_no from the label.

    Repeated exports of one row (same crm_id) count once.  premise_no is the
    label text after its first '-', null when there is none.  Columns named in
    ``also`` are kept too.
    """
    code = F.col("code")
    rows = crm_lots.filter(code.isNotNull() & (F.trim(code) != "")).dropDuplicates(["crm_id"])
    label = F.col("label")
    dash = F.instr(label, "-")
    rest = F.substr(label, dash + 1)
    premise_no = F.when((dash > 0) & (F.length(rest) > 0), rest)
    return rows.withColumn("premise_no", premise_no).select(*CRM_COLUMNS, *also)


def _lot_floor():
    """Floor as the second '.'-separated token of lot_no, when it is an integer."""
    tok = F.try_element_at(F.split(F.col("lot_no"), r"\."), F.lit(2))
    return F.when(tok.rlike(r"^-?[0-9]+\z"), tok.try_cast("int"))


VIEW_PAYLOAD = ["destination", "kind", "section_no", "lot_no", "position", "lot_index", "rooms", "area",
                "full_area", "indoor_area", "balcony_area", "warm_loggia_area", "cold_loggia_area",
                "terrace_area", "sales_type", "flat_type"]


def lot_candidates(parts: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Per (scope, premise_no) of sellable parts, the part that represents the
    lot: largest full_area (nulls last), then set order, then smallest element
    id.  Every scope of ``parts`` also keeps one row with a null premise_no,
    so the scopes and the lots come out of one aggregation.  ``scope`` names the
    columns whose parts belong together.

    The choice is a ``min`` over an ordering struct, so it aggregates
    partially before the shuffle: a premise number repeated on many parts
    never gathers them in one task.
    """
    x = with_sets(parts, keep_unsold=True)
    set_rank = F.array_position(F.array(*[F.lit(s) for s in V.SETS]), F.col("set"))
    pno = F.when(F.col("set").isNotNull(), F.col("premise_no"))
    order = F.struct(
        F.col("full_area").isNull().alias("_no_full"),
        (-F.col("full_area")).alias("_neg_full"),
        set_rank.alias("_set"),
        F.col("model_version_element_id").alias("_id"),
        *[F.col(c) for c in VIEW_PAYLOAD],
        pno.alias("premise_no"),
    )
    return x.groupBy(*scope, pno.alias("_premise_no")).agg(F.min(order).alias("_best"))


def view_from_candidates(candidates: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The lot view rows of :func:`lot_candidates` (those with a premise number).

    The test reads the premise number from the aggregate's output, so the
    optimizer cannot push it below the aggregate and this branch shares the
    aggregated shuffle with :func:`scopes_from_candidates`.
    """
    top = candidates.filter(F.col("_best.premise_no").isNotNull()).select(*scope, "_best.*")
    kind = F.col("kind")
    crm_kind = F.coalesce(
        F.create_map(*[x for d, k in V.CRM_KINDS.items() for x in (F.lit(d), F.lit(k))])[F.col("destination")],
        kind,
    )
    stall = F.coalesce(kind == V.KIND_STALL, F.lit(False))
    return top.select(
        *scope, "premise_no",
        crm_kind.alias("kind"),
        "section_no",
        _lot_floor().alias("floor"),
        F.when(stall, F.col("position")).otherwise(F.col("lot_index")).alias("lot_index"),
        "rooms",
        F.when(stall, F.col("area")).otherwise(F.col("full_area")).alias("total_area"),
        "indoor_area",
        "balcony_area",
        (F.coalesce("warm_loggia_area", F.lit(0.0)) + F.coalesce("cold_loggia_area", F.lit(0.0))).alias("loggia_area"),
        "terrace_area",
        "sales_type",
        "flat_type",
    )


def crm_lot_view(parts: DataFrame) -> DataFrame:
    """The model's sellable lots in sales-extract terms, one row per premise number.

    Per (scope, premise_no) the part with the largest full_area (nulls last)
    represents the lot, then set order, then smallest element id.
    """
    return view_from_candidates(lot_candidates(parts))


def scopes_from_candidates(candidates: DataFrame) -> DataFrame:
    """The distinct scopes of the parts behind :func:`lot_candidates`.

    The scopes are read from the aggregate's output (``_best`` is never null
    for a group), which keeps this branch on the same aggregated shuffle as
    the lot view instead of letting the optimizer recompute the keys from the
    parts, and so the pivot underneath runs once.
    """
    return candidates.filter(F.col("_best").isNotNull()).select(*SCOPE).distinct()


def crm_reconcile(crm: DataFrame, view: DataFrame, scopes: DataFrame, how: str = "full") -> DataFrame:
    """Match cleaned CRM rows to the model lot view per scope.

    ``crm`` is :func:`crm_clean` output, ``view`` :func:`crm_lot_view` output
    and ``scopes`` the distinct (construction_object_id, stage) of the parts
    table; CRM rows of buildings without a scope are left out.  Deltas are
    CRM minus model, missing areas counting 0.
    """
    c = crm.join(scopes, "construction_object_id").select(
        *SCOPE, *[F.col(k).alias(f"c_{k}") for k in MATCH_KEYS],
        F.col("premise_no").alias("premise_no_crm"), "crm_id",
        *[F.col(f"{a}_area").alias(f"c_{a}") for a in AREAS],
        F.lit(True).alias("_crm"),
    )
    b = view.select(
        *[F.col(k).alias(f"b_{k}") for k in SCOPE],
        *[F.col(k).alias(f"b_{k}") for k in MATCH_KEYS],
        F.col("premise_no").alias("premise_no_bim"),
        *[F.col(f"{a}_area").alias(f"b_{a}") for a in AREAS],
        F.lit(True).alias("_bim"),
    )
    cond = [c[k] == b[f"b_{k}"] for k in SCOPE] + [c[f"c_{k}"].eqNullSafe(b[f"b_{k}"]) for k in MATCH_KEYS]
    j = c.join(b, cond, {"full": "full_outer", "left": "left_outer", "right": "right_outer"}.get(how, how))
    areas = []
    for a in AREAS:
        cv = F.coalesce(F.col(f"c_{a}"), F.lit(0.0))
        bv = F.coalesce(F.col(f"b_{a}"), F.lit(0.0))
        if a == "total":
            areas += [cv.cast("double").alias("total_crm"), bv.cast("double").alias("total_bim")]
        areas.append((cv - bv).cast("double").alias(f"{a}_delta"))
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"b_{k}")).alias(k) for k in SCOPE],
        *[F.when(F.col("_crm"), F.col(f"c_{k}")).otherwise(F.col(f"b_{k}")).alias(k) for k in MATCH_KEYS],
        "crm_id", "premise_no_crm", "premise_no_bim", *areas,
        F.coalesce(F.col("_crm"), F.lit(False)).alias("_crm"),
        F.coalesce(F.col("_bim"), F.lit(False)).alias("_bim"),
    )


def crm_reconcile_summary(reconciled: DataFrame) -> DataFrame:
    """Per (scope, kind): matched pairs, one-sided rows and the area gap."""
    both = F.col("_crm") & F.col("_bim")
    return reconciled.groupBy(*SCOPE, "kind").agg(
        F.count(F.when(both, 1)).alias("matched"),
        F.count(F.when(F.col("_crm") & ~F.col("_bim"), 1)).alias("crm_only"),
        F.count(F.when(F.col("_bim") & ~F.col("_crm"), 1)).alias("bim_only"),
        F.sum(F.col("total_delta")).cast("double").alias("total_delta"),
        F.max(F.when(both, F.abs("total_delta"))).alias("max_abs_delta"),
    )
