"""Sales reconciliation jobs: the cleaned extract, the model lot view and their match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeys.operators import crm as CR
from storeys.operators import crm_history, crm_suggestions
from storeys.plans.common import parts, tables
from storeys.session import checkpoint_dir

RECONCILE_COLUMNS = ["construction_object_id", "stage", "kind", "section_no", "floor", "lot_index",
                     "premise_no_crm", "premise_no_bim", "total_crm", "total_bim", "total_delta",
                     "indoor_delta", "balcony_delta", "loggia_delta", "terrace_delta"]


def crm_clean(spark: SparkSession, path: str) -> DataFrame:
    """The sales extract without title rows or code-less rows, with premise numbers."""
    return CR.crm_clean(tables(spark, path).crm_lots)


def crm_lot_view(spark: SparkSession, path: str) -> DataFrame:
    """The model's sellable lots of each scope in sales-extract terms."""
    return CR.crm_lot_view(parts(tables(spark, path)))


def _reconciled(spark: SparkSession, path: str, how: str) -> DataFrame:
    t = tables(spark, path)
    # The lot view and the scope list come from one aggregation of the parts,
    # so the pivot behind them runs once.
    candidates = CR.lot_candidates(parts(t))
    return CR.crm_reconcile(CR.crm_clean(t.crm_lots), CR.view_from_candidates(candidates),
                            CR.scopes_from_candidates(candidates), how)


def crm_reconcile(spark: SparkSession, path: str, how: str = "full") -> DataFrame:
    """Sales lots matched to model lots per scope, with CRM-minus-model area deltas."""
    return _reconciled(spark, path, how).select(*RECONCILE_COLUMNS)


def crm_reconcile_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per building, stage and kind: matched, one-sided and the total area gap."""
    return CR.crm_reconcile_summary(_reconciled(spark, path, "full"))


def crm_as_of(spark: SparkSession, path: str) -> DataFrame:
    """Sales lots against the model version in force when they were exported."""
    t = tables(spark, path)
    return crm_history.crm_as_of(CR.crm_clean(t.crm_lots, also=["exported_at"]), t.models, t.model_stages, t.stages,
                                 t.model_versions, t.calcs, t.param_values, t.params, t.version_count)


def crm_near_matches(spark: SparkSession, path: str, max_gap: float = crm_suggestions.MAX_GAP) -> DataFrame:
    """For sales lots without a model lot, the one they probably mean: a single key mistyped."""
    checkpoint_dir(spark)
    return crm_suggestions.accepted_pairs(
        crm_suggestions.candidate_pairs(_reconciled(spark, path, "full").checkpoint(), max_gap))
