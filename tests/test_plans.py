"""Plan shapes: no product joins or Python UDFs, pruned scans, one pivot shuffle."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from storeys.operators import volumes as VO
from storeys.operators.catalog import object_releases
from storeys.plans import catalog, premises, sales, volumes
from storeys.plans.common import elements, parts, spec, tables


def pivoted_parts(spark, path):
    return parts(tables(spark, path))


def element_table(spark, path):
    return elements(tables(spark, path))


def quantities(spark, path):
    t = tables(spark, path)
    return VO.bill_of_quantities(elements(t), spec(t), object_releases(t.construction_objects))

JOBS = [
    catalog.resolve_model_stages, catalog.eav_conflicts, catalog.search_parameters,
    pivoted_parts, premises.sellable_summary, premises.section_indicators,
    premises.budget_inputs, premises.window_orientation, premises.technical_register,
    sales.crm_reconcile, element_table, quantities,
    volumes.floor_distribution, volumes.floor_deviations, volumes.null_profile,
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_products_or_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_value_scan_reads_only_needed_columns(spark, sf001):
    text = plan(pivoted_parts(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "model_version_element_id" in line]
    assert scans
    assert all("value_id" not in s for s in scans)


def test_chosen_calculations_broadcast_within_bound(spark, sf001):
    text = plan(pivoted_parts(spark, sf001))
    # The values are never shuffled by calculation alone: one large
    # calculation would then be pivoted by a single task.
    assert not re.search(r"hashpartitioning\(calc_id#\d+, \d+\)", text)
    assert "BroadcastHashJoin" in text


def test_shuffle_path_beyond_the_broadcast_bound(spark, sf001):
    from storeys.operators import premises as P
    from storeys.plans.common import premise_calcs

    from conftest import spark_rows

    t = tables(spark, sf001)
    calcs = premise_calcs(t)
    small = P.premise_parts(t.param_values, t.params, calcs, t.version_count)
    # A bound above the broadcast limit: the join shuffles and the values are
    # repartitioned by element before the pivot.
    big = P.premise_parts(t.param_values, t.params, calcs, 10**12)
    text = plan(big)
    assert re.search(r"hashpartitioning\(calc_id#\d+, model_version_element_id#\d+, \d+\)", text)
    assert spark_rows(big) == spark_rows(small)


def test_element_table_shuffle_path_matches(spark, sf001):
    from storeys.operators import volumes as V
    from storeys.plans.common import volume_calcs

    from conftest import spark_rows

    t = tables(spark, sf001)
    args = (t.param_values, t.params, volume_calcs(t), spec(t), t.object_sections, t.object_floors,
            t.construction_objects)
    assert spark_rows(V.volume_elements(*args, 10**12)) == spark_rows(V.volume_elements(*args, t.version_count))
