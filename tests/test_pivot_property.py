"""The strict pivot against a plain-Python pivot on random value rows, and the written parts layout."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeys.operators.eav import pivot_strict
from storeys.plans import premises

TITLES = ["Имя", "Назначение", "Этаж"]
VALUES = ["A", "A ", " A", "B", "", "  ", "b"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["e1", "e2", "e3"]),
              st.sampled_from(TITLES), st.sampled_from(VALUES)),
    min_size=1, max_size=25,
)


def brute_force(rows):
    values = {}
    for calc, elem, title, value in rows:
        v = value.strip()
        if v:
            values.setdefault((calc, elem), {}).setdefault(title, set()).add(v)
        else:
            values.setdefault((calc, elem), {})
    out = {}
    for key, titles in values.items():
        conflicts = sorted(t for t, vs in titles.items() if len(vs) > 1)
        attrs = {t: min(vs) for t, vs in titles.items()}
        out[key] = (attrs, conflicts)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_pivot_strict_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "calc_id string, model_version_element_id string, title string, value string")
    got = {}
    for r in pivot_strict(df, ["calc_id", "model_version_element_id"]).collect():
        attrs = dict(r.attrs)
        got[(r.calc_id, r.model_version_element_id)] = (attrs, sorted(r.conflicts))
    expected = brute_force(rows)
    assert set(got) == set(expected)
    for key, (attrs, conflicts) in expected.items():
        g_attrs, g_conflicts = got[key]
        assert g_conflicts == conflicts
        for title, value in attrs.items():
            if title not in conflicts:
                assert g_attrs[title] == value


def test_parts_written_by_stage_with_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "parts")
    df = premises.premise_parts(spark, sf001, out=out)
    stages = sorted(d for d in os.listdir(f"{out}/premise_parts") if d.startswith("stage="))
    assert stages and len(stages) == df.select("stage").distinct().count()
    assert os.path.exists(f"{out}/premise_quarantine/_SUCCESS")
    assert df.columns[:4] == ["construction_object_id", "stage", "calc_id", "model_version_element_id"]
