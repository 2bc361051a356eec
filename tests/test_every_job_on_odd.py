"""Every job runs to completion over the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import pytest

from storeys.__main__ import jobs

JOBS = jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
