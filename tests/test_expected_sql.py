"""Each job with expected SQL returns exactly what the SQL returns, on clean and odd data."""

from __future__ import annotations

import pytest

from storeys.__main__ import jobs
from storeys.plans.expected_sql import available, expected_sql

from conftest import assert_same, duck

JOBS = jobs()


def job(name):
    return JOBS.get(name)


NAMES = [n for n in available() if job(n) is not None]


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sf001(spark, sf001, name):
    assert_same(job(name)(spark, sf001), duck(sf001), expected_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_odd(spark, odd, name):
    assert_same(job(name)(spark, odd), duck(odd), expected_sql(name))
