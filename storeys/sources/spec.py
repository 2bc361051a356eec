"""The take-off spec: which element classes to report, with which measures and group keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.functions import split_trimmed


def _filled(name: str):
    return F.col(name).isNotNull() & (F.trim(F.col(name)) != "")


def takeoff_spec_clean(takeoff_spec: DataFrame) -> DataFrame:
    """Validate the spec: drop incomplete rows, split the lists.

    A row needs element_class, measures and group_keys.  ``measures`` is a
    ';'-separated list and ``group_keys`` a ','-separated list; items are
    trimmed, empty items dropped, order and repeats kept, case kept.
    Identical resulting rows count once.
    """
    return (
        takeoff_spec.filter(_filled("element_class") & _filled("measures") & _filled("group_keys"))
        .select(
            F.trim("element_class").alias("element_class"),
            split_trimmed("measures", ";").alias("measures"),
            split_trimmed("group_keys", ",").alias("group_keys"),
        )
        .distinct()
    )


def spec_measures(spec: DataFrame) -> DataFrame:
    """Distinct (element_class, measure) pairs the spec asks for."""
    return spec.select("element_class", F.explode("measures").alias("measure")).distinct()
