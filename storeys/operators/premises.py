"""The typed wide table of room parts ("premise parts").

Each premises calculation stores rooms, windows and gross outlines as EAV
rows.  :func:`premise_elements` pivots the chosen calculations' rows to one
row per element with a title -> value map; :func:`premise_parts` types the
vocabulary columns and leaves out elements with conflicting values, which
:func:`premise_quarantine` reports instead.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import parse_int, parse_number
from storeys.operators.eav import ELEMENT_KEY, pivot_strict, titled_values
from storeys.operators.joins import fits_broadcast, join_bounded

SCOPE = ["construction_object_id", "stage"]
PART_KEY = ["calc_id", "model_version_element_id"]


def premise_elements(param_values: DataFrame, params: DataFrame, calcs: DataFrame,
                     calcs_bound: int | None = None) -> DataFrame:
    """One row per (scope, calc, element) of the chosen premises calculations,
    with ``attrs`` (title -> trimmed value) and ``conflicts`` (titles holding
    two different values).

    ``calcs_bound`` is a proven upper bound on the rows of ``calcs``.  Within
    the broadcast limit the chosen calculations are broadcast and the values
    are never shuffled by calculation.  Beyond it the values are joined with a
    shuffle and then repartitioned by element, so a calculation holding a
    large share of the rows still spreads over all tasks in the pivot.
    """
    chosen = calcs.select(*SCOPE, "calc_id")
    titled = titled_values(
        param_values.select("calc_id", "model_version_element_id", "param_id", "value"),
        params, [V.PREMISE_FAMILY],
    )
    values = join_bounded(titled, chosen, "calc_id", "inner", calcs_bound)
    if not fits_broadcast(calcs_bound):
        values = values.repartition(*ELEMENT_KEY)
    return pivot_strict(values, [*SCOPE, *PART_KEY])


def _typed(attrs: Column, title: str, kind: str) -> Column:
    v = attrs[title]
    if kind == "int":
        return parse_int(v)
    if kind == "double":
        return parse_number(v)
    return v


@functools.cache
def part_columns() -> tuple[Column, ...]:
    """The typed vocabulary columns and the ``flags`` array, read from ``attrs``.

    They depend only on the vocabulary, so they are built once per process.
    ``flags`` holds the flag titles whose value is a nonzero number, sorted.
    """
    attrs = F.col("attrs")
    cols = [_typed(attrs, title, kind).alias(name) for name, title, kind in V.PREMISE_COLUMNS]
    flags = F.array_compact(F.array(*[
        F.when(parse_number(attrs[t]) != 0, F.lit(t)) for t in V.FLAG_TITLES
    ]))
    return (*cols, flags.alias("flags"))


def typed_parts(elements: DataFrame) -> DataFrame:
    """Vocabulary columns and flags of each element."""
    return elements.select(*SCOPE, *PART_KEY, *part_columns())


def premise_parts(param_values: DataFrame, params: DataFrame, calcs: DataFrame,
                  calcs_bound: int | None = None) -> DataFrame:
    """Typed room parts of the chosen calculations, conflicting elements left out."""
    e = premise_elements(param_values, params, calcs, calcs_bound)
    return typed_parts(e.filter(F.size("conflicts") == 0))


def premise_quarantine(param_values: DataFrame, params: DataFrame, calcs: DataFrame,
                       calcs_bound: int | None = None) -> DataFrame:
    """Elements left out of the parts table, with the titles in conflict."""
    e = premise_elements(param_values, params, calcs, calcs_bound)
    return e.filter(F.size("conflicts") > 0).select(*SCOPE, *PART_KEY, "conflicts")
