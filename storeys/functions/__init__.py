"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from storeys.functions.expressions import (
    clean_text,
    contains_ci,
    sum_values,
    first_rule,
    floor_title,
    parse_int,
    parse_number,
    round2,
    split_trimmed,
)

__all__ = [
    "clean_text",
    "contains_ci",
    "sum_values",
    "first_rule",
    "floor_title",
    "parse_int",
    "parse_number",
    "round2",
    "split_trimmed",
]
