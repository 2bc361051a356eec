"""Reusable column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeys import vocabulary as V

# A plain decimal number whose fraction, if any, is all zeros.
WHOLE_PATTERN = r"^-?[0-9]+(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces; empty text becomes null; case is kept."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_number(c: Column | str) -> Column:
    """A double when the whole text is a plain decimal number, else null.

    The regular expression decides: Spark's own cast would also accept forms
    such as ``1d`` or ``1e3``.  ``try_cast`` keeps junk from failing the job
    in ANSI mode whatever order the expressions are evaluated in.
    """
    c = _col(c)
    return F.when(c.rlike(V.NUMBER_PATTERN), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """An int when the text is a plain decimal number holding a whole value
    that fits an int (``2`` and ``2.00`` qualify, ``2.5`` does not)."""
    c = _col(c)
    d = c.try_cast("double")
    return F.when(c.rlike(WHOLE_PATTERN) & (F.abs(d) < 2147483648.0), d.cast("int"))


def round2(c: Column | str) -> Column:
    """Round to 2 decimals, half to even on the binary value."""
    return F.rint(_col(c) * 100) / 100


def sum_values(c: Column | str, empty_zero: bool = True) -> Column:
    """Sum of a double column.

    Nulls are skipped; with ``empty_zero`` an empty or all-null sum is 0.
    """
    s = F.sum(_col(c))
    return F.coalesce(s, F.lit(0.0)) if empty_zero else s


def contains_ci(c: Column | str, word: str) -> Column:
    """Case-insensitive containment that folds Cyrillic letters too."""
    return F.lower(_col(c)).contains(word.lower())


def first_rule(c: Column | str, rules: Sequence[tuple[str, str]], default: str = "") -> Column:
    """The result of the first (fragment, result) rule whose fragment occurs in ``c``."""
    c = _col(c)
    expr = None
    for fragment, result in rules:
        cond = c.contains(fragment)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def floor_title(c: Column | str) -> Column:
    """Leftmost 'Этаж <n>' in a raw floor label, kept verbatim; null if none."""
    return F.regexp_substr(_col(c), F.lit(V.FLOOR_PATTERN))


def split_trimmed(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, trim items and drop empty ones, keeping order."""
    parts = F.split(_col(c), "\\" + delimiter if delimiter in ".^$|?*+()[]{}\\" else delimiter)
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")
