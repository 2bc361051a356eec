"""Text expressions and table helpers that the corpus operators share.

White space is ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return) and case folding touches A-Z only, so a text is cut in
the same words whatever its language and whichever engine reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys.sources.sinks import run_folder, write_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
_WHITE_RUN = r"[\x20\x09-\x0D]+"


def ascii_lower(c: Column) -> Column:
    """``c`` with A-Z lower-cased and everything else untouched."""
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def words(c: Column) -> Column:
    """Maximal runs of characters other than white space; none for null."""
    return F.filter(F.split(F.coalesce(c, F.lit("")), _WHITE_RUN), lambda w: w != "")


def lines(c: Column) -> Column:
    """The text cut at line feeds; null counts as one empty line."""
    return F.split(F.coalesce(c, F.lit("")), "\n")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A column computed in an earlier step may be put back wherever a later step
    or a pushed-down filter mentions it, even inside a function over array
    elements; a bound value is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Steps that use a result several times start from these files, so it is
    neither computed again nor lost with an executor.
    """
    spark = df.sparkSession
    folder = run_folder(spark, None, name)
    write_table(df, folder)
    return spark.read.schema(df.schema).parquet(folder)

