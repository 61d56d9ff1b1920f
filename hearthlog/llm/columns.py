"""Column helpers for text that stays inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as inside a regular expression's brackets.
BLANK = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often body uses it,
    also inside the functions that body passes to transform or filter."""
    return F.transform(F.array(value), body)[0]


def blank_words(text: Column) -> Column:
    """The runs of anything but ASCII white space; none for a null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), f"[{BLANK}]+"), "")


def unused(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
