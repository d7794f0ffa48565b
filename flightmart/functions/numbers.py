"""Whole-number coercion of the exports' numeric text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.text import missing_to_null, strip_ws

# A decimal number whose fractional digits are all zero, white space around it allowed.
WHOLE_NUMBER = r"^\s*[+-]?(\d+(\.0*)?|\.0+)\s*$"


def whole_number_parts(raw: Column) -> tuple[Column, Column]:
    """``(ok, head)``: whether the text is a whole decimal number, and its text before any ``.``."""
    text = missing_to_null(raw)
    return text.rlike(WHOLE_NUMBER), F.substring_index(strip_ws(text), ".", 1)


def whole_int_from_parts(ok: Column, head: Column) -> Column:
    """Integer value from ``whole_number_parts``; null when not whole or outside the int range.

    The digits are cast directly, never through a double, so no precision is lost.
    """
    value = F.when(head.isin("", "+", "-"), F.lit(0)).otherwise(head.try_cast("int"))
    return F.when(ok, value).cast("int")


def to_whole_int(raw: Column) -> Column:
    """Integer value of a numeric text field, or null.

    ``12``, `` 7``, ``12.0`` and ``-4.`` give their value; ``12.5``, ``abc``,
    missing tokens and values outside the int range give null.
    """
    ok, head = whole_number_parts(raw)
    return whole_int_from_parts(ok, head)
