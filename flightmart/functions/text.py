"""Text helpers: the exporters' missing-value tokens and white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the exports use for "no value" (compared exactly, case included).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "nan", "NaN", "NULL", "null", "None"]

# White-space characters trimmed from field values: space, tab, LF, CR, FF, VT.
WHITESPACE = " \t\n\r\f\u000b"


def missing_to_null(c: Column) -> Column:
    """The field, or null when it is empty or one of the missing-value tokens."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs included, unlike a plain ``trim``)."""
    return F.trim(c, F.lit(WHITESPACE))
