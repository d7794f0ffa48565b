"""Clock-time conformance for export times such as ``8:5``, ``24:00`` or ``25:10:00``.

Each step is a separate function so that table-level cleaning can place the
steps in successive projections and evaluate each intermediate value once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.text import missing_to_null, strip_ws


# Two or three ':'-separated groups of digits.
CLOCK = r"^\d+:\d+(:\d+)?$"

OVERFLOW_RULES = ("wrap", "keep", "null")


def clock_text(raw: Column) -> Column:
    """The trimmed time text, null when missing."""
    return strip_ws(missing_to_null(raw))


def clock_parts(text: Column) -> tuple[Column, Column]:
    """``(ok, parts)``: whether the text is ``H:M`` or ``H:M:S`` digits, and its ``:`` parts."""
    return text.rlike(CLOCK), F.split(text, ":")


def clock_numbers(parts: Column) -> tuple[Column, Column, Column]:
    """``(hour, minute, second)`` of ``clock_parts``; seconds are 0 when absent."""
    hour = F.get(parts, 0).try_cast("bigint")
    minute = F.get(parts, 1).try_cast("int")
    second = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    return hour, minute, second


def _pad2(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def time_from_numbers(ok: Column, hour: Column, minute: Column, second: Column, overflow: str = "wrap") -> Column:
    """``HH:MM:SS`` from the parsed clock numbers, or null.

    Minutes and seconds must be 0-59.  Hours of 24 and more follow
    ``overflow``: ``wrap`` takes them modulo 24 (the flight date is not
    rolled), ``keep`` writes them as exported, ``null`` rejects them.
    """
    if overflow not in OVERFLOW_RULES:
        raise ValueError(f"overflow must be one of {OVERFLOW_RULES}, got {overflow!r}")
    valid = ok & hour.isNotNull() & (minute <= 59) & (second <= 59)
    if overflow == "wrap":
        hour_text = _pad2(F.pmod(hour, F.lit(24)))
    elif overflow == "null":
        valid = valid & (hour <= 23)
        hour_text = _pad2(hour)
    else:
        hour_text = F.when(hour < 10, _pad2(hour)).otherwise(hour.cast("string"))
    return F.when(valid, F.concat_ws(":", hour_text, _pad2(minute), _pad2(second)))


def time_from_parts(ok: Column, parts: Column, overflow: str = "wrap") -> Column:
    """``HH:MM:SS`` from ``clock_parts``, or null (see ``time_from_numbers``)."""
    return time_from_numbers(ok, *clock_numbers(parts), overflow=overflow)


def conform_time(raw: Column, overflow: str = "wrap") -> Column:
    """Write a raw ``H:M`` or ``H:M:S`` time as ``HH:MM:SS``, or null (see ``time_from_parts``)."""
    ok, parts = clock_parts(clock_text(raw))
    return time_from_parts(ok, parts, overflow)


def raw_hour(raw: Column) -> Column:
    """Integer text before the first ``:`` of a raw time, white space allowed; else null."""
    head = F.substring_index(raw, ":", 1)
    return F.when(raw.contains(":") & head.rlike(r"^\s*\d+\s*$"), strip_ws(head).try_cast("bigint"))


def clock_hour(hhmmss: Column) -> Column:
    """Hour of a conformed ``HH:MM:SS`` time."""
    return F.substring_index(hhmmss, ":", 1).try_cast("int")
