"""Flight-date parsing and date-format classification for mixed exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.text import missing_to_null, strip_ws

# Month-first and year-first date text, after '-' is read as '/'.
MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"
YEAR_FIRST = r"^\d{4}/\d{1,2}/\d{1,2}$"



def date_text(raw: Column) -> Column:
    """The date text trimmed, with every ``-`` read as ``/``; null when missing."""
    return F.translate(strip_ws(missing_to_null(raw)), "-", "/")


def date_from_text(s: Column, year_first: bool = True) -> Column:
    """Date of ``M/D/YYYY`` or ``YYYY/M/D`` text from ``date_text``; null when impossible.

    A four-digit leading year is unambiguous, so year-first text is accepted
    next to month-first text; ``year_first=False`` reads month-first text only,
    as a strict single-format load would.  Dates that do not exist
    (``02/30/2022``) give null.
    """
    parsed = F.when(s.rlike(MONTH_FIRST), F.try_to_date(s, "M/d/yyyy"))
    if year_first:
        parsed = parsed.when(s.rlike(YEAR_FIRST), F.try_to_date(s, "yyyy/M/d"))
    return parsed.cast("date")


def parse_flight_date(raw: Column, year_first: bool = True) -> Column:
    """Parse ``M/D/YYYY``, ``M-D-YYYY``, ``YYYY-M-D`` or ``YYYY/M/D`` text to a date."""
    return date_from_text(date_text(raw), year_first)


def date_parse_failed(raw: Column, year_first: bool = True) -> Column:
    """True when the date text is present but gives no date."""
    return missing_to_null(raw).isNotNull() & parse_flight_date(raw, year_first).isNull()


def date_text_format(raw: Column) -> Column:
    """Class of the trimmed date text: slash, dash, iso, missing or other."""
    s = strip_ws(raw)
    return (
        F.when(missing_to_null(raw).isNull(), F.lit("missing"))
        .when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.lit("slash"))
        .when(s.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), F.lit("dash"))
        .when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
