"""Raw export files as text lines: header detection and binding fields by header name.

Files are given as one row per line (``file_name``, ``line_no``, ``line``).
A file's preamble is skipped by locating its header line with one grouped
aggregation; records are then split as CSV, however many fields they have, and
bound to columns through the header's own field order, so files with quoted,
reordered or missing headers land in one table without collecting anything
per file to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.text import missing_to_null
from flightmart.operators.util import broadcast_if_small
from flightmart.schemas import EXPORT_HEADER_TO_FIELD, RAW_FIELDS
from flightmart.session import stored

# Files whose parsed headers are shipped to every task; beyond it the records
# join their headers through a shuffle on the file name.
HEADER_BROADCAST_MAX_FILES = 200_000

# A field and the comma before it: quoted, with quotes inside doubled, or up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def without_cr(line: Column) -> Column:
    """The line without a trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, "\r$", "")


def is_header(line: Column) -> Column:
    """A header starts with ``Carrier Code`` (optionally quoted) or contains ``Carrier Code,Date``."""
    return line.startswith("Carrier Code") | line.startswith('"Carrier Code') | line.contains("Carrier Code,Date")


def detect_header(export_lines: DataFrame) -> DataFrame:
    """``file_name``, ``header_line_no`` (null when a file has no header line)."""
    line = without_cr(F.col("line"))
    return export_lines.groupBy("file_name").agg(
        F.min(F.when(is_header(line), F.col("line_no"))).alias("header_line_no")
    )


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line in order, quotes kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquoted(field: Column) -> Column:
    """The value of a field: without the quotes around it, doubled quotes inside as one."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when((F.length(field) >= 2) & field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def file_headers(export_lines: DataFrame) -> DataFrame:
    """Per file with a header: ``header_file``, its line number and where each export column stands.

    Stored once, as a few numbers a file: the lines are searched a single time, whatever reads it.
    """
    line = without_cr(F.col("line"))
    first = F.min_by(F.struct(F.col("line_no").alias("no"), line.alias("text")), F.col("line_no"))
    found = export_lines.filter(is_header(line)).groupBy("file_name").agg(first.alias("_h"))
    names = found.select(
        F.col("file_name").alias("header_file"),
        F.col("_h.no").alias("header_no"),
        F.transform(csv_fields(F.col("_h.text")), unquoted).alias("_names"),
    )
    # 1-based position of each export column in this file's header (0 when absent).
    positions = [
        F.array_position(F.col("_names"), F.lit(header)).cast("int").alias(f"_pos_{field}")
        for header, field in EXPORT_HEADER_TO_FIELD.items()
    ]
    return stored(names.select("header_file", "header_no", *positions), "export_headers")


def files_without_header(export_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Names of the files that have no row in ``headers`` (they yield no records)."""
    known = headers.select(F.col("header_file").alias("file_name"))
    return export_lines.select("file_name").distinct().join(known, "file_name", "left_anti")


def read_raw_exports(export_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Records after each file's header as the 17 raw text fields, bound by header name.

    One row per later non-blank line, repeats included, keyed by ``file_name``
    and ``line_no``.  Missing-value tokens become null; other values are kept
    exactly.  A short record is padded with nulls, a long one is read to its
    end.  Quoted fields holding line breaks are not supported, as records are
    single lines.  ``headers`` takes the result of ``file_headers`` where the
    caller has it.
    """
    if headers is None:
        headers = file_headers(export_lines)
    # About 100 bytes per file (line number and column positions): broadcast up to ~20 MB.
    small = broadcast_if_small(headers, HEADER_BROADCAST_MAX_FILES)
    line = without_cr(F.col("line"))
    body = export_lines.join(
        small, (F.col("file_name") == F.col("header_file")) & (F.col("line_no") > F.col("header_no")), "inner"
    ).filter(~line.rlike(r"^\s*$"))
    # Split each line once, in a projection of its own, so that it is not split again per field.
    positions = [f"_pos_{field}" for field in EXPORT_HEADER_TO_FIELD.values()]
    split = body.select("file_name", "line_no", csv_fields(line).alias("_fields"), *positions)
    # Each step in a projection of its own: its value is used several times by the next.
    found = [F.when(F.col(p) > 0, F.try_element_at(F.col("_fields"), F.col(p))).alias(p[len("_pos_") :]) for p in positions]
    values = split.select("file_name", "line_no", *found)
    plain = values.select("file_name", "line_no", *[unquoted(F.col(c)).alias(c) for c in RAW_FIELDS])
    return plain.select("file_name", "line_no", *[missing_to_null(F.col(c)).alias(c) for c in RAW_FIELDS])
