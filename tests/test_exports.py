"""Raw export files: header detection, binding by header name, and ingestion."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from flightmart.functions.text import MISSING_TOKENS
from flightmart.plans.ingest import ingest_exports
from flightmart.schemas import EXPORT_HEADER_TO_FIELD, RAW_FIELDS
from flightmart.sources.exports import detect_header, file_headers, files_without_header, read_raw_exports
from flightmart.sources.tables import read_table

from table_data import data_dir

HEADER = list(EXPORT_HEADER_TO_FIELD)


def brute_force_records(lines):
    """Plain-Python reading of export lines, one file at a time, for comparison."""
    by_file = {}
    for f, no, line in lines:
        by_file.setdefault(f, []).append((no, line[:-1] if line.endswith("\r") else line))
    out = []
    for f, rows in by_file.items():
        rows.sort()
        head = next(
            ((no, l) for no, l in rows
             if l.startswith("Carrier Code") or l.startswith('"Carrier Code') or "Carrier Code,Date" in l),
            None,
        )
        if head is None:
            continue
        names = next(csv.reader([head[1]]))
        for no, l in rows:
            if no <= head[0] or not l.strip():
                continue
            fields = next(csv.reader([l]))
            rec = {}
            for h, name in EXPORT_HEADER_TO_FIELD.items():
                v = fields[names.index(h)] if h in names and names.index(h) < len(fields) else None
                rec[name] = None if v is None or v in MISSING_TOKENS else v
            out.append((f, no, *[rec[n] for n in RAW_FIELDS]))
    return sorted(out, key=repr)


def test_read_raw_exports_matches_plain_python(spark):
    for folder in ("odd", "sf0.001"):
        lines = read_table(spark, data_dir(folder), "export_lines")
        got = sorted((tuple(r) for r in read_raw_exports(lines).collect()), key=repr)
        assert got == brute_force_records([tuple(r) for r in lines.collect()])


def _lines(spark, files):
    # Made-up export files for the test: preambles, quoting, column orders and damage.
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _record(**over):
    base = {
        "Carrier Code": "KV", "Date (MM/DD/YYYY)": "01/15/2022", "Flight Number": "100", "Tail Number": "N1",
        "Destination Airport": "SLK", "Scheduled departure time": "08:00", "Actual departure time": "08:00",
        "Scheduled elapsed time (Minutes)": "120", "Actual elapsed time (Minutes)": "118",
        "Departure delay (Minutes)": "0", "Wheels-off time": "08:15", "Taxi-Out time (Minutes)": "15",
        "Delay Carrier (Minutes)": "0", "Delay Weather (Minutes)": "0",
        "Delay National Aviation System (Minutes)": "0", "Delay Security (Minutes)": "0",
        "Delay Late Aircraft Arrival (Minutes)": "0",
    }
    base.update(over)
    return base


def _csv(values, quote=False):
    return ",".join(f'"{v}"' if quote else v for v in values)


def edge_case_file():
    """Preamble, header and 14 data lines with known outcomes (made up for the test)."""
    rows = [
        _record(),
        _record(**{"Date (MM/DD/YYYY)": "07-04-2023", "Departure delay (Minutes)": "14"}),
        _record(**{"Date (MM/DD/YYYY)": "1/5/2022", "Departure delay (Minutes)": "15", "Delay Carrier (Minutes)": "15"}),
        _record(**{"Date (MM/DD/YYYY)": "2022-10-01", "Departure delay (Minutes)": "-4"}),
        _record(**{"Date (MM/DD/YYYY)": "02/30/2022"}),
        _record(**{"Date (MM/DD/YYYY)": ""}),
        _record(**{"Flight Number": "abc"}),
        _record(**{"Destination Airport": ""}),
        _record(**{"Tail Number": "", "Actual departure time": "00:00", "Actual elapsed time (Minutes)": "0",
                   "Wheels-off time": "00:00", "Taxi-Out time (Minutes)": "0"}),
        _record(**{"Actual elapsed time (Minutes)": "0", "Wheels-off time": "24:00"}),
        _record(**{"Wheels-off time": "00:00"}),
        _record(**{"Departure delay (Minutes)": ""}),
        _record(**{"Scheduled departure time": "23:00", "Actual departure time": "24:00", "Wheels-off time": "25:10",
                   "Departure delay (Minutes)": "60", "Delay Late Aircraft Arrival (Minutes)": "60"}),
    ]
    preamble = ["Departure Statistics Export", "Generated 2024-01-01", "", "Filter: origin SLK", "x", "Rows follow"]
    lines = preamble + [_csv(HEADER)] + [_csv([r[h] for h in HEADER]) for r in rows] + ["Total rows: 13"]
    return lines


def test_edge_case_file_report(spark, scratch):
    lines = _lines(spark, {"slk_kv_202201_b1.csv": edge_case_file()})
    files = spark.createDataFrame([], "file_name string, origin_airport string")
    assert detect_header(lines).collect()[0]["header_line_no"] == 7
    result = ingest_exports(lines, files, scratch)
    report = result.report.collect()[0].asDict()
    assert report == {"file": "slk_kv_202201_b1.csv", "origin": "SLK", "has_header": True, "raw_rows": 14, "date_parse_failures": 1,
                      "rows_dropped": 5, "clean_rows": 9, "cancellations": 1}
    flights = {r["line_no"]: r for r in result.flights.collect()}
    assert flights[17]["is_cancelled"] == 0 and flights[17]["wheels_off_time"] == "00:00:00"
    assert flights[20]["actual_departure_time"] == "00:00:00" and flights[20]["wheels_off_time"] == "01:10:00"
    assert str(flights[11]["flight_date"]) == "2022-10-01"


def test_layouts_bind_by_name(spark, scratch):
    reordered = HEADER[:1] + HEADER[1:][::-1]
    rec = _record(**{"Carrier Code": " kv", "Tail Number": "N2"})
    files = {
        "aaa_kv_202201_b1.csv": ["Carrier Code,Date (MM/DD/YYYY)," + ",".join(HEADER[2:]),
                                 _csv([rec[h] for h in HEADER])],
        # CRLF line ends, quoted header and fields, a comma inside a quoted field.
        "bbb_kv_202201_b2.csv": ["pre\r", "\r", _csv(HEADER, quote=True) + "\r",
                                 _csv([rec[h] if h != "Tail Number" else "N,3" for h in HEADER], quote=True) + "\r"],
        "ccc_kv_202201_b3.csv": ["preamble", _csv(reordered), _csv([rec[h] for h in reordered]), "", "  ",
                                 "KV,01/16/2022"],
        "ddd_kv_202201_b4.csv": ["no header here", _csv([rec[h] for h in HEADER])],
    }
    lines = _lines(spark, files)
    got = {(r["file_name"], r["line_no"]): r for r in read_raw_exports(lines).collect()}
    assert set(got) == {("aaa_kv_202201_b1.csv", 2), ("bbb_kv_202201_b2.csv", 4), ("ccc_kv_202201_b3.csv", 3),
                        ("ccc_kv_202201_b3.csv", 6)}
    assert got[("aaa_kv_202201_b1.csv", 2)]["carrier_code"] == " kv"
    assert got[("bbb_kv_202201_b2.csv", 4)]["tail_number"] == "N,3"
    assert got[("bbb_kv_202201_b2.csv", 4)]["delay_late_aircraft"] == "0"
    assert got[("ccc_kv_202201_b3.csv", 3)]["destination_airport"] == "SLK"
    short = got[("ccc_kv_202201_b3.csv", 6)]
    assert short["delay_late_aircraft"] == "01/16/2022" and short["date_text"] is None
    assert [r[0] for r in files_without_header(lines, file_headers(lines)).collect()] == ["ddd_kv_202201_b4.csv"]


def test_wide_files_bind_every_column(spark):
    # Made-up file for the test: the known columns scattered among 34 others, one value with quotes inside.
    known = _record(**{"Tail Number": 'N""4'})
    names = [n for h in HEADER for n in (h, f"Extra before {h}", f"Extra after {h}")]
    line = ",".join(f'"{known[n]}"' if n in known else "-" for n in names)
    row = read_raw_exports(_lines(spark, {"slk_kv_202201_b9.csv": [",".join(names), line]})).first()
    assert {f: row[f] for f in RAW_FIELDS} == {
        field: known[header].replace('""', '"') for header, field in EXPORT_HEADER_TO_FIELD.items()
    }


def test_ingest_laws_on_tables(spark, scratch):
    base = data_dir("odd")
    lines = read_table(spark, base, "export_lines")
    result = ingest_exports(lines, read_table(spark, base, "export_files"), scratch)
    totals = result.report.agg(*[F.sum(c) for c in ("raw_rows", "rows_dropped", "clean_rows")]).collect()[0]
    assert totals[0] == totals[1] + totals[2]
    assert totals[2] == result.flights.count()
    assert totals[0] == read_raw_exports(lines).count()
    keys = result.flights.groupBy("file_name", "line_no").count().filter("count > 1").count()
    assert keys == 0
