"""The folders of test tables, DuckDB over them, and rows in a form that compares."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb

TABLES = ["departures", "export_lines", "export_files", "carrier_ref", "airport_ref"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(rows):
    """Rows as sorted tuples with floats rounded, for bag comparison."""
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(out, key=repr)
