"""Reference SQL (DuckDB dialect) for the positional load file, used to test the Spark jobs."""

from __future__ import annotations

from flightmart.operators.clean_sql import CLEAN_DEPARTURES_SQL
from flightmart.schemas import CLEAN_SCHEMA


def _field(name: str, type_name: str) -> str:
    if type_name == "date":
        text = f"strftime({name}, '%Y-%m-%d')"
    elif type_name == "string":
        text = name
    else:
        text = f"CAST({name} AS VARCHAR)"
    quoted = f"'\"' || replace({text}, '\"', '\"\"') || '\"'"
    return (
        f"(CASE WHEN {name} IS NULL THEN '' WHEN contains({text}, ',') OR contains({text}, '\"') "
        f"OR {text} = '' THEN {quoted} ELSE {text} END)"
    )


# One text line per clean flight: the 19 staging columns, comma separated.
EXPORT_LOAD_CSV_SQL = (
    "SELECT "
    + " || ',' || ".join(_field(f.name, f.dataType.simpleString()) for f in CLEAN_SCHEMA.fields)
    + f" AS line FROM ({CLEAN_DEPARTURES_SQL}) c"
)

# Loading the file back gives the clean flights without their landing id.
LOAD_STAGING_SQL = f"SELECT * EXCLUDE (record_id) FROM ({CLEAN_DEPARTURES_SQL}) c"
