"""Column names, export header names and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Export header names, in the carriers' export order, mapped to the text
# columns of a landed departures row.
EXPORT_HEADER_TO_FIELD = {
    "Carrier Code": "carrier_code",
    "Date (MM/DD/YYYY)": "date_text",
    "Flight Number": "flight_number",
    "Tail Number": "tail_number",
    "Destination Airport": "destination_airport",
    "Scheduled departure time": "scheduled_departure",
    "Actual departure time": "actual_departure",
    "Scheduled elapsed time (Minutes)": "scheduled_elapsed",
    "Actual elapsed time (Minutes)": "actual_elapsed",
    "Departure delay (Minutes)": "departure_delay",
    "Wheels-off time": "wheels_off",
    "Taxi-Out time (Minutes)": "taxi_out",
    "Delay Carrier (Minutes)": "delay_carrier",
    "Delay Weather (Minutes)": "delay_weather",
    "Delay National Aviation System (Minutes)": "delay_nas",
    "Delay Security (Minutes)": "delay_security",
    "Delay Late Aircraft Arrival (Minutes)": "delay_late_aircraft",
}

# The 17 raw text fields of a flight, in export order.
RAW_FIELDS = list(EXPORT_HEADER_TO_FIELD.values())

# Raw numeric text field -> clean integer column, in clean column order.
NUMERIC_FIELDS = {
    "flight_number": "flight_number",
    "scheduled_elapsed": "scheduled_elapsed_minutes",
    "actual_elapsed": "actual_elapsed_minutes",
    "departure_delay": "departure_delay_minutes",
    "taxi_out": "taxi_out_minutes",
    "delay_carrier": "carrier_delay_minutes",
    "delay_weather": "weather_delay_minutes",
    "delay_nas": "nas_delay_minutes",
    "delay_security": "security_delay_minutes",
    "delay_late_aircraft": "late_aircraft_delay_minutes",
}

# Raw clock-time text field -> clean HH:MM:SS column.
TIME_FIELDS = {
    "scheduled_departure": "scheduled_departure_time",
    "actual_departure": "actual_departure_time",
    "wheels_off": "wheels_off_time",
}

# The 19 clean flight columns in staging / load-file order.
CLEAN_SCHEMA = StructType(
    [
        StructField("carrier_code", StringType()),
        StructField("flight_date", DateType()),
        StructField("flight_number", IntegerType()),
        StructField("tail_number", StringType()),
        StructField("origin_airport", StringType()),
        StructField("destination_airport", StringType()),
        StructField("scheduled_departure_time", StringType()),
        StructField("actual_departure_time", StringType()),
        StructField("scheduled_elapsed_minutes", IntegerType()),
        StructField("actual_elapsed_minutes", IntegerType()),
        StructField("departure_delay_minutes", IntegerType()),
        StructField("wheels_off_time", StringType()),
        StructField("taxi_out_minutes", IntegerType()),
        StructField("carrier_delay_minutes", IntegerType()),
        StructField("weather_delay_minutes", IntegerType()),
        StructField("nas_delay_minutes", IntegerType()),
        StructField("security_delay_minutes", IntegerType()),
        StructField("late_aircraft_delay_minutes", IntegerType()),
        StructField("is_cancelled", IntegerType()),
    ]
)
CLEAN_COLUMNS = CLEAN_SCHEMA.names

# Fact table: surrogate id, landing id, the clean columns, two derived columns.
FACT_COLUMNS = ["flight_id", "record_id", *CLEAN_COLUMNS, "departure_hour", "flight_month"]

# Columns the published fact requires to be non-null.
FACT_REQUIRED = [
    "carrier_code",
    "flight_date",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_time",
    "scheduled_elapsed_minutes",
    "is_cancelled",
]

DEPARTURES_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampType()),
        *[StructField(name, StringType()) for name in RAW_FIELDS],
    ]
)

# Five delay-cause columns with the short names the cause reports use.
CAUSES = {
    "carrier": "carrier_delay_minutes",
    "late_aircraft": "late_aircraft_delay_minutes",
    "nas": "nas_delay_minutes",
    "weather": "weather_delay_minutes",
    "security": "security_delay_minutes",
}

# Calendar covered by the date dimension (both ends included).
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2026-02-28"

# A flight departing this many minutes late or more is not on time.
ON_TIME_THRESHOLD_MIN = 15
