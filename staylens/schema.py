"""The event-log data model: the 24-column schema, key lists and report defaults."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The event log in its delivered column order. Every column is nullable and the
# adult count is free text on purpose: it arrives dirty and is parsed on use.
EVENT_SCHEMA = StructType(
    [
        StructField("date_time", StringType()),
        StructField("site_name", IntegerType()),
        StructField("posa_continent", IntegerType()),
        StructField("user_location_country", IntegerType()),
        StructField("user_location_region", IntegerType()),
        StructField("user_location_city", IntegerType()),
        StructField("orig_destination_distance", DoubleType()),
        StructField("user_id", IntegerType()),
        StructField("is_mobile", ByteType()),
        StructField("is_package", IntegerType()),
        StructField("channel", IntegerType()),
        StructField("srch_ci", StringType()),
        StructField("srch_co", StringType()),
        StructField("srch_adults_cnt", StringType()),
        StructField("srch_children_cnt", IntegerType()),
        StructField("srch_rm_cnt", IntegerType()),
        StructField("srch_destination_id", IntegerType()),
        StructField("srch_destination_type_id", IntegerType()),
        StructField("is_booking", ByteType()),
        StructField("cnt", LongType()),
        StructField("hotel_continent", IntegerType()),
        StructField("hotel_country", IntegerType()),
        StructField("hotel_market", IntegerType()),
        StructField("hotel_cluster", IntegerType()),
    ]
)

EVENT_COLUMNS = tuple(field.name for field in EVENT_SCHEMA.fields)

# All 24 columns as text, same names and positions: the untyped view of a file.
EVENT_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_COLUMNS])

# A hotel is identified by where it is; there is no hotel id.
HOTEL_KEY = ("hotel_continent", "hotel_country", "hotel_market")

# Report names and their default number of rows.
COUPLES = "couples"
DOMESTIC = "domestic"
FAMILY = "family"
REPORTS = (COUPLES, DOMESTIC, FAMILY)
DEFAULT_LIMITS = {COUPLES: 3, DOMESTIC: 1, FAMILY: 3}

# Columns of a combined report table (one row per report rank).
REPORT_TABLE_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("rank", IntegerType()),
        StructField("hotel_continent", IntegerType()),
        StructField("hotel_country", IntegerType()),
        StructField("hotel_market", IntegerType()),
        StructField("user_location_country", IntegerType()),
        StructField("count", LongType()),
    ]
)
REPORT_TABLE_COLUMNS = tuple(field.name for field in REPORT_TABLE_SCHEMA.fields)

EVENTS_TABLE = "stay_events"
EVENT_LINES_TABLE = "stay_event_lines"
RUN_REQUESTS_TABLE = "run_requests"
# The newer log: the same columns after a row id and an arrival time.
TRACKED_EVENTS_TABLE = "tracked_events"
