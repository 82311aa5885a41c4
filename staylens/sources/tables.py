"""The columnar tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.schema import EVENT_LINES_TABLE, EVENTS_TABLE, RUN_REQUESTS_TABLE, TRACKED_EVENTS_TABLE


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A lazy scan of one table; Spark prunes its columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, table))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log."""
    return read_table(spark, data_dir, EVENTS_TABLE)


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV files as a table of (file_name, line_no, line)."""
    return read_table(spark, data_dir, EVENT_LINES_TABLE)


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted report jobs and their arguments."""
    return read_table(spark, data_dir, RUN_REQUESTS_TABLE)


def read_tracked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with row ids and arrival times."""
    return read_table(spark, data_dir, TRACKED_EVENTS_TABLE)
