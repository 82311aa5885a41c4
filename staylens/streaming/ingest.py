"""Loading delivered CSV files into a typed columnar table, each file exactly once.

The load is a Structured Streaming query from the landing folder to a Parquet
table. Its checkpoint records which files went into which micro-batch, and the
Parquet sink commits each micro-batch once, so a stop at any point followed by
a restart neither loses nor repeats a file, and re-running over a folder with
no new files adds nothing. Run it continuously (``start_event_ingest``) or as an
incremental batch job that takes what has arrived and stops (``ingest_event_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.sources.uri import LOCAL
from staylens.streaming.event_files import read_event_file_stream


def start_event_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    file_system: str = LOCAL,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending typed rows of newly arrived files to the Parquet table ``table``."""
    rows = read_event_file_stream(spark, landing, file_system, max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.outputMode("append").start(table)


def ingest_event_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    file_system: str = LOCAL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every file not yet loaded, wait for it to finish, and return the table."""
    query = start_event_ingest(
        spark, landing, table, checkpoint, file_system, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
    return read_ingested_events(spark, table)


def read_ingested_events(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table; only micro-batches the sink has committed are visible."""
    return spark.read.parquet(table)
