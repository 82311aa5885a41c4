"""Reports kept current while events stream in.

Per micro-batch, the batch's per-hotel segment counts are added to a keyed count
table (a new snapshot per batch), and the three reports are re-ranked from that
table and written as a report snapshot. Both writes are keyed by the batch id,
so a replayed batch rewrites the same snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from staylens.plans.reports import SEGMENT_MEASURES, hotel_segment_counts, reports_from_segment_counts
from staylens.schema import EVENT_SCHEMA, HOTEL_KEY, REPORT_TABLE_SCHEMA
from staylens.streaming.snapshots import SnapshotTable, add_counts

SEGMENT_COUNTS_SCHEMA = StructType(
    [EVENT_SCHEMA[name] for name in HOTEL_KEY]
    + [StructField(name, LongType()) for name in SEGMENT_MEASURES.values()]
)


def segment_count_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/segment_counts", SEGMENT_COUNTS_SCHEMA)


def report_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/reports", REPORT_TABLE_SCHEMA)


def _start(events: DataFrame, checkpoint: str, handler, available_now: bool, processing_time: str | None):
    writer = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_segment_counts(
    events: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-hotel segment counts current in a keyed table under ``output``.

    ``events`` is a streaming DataFrame of typed event rows.
    """
    spark = events.sparkSession
    counts = segment_count_table(spark, output)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        delta = hotel_segment_counts(batch)
        counts.write(add_counts(counts.read(batch_id - 1), delta, HOTEL_KEY), batch_id)

    return _start(events, checkpoint, upsert, available_now, processing_time)


def start_report_stream(
    events: DataFrame,
    output: str,
    checkpoint: str,
    limits: Mapping[str, int] | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the segment counts and the three reports current under ``output``."""
    spark = events.sparkSession
    counts = segment_count_table(spark, output)
    ranked = report_table(spark, output)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        delta = hotel_segment_counts(batch)
        counts.write(add_counts(counts.read(batch_id - 1), delta, HOTEL_KEY), batch_id)
        ranked.write(reports_from_segment_counts(counts.read(batch_id), limits), batch_id)

    return _start(events, checkpoint, refresh, available_now, processing_time)


def latest_segment_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current per-hotel segment counts; keys whose measures are all zero never appear."""
    return segment_count_table(spark, output).latest()


def latest_reports(spark: SparkSession, output: str) -> DataFrame:
    """The current three-report table."""
    return report_table(spark, output).latest()
