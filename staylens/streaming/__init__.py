"""Streaming jobs: file ingestion and reports kept current as events arrive."""

from staylens.streaming.clean_events import (
    read_line_stream,
    start_clean_event_stream,
    streamed_broken_records,
    streamed_clean_events,
    streamed_records,
)
from staylens.streaming.event_files import read_event_file_stream
from staylens.streaming.ingest import ingest_event_files, read_ingested_events, start_event_ingest
from staylens.streaming.reports import (
    latest_reports,
    latest_segment_counts,
    start_report_stream,
    start_segment_counts,
)

__all__ = [
    "ingest_event_files",
    "latest_reports",
    "latest_segment_counts",
    "read_event_file_stream",
    "read_ingested_events",
    "read_line_stream",
    "start_clean_event_stream",
    "start_event_ingest",
    "start_report_stream",
    "start_segment_counts",
    "streamed_broken_records",
    "streamed_clean_events",
    "streamed_records",
]
