"""Sources: the columnar tables, delivered CSV files and their addresses."""
from staylens.sources.tables import read_event_lines, read_events, read_run_requests, read_tracked_events

__all__ = [
    "read_event_lines",
    "read_events",
    "read_run_requests",
    "read_tracked_events",
]
