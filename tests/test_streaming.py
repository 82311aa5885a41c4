"""Incremental ingestion and report streams: each file once, across restarts."""

from __future__ import annotations

import os

from staylens.plans.reports import all_reports
from staylens.schema import EVENT_COLUMNS
from staylens.streaming import (
    ingest_event_files,
)

HEADER = ",".join(EVENT_COLUMNS)


def record(continent, country, market, user_country, adults, children, booked):
    values = dict.fromkeys(EVENT_COLUMNS, "")
    values.update(
        date_time="2014-01-01 10:00:00",
        hotel_continent=str(continent),
        hotel_country=str(country),
        hotel_market=str(market),
        user_location_country=str(user_country),
        srch_adults_cnt=adults,
        srch_children_cnt=str(children),
        is_booking=str(booked),
    )
    return ",".join(values[c] for c in EVENT_COLUMNS)


def drop_file(landing, name, records):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write("\n".join([HEADER, *records]) + "\n")


# Made-up delivered files for the test.
FIRST = {
    "drop/2014-01-01/a.csv": [record(1, 10, 100, 10, "2", 0, 1), record(1, 10, 100, 10, "2", 1, 0)],
    "drop/2014-01-02/b.csv": [record(2, 20, 200, 20, "2", 2, 0), "", record(2, 20, 200, 30, "two", 0, 1)],
}
SECOND = {"drop/2014-01-03/c.csv": [record(1, 10, 100, 10, "2.0", 0, 1)]}


def test_ingest_loads_each_file_once_across_runs(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))
    for name, lines in FIRST.items():
        drop_file(landing, name, lines)
    first = ingest_event_files(spark, landing, table, checkpoint, max_files_per_trigger=1)
    assert first.count() == 4
    for name, lines in SECOND.items():
        drop_file(landing, name, lines)
    second = ingest_event_files(spark, landing, table, checkpoint)
    again = ingest_event_files(spark, landing, table, checkpoint)
    by_file = {r["source_file"]: r["count"] for r in again.groupBy("source_file").count().collect()}
    assert second.count() == again.count() == 5
    assert by_file == {"drop/2014-01-01/a.csv": 2, "drop/2014-01-02/b.csv": 2, "drop/2014-01-03/c.csv": 1}
