"""Values, quoting and file names of delivered CSV files; all content is made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from staylens.plans.delivery_checks import csv_line_quality
from staylens.plans.models import booking_propensity
from staylens.schema import EVENT_SCHEMA
from staylens.streaming import ingest_event_files


def test_source_file_is_the_name_as_given(spark, tmp_path):
    folder = tmp_path / "landing" / "drop a"
    folder.mkdir(parents=True)
    for name in ("é 1.csv", "1+1%20.csv"):
        (folder / name).write_text("header\n2014-01-01 00:00:00,1\n")
    table = ingest_event_files(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert {r.source_file for r in table.collect()} == {"drop a/é 1.csv", "drop a/1+1%20.csv"}


def _events(spark, *rows):
    filled = [[row.get(field.name) for field in EVENT_SCHEMA] for row in rows]
    return spark.createDataFrame(filled, EVENT_SCHEMA)


def test_an_impossible_date_does_not_stop_the_booking_model(spark):
    dates = ["2014-02-30", "2014-03-01", "2014-10-01", "2014-10-02"]
    rows = [{"date_time": d, "srch_ci": "2014-12-01", "is_booking": i % 2} for i, d in enumerate(dates)]
    result = booking_propensity(_events(spark, *rows)).first()
    assert (result.train_rows, result.test_rows) == (2, 2)
