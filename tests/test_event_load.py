"""Loading delivered lines, against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import csv
import re
from collections import Counter
from datetime import datetime

import pytest

from staylens.plans.event_load import broken_records, clean_events, load_clean_events, loaded_records
from staylens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from tests.conftest import data_root
from tests.test_delivery_checks import fits, grouped_lines

HEADER = ",".join(EVENT_COLUMNS)
TYPES = [f.dataType.simpleString() for f in EVENT_SCHEMA.fields]


def exact_time(text: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return False
    try:
        return bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return False


def convert(text: str, type_name: str):
    if text == "":
        return None
    return text if type_name == "string" else float(text) if type_name == "double" else int(text)


def expected_records(files: dict[str, list[str]]) -> Counter:
    rows, seen = Counter(), set()
    for name in sorted(files):
        if tuple(files[name]) in seen:
            continue
        seen.add(tuple(files[name]))
        for number, line in enumerate(files[name], 1):
            if line.strip(" ") == "" or line.removeprefix("\ufeff") == HEADER:
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(TYPES):
                reason = "field_count"
            elif any(f != "" and not fits(f, t) for f, t in zip(fields, TYPES)):
                reason = "bad_value"
            else:
                reason = None if exact_time(fields[0]) else "bad_time"
            values = [None] * len(TYPES) if reason else [convert(f, t) for f, t in zip(fields, TYPES)]
            rows[name, number, reason, *values] += 1
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_records_match_a_python_reading(spark, scratch, folder):
    path = f"{data_root()}/{folder}/stay_event_lines.parquet"
    load_clean_events(spark.read.parquet(path), f"{scratch}/loaded")
    assert Counter(tuple(r) for r in loaded_records(spark, f"{scratch}/loaded").collect()) == expected_records(grouped_lines(path))


def test_broken_records_are_kept_apart_with_their_text(spark, scratch):
    # Made-up delivered lines for the test.
    good = "2014-01-01 10:00:00,2" + "," * 22
    lines = ["\ufeff" + HEADER, good, good + ",", "2014-01-01 10:00:00,x" + "," * 22, "2014-02-30 10:00:00" + "," * 23, "  ", HEADER]
    rows = [(name, i, line) for name in ("a.csv", "b.csv") for i, line in enumerate(lines, 1)]
    load_clean_events(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{scratch}/loaded")
    assert [(r.file_name, r.line_no, r.site_name) for r in clean_events(spark, f"{scratch}/loaded").collect()] == [("a.csv", 2, 2)]
    broken = broken_records(spark, f"{scratch}/loaded").orderBy("line_no").collect()
    assert [tuple(r) for r in broken] == [
        ("a.csv", i, lines[i - 1], reason) for i, reason in ((3, "field_count"), (4, "bad_value"), (5, "bad_time"))
    ]


def test_an_empty_delivery_gives_empty_tables(spark, scratch):
    load_clean_events(spark.createDataFrame([], "file_name string, line_no long, line string"), f"{scratch}/loaded")
    assert clean_events(spark, f"{scratch}/loaded").isEmpty() and broken_records(spark, f"{scratch}/loaded").isEmpty()
