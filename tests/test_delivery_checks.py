"""File checks on delivered lines, against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import csv
import re

import duckdb
import pytest

from staylens.plans.delivery_checks import csv_line_quality, duplicate_files
from staylens.schema import EVENT_SCHEMA

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
RANGES = {"tinyint": 2**7, "int": 2**31, "bigint": 2**63}


def fits(text: str, type_name: str) -> bool:
    if type_name == "string":
        return True
    if type_name == "double":
        return DECIMAL.fullmatch(text) is not None
    if INTEGER.fullmatch(text) is None:
        return False
    bound = RANGES[type_name]
    return -bound <= int(text) < bound


def expected_quality(lines_by_file):
    types = [f.dataType.simpleString() for f in EVENT_SCHEMA.fields]
    result = {}
    for name, lines in lines_by_file.items():
        blank = [line.strip(" ") == "" for line in lines]
        records = [line for line, b in zip(lines, blank) if not b][1:]
        short = long = bad = 0
        for line in records:
            fields = next(csv.reader([line]))
            short += len(fields) < 24
            long += len(fields) > 24
            bad += sum(1 for text, t in zip(fields[:24], types) if text != "" and not fits(text, t))
        header = int(not all(blank))
        result[name] = (len(lines), sum(blank), header, len(records), short, long, bad)
    return result


def grouped_lines(path):
    rows = duckdb.sql(f"SELECT file_name, line FROM '{path}' ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_quality_matches_a_python_reading(spark, folder):
    from tests.conftest import data_root

    path = f"{data_root()}/{folder}/stay_event_lines.parquet"
    got = {r["file_name"]: tuple(r)[1:] for r in csv_line_quality(spark.read.parquet(path)).collect()}
    assert got == expected_quality(grouped_lines(path))


def test_duplicates_need_identical_lines_in_order(spark):
    # Made-up delivered lines for the test.
    files = {
        "a.csv": ["h", "1", "2"],
        "b.csv": ["h", "1", "2"],
        "c.csv": ["h", "1", "2", ""],
        "d.csv": ["h", "2", "1"],
        "e.csv": ["h", "1", "2"],
        "f.csv": ["h", "1", "2 "],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in duplicate_files(lines).collect())
    assert got == [("b.csv", "a.csv", 3), ("e.csv", "a.csv", 3)]
