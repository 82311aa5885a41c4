"""The CSV reader, file-system addresses and the report job's argument checks."""

from __future__ import annotations

import os

import pytest

from staylens.plans.report_job import run_reports
from staylens.sources import read_events

# Made-up CSV lines for the test, one per reader rule.
READER_LINES = ["b,a,c", "1,2,x", "bad,3,y", "4", "5,6,z,extra", ",,", '7,8,"p,q"', "", '9,9,""']


@pytest.fixture
def reader_file(scratch):
    path = os.path.join(scratch, "cases.csv")
    with open(path, "w") as handle:
        handle.write("\n".join(READER_LINES) + "\n")
    return path


def test_report_job_prints_three_reports_in_order(spark, sf0001, scratch, capsys):
    target = os.path.join(scratch, "events_csv")
    read_events(spark, sf0001).write.option("header", True).csv(target)
    result = run_reports(spark, target, "local")
    printed = capsys.readouterr().out
    assert printed.index("couples:") < printed.index("domestic:") < printed.index("family:")
    assert [r["report"] for r in result.collect()] == ["couples"] * 3 + ["domestic"] + ["family"] * 3
    only = run_reports(spark, target, "local", report="domestic", limit=2, echo=False)
    assert [r["report"] for r in only.collect()] == ["domestic", "domestic"]


@pytest.mark.parametrize("path", [None, ""])
def test_report_job_needs_a_path(spark, path):
    with pytest.raises(ValueError):
        run_reports(spark, path)


def test_report_job_rejects_unknown_reports(spark, scratch):
    with pytest.raises(ValueError):
        run_reports(spark, scratch, report="families")
