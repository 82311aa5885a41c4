"""Reports of all submitted runs, against a line-by-line Python reading of the files that each run names."""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict

import pytest

from staylens import jobs
from staylens.plans.run_requests import run_requested_reports, validate_run_requests
from staylens.schema import DEFAULT_LIMITS, EVENT_COLUMNS, EVENT_SCHEMA, REPORTS
from staylens.sources import read_run_requests
from tests.conftest import data_root
from tests.test_delivery_checks import fits, grouped_lines

TYPES = {f.name: f.dataType.simpleString() for f in EVENT_SCHEMA.fields}


def file_counts(lines: list[str]) -> dict[str, Counter]:
    """Rows per group for each report; a group is (continent, country, market, user country)."""
    counts = defaultdict(Counter)
    for line in [line for line in lines if line.strip(" ")][1:]:
        fields = dict(zip(EVENT_COLUMNS, next(csv.reader([line]))))

        def number(name):
            text = fields.get(name, "")
            return int(text) if text and fits(text, TYPES[name]) else None

        hotel = tuple(number(c) for c in ("hotel_continent", "hotel_country", "hotel_market"))
        adults = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", fields.get("srch_adults_cnt", ""))
        counts["couples"][(*hotel, None)] += bool(adults) and int(adults[1]) == 2
        counts["family"][(*hotel, None)] += (number("srch_children_cnt") or 0) > 0 and number("is_booking") == 0
        home = hotel[1] is not None and number("user_location_country") == hotel[1]
        counts["domestic"][(None, hotel[1], None, hotel[1])] += home and number("is_booking") == 1
    return counts


def expected_reports(files: dict[str, list[str]], requests: list, accepted: dict) -> Counter:
    counted, rows = {name: file_counts(lines) for name, lines in files.items()}, Counter()
    for request in requests:
        if request.run_id not in accepted or "drop/" not in request.input_path:
            continue
        target = request.input_path[request.input_path.rindex("drop/") :]
        read = [counts for name, counts in counted.items() if name == target or name.startswith(target + "/")]
        for report in REPORTS if request.report == "all" else [request.report]:
            limit = accepted[request.run_id]
            total = sum((counts[report] for counts in read), Counter())
            order = sorted((-n, [(v is None, v or 0) for v in group], group) for group, n in total.items() if n)
            for rank, (n, _, group) in enumerate(order[: DEFAULT_LIMITS[report] if limit is None else limit], 1):
                rows[request.run_id, report, rank, *group, -n] += 1
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requested_reports_match_a_python_reading(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    requests = read_run_requests(spark, data_dir)
    accepted = {r.run_id: r.effective_limit for r in validate_run_requests(requests).where("status = 'ok'").collect()}
    expected = expected_reports(grouped_lines(f"{data_dir}/stay_event_lines.parquet"), requests.collect(), accepted)
    assert Counter(tuple(r) for r in jobs.run_requested_reports(spark, data_dir).collect()) == expected
    assert expected


def test_paths_are_taken_literally_and_headers_skipped_per_file(spark):
    # Made-up files and runs for the test. Each record is a couple's search at hotel market 7.
    record = ",".join({"srch_adults_cnt": "2", "hotel_market": "7"}.get(c, "") for c in EVENT_COLUMNS)
    files = {"drop/a b/1.csv": [" ", "any header", record, record], "drop/a b/2.csv": [record, record], "drop/a": ["header", record]}
    lines = spark.createDataFrame([(f, i, t) for f, ts in files.items() for i, t in enumerate(ts, 1)], "file_name string, line_no long, line string")
    paths = ["drop/a b", "hdfs://x/drop/drop/a b/1.csv", "drop/a b/", "drop/A b", "drop/a*", "drop/a", "a b", "drop/"]
    runs = [(i, path, "local", "couples", None) for i, path in enumerate(paths)] + [(9, "drop/a", "local", "all", 0), (10, "drop/a", "s3", "all", 1)]
    requests = spark.createDataFrame(runs, "run_id long, input_path string, file_system string, report string, row_limit long")
    found = run_requested_reports(requests, lines).select("run_id", "rank", "hotel_market", "count").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 7, 3), (1, 1, 7, 2), (5, 1, 7, 1)]
    assert run_requested_reports(requests.limit(0), lines).isEmpty() and run_requested_reports(requests, lines.limit(0)).isEmpty()
