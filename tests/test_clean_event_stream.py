"""Clean events loaded as files arrive: the same as in one go, whatever the order and the restarts."""

from __future__ import annotations

import os

from staylens.plans.event_load import load_clean_events, loaded_records, skipped_files, without_files
from staylens.schema import EVENT_COLUMNS
from staylens.streaming import read_line_stream, start_clean_event_stream, streamed_broken_records, streamed_clean_events, streamed_records
from tests.test_plans import plan_text

# Made-up delivered lines for the test.
HEADER = ",".join(EVENT_COLUMNS)
GOOD = [f"2014-01-01 10:00:0{i},{i}" + "," * 22 for i in range(5)]
FILES = {
    "b/copy.csv": [HEADER, GOOD[0], "broken"],
    "c copy.csv": [HEADER, GOOD[0], "broken"],
    "d.csv": [GOOD[1], "", GOOD[1]],
    "a+first.csv": [HEADER, GOOD[0], "broken"],
    "e.csv": [GOOD[2]],
    "f.csv": [GOOD[1], "", GOOD[1]],
    "empty.csv": [],
}


def land(folder, names):
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as file:
            file.writelines(line + "\n" for line in FILES[name])


def rows_in_order(records):
    return sorted((tuple(r) for r in records.collect()), key=lambda r: r[:2])


def run(spark, scratch):
    lines = read_line_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    start_clean_event_stream(lines, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    return rows_in_order(streamed_records(spark, f"{scratch}/out"))


def test_stream_ends_with_what_one_load_gives(spark, scratch):
    names = list(FILES)
    land(f"{scratch}/landing", names[:3])
    first = run(spark, scratch)
    assert {r[0] for r in first} == {"b/copy.csv", "d.csv"}  # their originals haven't arrived yet
    assert run(spark, scratch) == first
    land(f"{scratch}/landing", names[3:])
    found = run(spark, scratch)

    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1)]
    load_clean_events(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{scratch}/loaded")
    assert found == rows_in_order(loaded_records(spark, f"{scratch}/loaded"))
    assert {r.file_name for r in skipped_files(spark, f"{scratch}/loaded").collect()} == {"b/copy.csv", "c copy.csv", "f.csv"}
    assert [tuple(r) for r in streamed_broken_records(spark, f"{scratch}/out").collect()] == [("a+first.csv", 3, "broken", "field_count")]
    assert streamed_clean_events(spark, f"{scratch}/out").count() == 4


def test_many_skipped_files_need_no_shuffle_of_all_lines(spark):
    lines = spark.range(2000).selectExpr("concat('file', id % 500) AS file_name", "id AS line_no", "'x' AS line")
    skipped = spark.range(0, 500, 7).selectExpr("concat('file', id) AS file_name").checkpoint()
    few, many = without_files(lines, skipped), without_files(lines, skipped, broadcast_names=10)
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == 4 * (500 - 72)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept, joined = plan_text(without_files(lines, skipped, broadcast_names=10)).split("SortMergeJoin")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in kept and joined.count("hashpartitioning") == 2
