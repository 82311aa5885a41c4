"""Reports on small hand-made logs that exercise every condition and tie rule."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from staylens.plans import reports
from staylens.plans.data_checks import adult_count_readings, filter_row_counts
from staylens.schema import EVENT_COLUMNS, EVENT_SCHEMA

# Made-up rows for the test: (hotel key, user country, adults text, children, booked, cnt).
EDGE_ROWS = [
    ((1, 10, 100), 10, "2", 0, 1, 1),  # a domestic booking
    ((1, 10, 100), 10, "2", 0, 1, 1),  # an exact repeat counts again
    ((1, 10, 100), 20, "2", 2, 0, 1),  # two adults with children; an unbooked family search
    ((1, 20, 200), 20, "2.0", 1, 0, 50),  # decimal text reads as 2; cnt is no weight
    ((1, 20, 200), 20, "2.9", 0, 1, 1),  # the fraction is dropped, not rounded
    ((3, 10, 100), 10, "two", 1, 0, 1),  # a word never reads as a number
    ((1, 20, None), 20, "02", 3, 0, 1),  # a NULL key part is its own group
    ((1, 20, None), 20, "2", 1, None, 1),  # a NULL flag is neither booked nor unbooked
    ((2, None, 300), None, "1", 0, 1, 1),  # two NULL countries are not domestic
    ((2, 30, 300), 30, " 2", 1, 2, 1),  # padded text; a flag of 2
    ((2, 30, 300), 30, None, None, 0, 1),  # unknown party size
    ((2, 30, 300), 10, "3", 1, 1, 1),  # a family booking abroad
    ((2, 30, 300), 30, "3", -1, 0, 1),  # -1 children is not "with children"
]


def make_events(spark, rows):
    records = []
    for (continent, country, market), user_country, adults, children, booked, cnt in rows:
        values = dict.fromkeys(EVENT_COLUMNS)
        values.update(
            user_id=7,
            hotel_continent=continent,
            hotel_country=country,
            hotel_market=market,
            user_location_country=user_country,
            srch_adults_cnt=adults,
            srch_children_cnt=children,
            is_booking=booked,
            cnt=cnt,
        )
        records.append(tuple(values[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(records, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    return make_events(spark, EDGE_ROWS)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_couples_follow_the_adult_count_only(edge):
    assert rows_of(reports.top_couple_hotels(edge, 10)) == [
        (1, 10, 100, 3),
        (1, 20, 200, 2),
        (1, 20, None, 2),
    ]


def test_domestic_needs_a_booking_in_the_users_country(edge):
    assert rows_of(reports.top_domestic_countries(edge, 10)) == [(10, 10, 2), (20, 20, 1)]


def test_family_ties_break_by_key_with_nulls_last(edge):
    assert rows_of(reports.top_unbooked_family_hotels(edge, 10)) == [
        (1, 10, 100, 1),
        (1, 20, 200, 1),
        (1, 20, None, 1),
        (3, 10, 100, 1),
    ]


def test_default_limits_cut_without_extending_ties(edge):
    assert len(rows_of(reports.top_couple_hotels(edge))) == 3
    assert rows_of(reports.top_domestic_countries(edge)) == [(10, 10, 2)]
    assert rows_of(reports.top_unbooked_family_hotels(edge)) == [
        (1, 10, 100, 1),
        (1, 20, 200, 1),
        (1, 20, None, 1),
    ]


def test_all_reports_equals_the_separate_reports_and_has_no_zero_counts(edge):
    combined = reports.all_reports(edge).orderBy("report", "rank").collect()
    by_report = {}
    for row in combined:
        by_report.setdefault(row["report"], []).append(row)
    assert [(r["hotel_continent"], r["hotel_country"], r["hotel_market"], r["count"]) for r in by_report["couples"]] == rows_of(
        reports.top_couple_hotels(edge)
    )
    assert [(r["hotel_country"], r["user_location_country"], r["count"]) for r in by_report["domestic"]] == rows_of(
        reports.top_domestic_countries(edge)
    )
    assert [r["rank"] for r in combined] == [1, 2, 3, 1, 1, 2, 3]
    assert all(r["count"] > 0 for r in combined)
    assert all((r["hotel_country"], r["hotel_market"]) != (30, 300) for r in combined)


def test_limit_zero_and_empty_input_give_no_rows(spark, edge):
    assert rows_of(reports.top_couple_hotels(edge, 0)) == []
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    for df in (reports.top_couple_hotels(empty), reports.all_reports(empty), reports.monthly_reports(empty)):
        assert rows_of(df) == []
    assert reports.all_reports(empty).columns == [
        "report", "rank", "hotel_continent", "hotel_country", "hotel_market", "user_location_country", "count"
    ]


@pytest.mark.parametrize("limit", [-1, 1.5, "3", True, None])
def test_bad_limits_are_rejected(edge, limit):
    with pytest.raises(ValueError):
        reports.top_couple_hotels(edge, limit)


def test_adult_texts_read_as_specified(spark):
    # Made-up adult-count texts for the test.
    texts = ["2", "02", "+2", "2.0", "2.9", "3.", " 2", "2 ", "2e0", "two", "", "２", "-1", "99999999999", None, "2\n"]
    df = spark.createDataFrame([Row(srch_adults_cnt=t) for t in texts], "srch_adults_cnt string")
    readings = {r["srch_adults_cnt"]: r["adults"] for r in adult_count_readings(df).collect()}
    assert readings == {
        "2": 2, "02": 2, "+2": 2, "2.0": 2, "2.9": 2, "3.": 3, " 2": None, "2 ": None, "2e0": None,
        "two": None, "": None, "２": None, "-1": -1, "99999999999": None, None: None, "2\n": None,
    }


def test_readings_do_not_depend_on_ansi_mode(spark, edge):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(sorted(rows_of(filter_row_counts(edge))))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]
    assert dict(results[0]) == {
        "two_adults": 7, "domestic": 10, "booked": 5, "with_children": 7, "not_booked": 6, "children_not_booked": 4,
    }
