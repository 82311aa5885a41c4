"""Properties of the reports that hold on any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.operators import count_by_key, top_k_by_count
from staylens.plans import reports
from staylens.schema import HOTEL_KEY
from staylens.sources import read_events


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repartitioning_changes_nothing(spark, sf001):
    events = read_events(spark, sf001)
    spread = events.repartition(13, "user_id")
    assert sorted(rows(reports.all_reports(events))) == sorted(rows(reports.all_reports(spread)))
    assert rows(reports.top_couple_hotels(events, 5)) == rows(reports.top_couple_hotels(spread, 5))


def test_top_k_is_a_prefix_of_top_k_plus_one(spark, sf001):
    counts = count_by_key(read_events(spark, sf001), HOTEL_KEY)
    shorter = rows(top_k_by_count(counts, HOTEL_KEY, 7))
    longer = rows(top_k_by_count(counts, HOTEL_KEY, 8))
    assert longer[:7] == shorter and len(longer) == 8


def test_doubling_the_input_doubles_every_count(spark, sf0001):
    events = read_events(spark, sf0001)
    single = {r[:3]: r[3:] for r in rows(reports.hotel_segment_counts(events))}
    double = {r[:3]: r[3:] for r in rows(reports.hotel_segment_counts(events.unionAll(events)))}
    assert set(single) == set(double)
    assert all(tuple(2 * v for v in single[k]) == double[k] for k in single)


def test_segment_counts_sum_to_the_filtered_rows(spark, sf001):
    events = read_events(spark, sf001)
    totals = reports.hotel_segment_counts(events).agg(
        F.sum("couples"), F.sum("unbooked_family"), F.sum("domestic_booked")
    ).first()
    from staylens.functions import children_not_booked, domestic_booking, two_adults

    assert tuple(totals) == (
        events.where(two_adults()).count(),
        events.where(children_not_booked()).count(),
        events.where(domestic_booking()).count(),
    )


def test_monthly_reports_cover_each_month_separately(spark, sf001):
    events = read_events(spark, sf001)
    monthly = reports.monthly_reports(events)
    month = "2014-03"
    one_month = events.where(F.col("date_time").startswith(month + "-"))
    expected = sorted(rows(reports.all_reports(one_month)))
    got = sorted(rows(monthly.where(F.col("month") == month).drop("month")))
    assert got == expected
