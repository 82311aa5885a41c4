"""The room forecast against what was booked later, and on a small log with a known answer."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pytest

from staylens import jobs
from staylens.functions import event_date_text
from staylens.plans.reports import nightly_room_demand
from staylens.plans.room_forecast import FIRST_NIGHT, NIGHTS, PAST_NIGHTS, forecast_room_demand
from staylens.sources import read_events
from tests.conftest import data_root


def rooms_by_night(events) -> dict:
    return {tuple(r)[:4]: r.rooms for r in nightly_room_demand(events).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_a_plain_average(spark, folder):
    events = read_events(spark, f"{data_root()}/{folder}")
    known, final = rooms_by_night(events.where(event_date_text().try_cast("date") < FIRST_NIGHT)), rooms_by_night(events)
    average = defaultdict(float)
    for (*key, night), rooms in known.items():
        average[tuple(key)] += (rooms if 0 < (FIRST_NIGHT - night).days <= PAST_NIGHTS else 0) / PAST_NIGHTS
    rows = jobs.forecast_room_demand(spark, f"{data_root()}/{folder}").collect()
    nights = [FIRST_NIGHT + timedelta(days=k) for k in range(NIGHTS)]
    assert sorted(map(str, {tuple(r)[:4] for r in rows})) == sorted(str((*key, night)) for key in average for night in nights)
    assert len(rows) == len(average) * NIGHTS
    assert all((r.booked, r.actual) == (known.get(tuple(r)[:4], 0), final.get(tuple(r)[:4], 0)) and r.forecast >= r.booked for r in rows)
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    plain = sum((average[tuple(r)[:3]] - r.actual) ** 2 for r in rows)
    expected, actual = sum(r.forecast for r in rows), sum(r.actual for r in rows)
    assert error <= 0.7 * plain
    assert actual < 500 or abs(expected - actual) <= (0.1 if actual >= 5000 else 0.25) * actual


def test_nights_gain_what_is_usually_booked_so_late(spark):
    # Made-up bookings for the test: each night, one room is booked on the day itself and one ten days before.
    nights = [FIRST_NIGHT + timedelta(days=k) for k in range(-PAST_NIGHTS, NIGHTS)]
    rows = [(str(n - timedelta(days=lead)), str(n), str(n + timedelta(days=1))) for n in nights for lead in (0, 10)]
    log = spark.createDataFrame(rows, "date_time string, srch_ci string, srch_co string")
    events = log.selectExpr("*", "1 srch_rm_cnt", "1 is_booking", "1 hotel_continent", "int(NULL) hotel_country", "3 hotel_market")
    found = forecast_room_demand(events).orderBy("night").collect()
    assert [r.booked for r in found] == [1] * 10 + [0] * 18 and {r.actual for r in found} == {2}
    assert all(abs(r.forecast - 2) < 0.05 for r in found)
    assert forecast_room_demand(events.limit(0)).isEmpty()
    assert forecast_room_demand(events, first_night=date(2013, 1, 1)).isEmpty()
