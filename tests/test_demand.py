"""Subtotals against a count of every group, shifts in demand against a search of every way to divide it, flow scores against a dense solution."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from math import isclose, log

import numpy as np

from staylens import jobs
from staylens.plans.demand import FOLLOW, PLACE_LEVELS, best_stretches, demand_shifts, demand_subtotals, hotel_flow_rank
from staylens.schema import HOTEL_KEY
from staylens.sources import read_tracked_events
from tests.test_event_load import exact_time


def test_subtotals_match_a_count_of_every_group(spark):
    # Made-up events for the test: every mix of missing and given values, and each event once or twice.
    times = {"2014-01-05 10:00:00": "2014-01", "2014-02-28 23:59:59": "2014-02", "0001-01-01 00:00:00": "0001-01", "2014-02-30 10:00:00": None, "2014-01-05": None, None: None}
    mixes = product((1, None), (10, None), (100, 200, None), times, (7, 8, None), (0, 1, 2, None))
    rows = [mix for i, mix in enumerate(mixes) for _ in range(1 + i % 2) if i % 7]
    events = spark.createDataFrame(rows, ", ".join(f"{key} int" for key in HOTEL_KEY) + ", date_time string, user_id int, is_booking int")
    groups = defaultdict(list)
    for *key, time, user, booking in rows:
        for depth, level in enumerate(PLACE_LEVELS):
            place = (*key[:depth], *[None] * (3 - depth))
            groups[level, True, *place, None].append((booking, user))
            groups[level, False, *place, times[time]].append((booking, user))
    expected = {
        (*group, sum(b == 0 for b, _ in found), sum(b == 1 for b, _ in found), len({u for _, u in found} - {None})) for group, found in groups.items()
    }
    found = [tuple(r) for r in demand_subtotals(events).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert demand_subtotals(events.limit(0)).isEmpty()


def score(counts, begins, penalty):
    ends = [*begins[1:], len(counts)]
    parts = [(sum(counts[a:b]), b - a) for a, b in zip(begins, ends)]
    return sum(n * log(n / days) for n, days in parts if n) - penalty * (len(begins) - 1)


def test_stretches_match_a_search_of_every_division():
    draw = np.random.default_rng(3)
    series = [draw.poisson(np.repeat(draw.integers(0, 9, 3), 5)) for _ in range(60)]
    for counts in [*series, np.zeros(15, int), np.ones(15, int), np.eye(15, dtype=int)[7]]:
        ways = [[0, *cut] for k in range(4) for cut in combinations(range(3, 13), k)]
        ways = [w for w in ways if all(b - a >= 3 for a, b in zip(w, w[1:]))]
        best = max(score(counts, w, 1.0) for w in ways)
        equal = [w for w in ways if isclose(score(counts, w, 1.0), best, abs_tol=1e-9)]
        assert best_stretches(counts, shortest=3, penalty=1.0) == min(equal, key=lambda w: (len(w), w))


def test_a_lasting_rise_is_found_and_stretches_cover_all_days(spark, odd):
    # Made-up events for the test: demand trebles in July 2014 at one hotel key, and is steady at another.
    days = [date(2013, 1, 1) + timedelta(days=i) for i in range(730)]
    rows = [(1, f"{d} 10:00:00") for d in days for _ in range(3 if d >= date(2014, 7, 1) else 1)]
    rows += [(None, f"{d} 10:00:00") for d in days] + [(1, "2015-01-01 10:00:00"), (1, "2014-01-01")]
    events = spark.createDataFrame(rows, "hotel_market int, date_time string").selectExpr("1 hotel_continent", "1 hotel_country", "*")
    found = demand_shifts(events).orderBy("hotel_market", "from_day").collect()
    assert [tuple(r)[2:] for r in found] == [
        (None, date(2013, 1, 1), date(2014, 12, 31), 730, 1.0),
        (1, date(2013, 1, 1), date(2014, 6, 30), 546, 1.0),
        (1, date(2014, 7, 1), date(2014, 12, 31), 552, 3.0),
    ]
    spans = defaultdict(list)
    for r in jobs.demand_shifts(spark, odd).collect():
        spans[tuple(r)[:3]].append((r.from_day, r.until_day))
    for found in map(sorted, spans.values()):
        assert found[0][0] == days[0] and found[-1][1] == days[-1]
        assert all(b - a == timedelta(days=1) for (_, a), (b, _) in zip(found, found[1:]))


def dense_scores(rows):
    rows = [r for r in rows if r.user_id is not None and None not in r[:3] and r.date_time and exact_time(r.date_time)]
    hotels = sorted({r[:3] for r in rows})
    place, last, moves = {h: i for i, h in enumerate(hotels)}, {}, Counter()
    for r in sorted(rows, key=lambda r: (r.date_time, r.event_id)):
        before = last.get(r.user_id, r[:3])
        moves[place[before], place[r[:3]]] += before != r[:3]
        last[r.user_id] = r[:3]
    counts = np.zeros((len(hotels),) * 2)
    for (a, b), n in moves.items():
        counts[a, b] = n
    onward = counts.sum(1, keepdims=True)
    walk = np.where(onward > 0, FOLLOW * counts / np.maximum(onward, 1) + (1 - FOLLOW) / len(hotels), 1 / len(hotels))
    scores = np.linalg.solve(np.vstack([(walk.T - np.eye(len(hotels)))[1:], np.ones(len(hotels))]), [0] * (len(hotels) - 1) + [1])
    return {h: (int(counts[:, i].sum()), scores[i]) for h, i in place.items()}


def test_flow_scores_match_a_dense_solution(spark, odd):
    events = read_tracked_events(spark, odd)
    expected = dense_scores(events.select(*HOTEL_KEY, "user_id", "date_time", "event_id").collect())
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.hotel_flow_rank(spark, odd).collect()}
    assert found.keys() == expected.keys() and isclose(sum(s for _, s in found.values()), 1)
    for hotel, (moves, exact) in expected.items():
        assert found[hotel][0] == moves and isclose(found[hotel][1], exact, rel_tol=1e-3)
    assert hotel_flow_rank(events.limit(0)).isEmpty()
