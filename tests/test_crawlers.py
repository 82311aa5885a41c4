"""Machine-like users: found by their sessions, with a median pause near the exact one."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from staylens import jobs
from staylens.sources import read_tracked_events
from tests.test_event_load import exact_time


def test_crawlers_match_a_plain_reading(spark, sf001):
    times = defaultdict(list)
    for user, text in read_tracked_events(spark, sf001).select("user_id", "date_time").collect():
        if user is not None and text and exact_time(text):
            times[user].append(datetime.fromisoformat(text).timestamp())
    expected, pauses = {}, {}
    for user, seconds in times.items():
        seconds.sort()
        pauses[user] = sorted(b - a for a, b in zip(seconds, seconds[1:]))
        starts = [0, *(i for i in range(1, len(seconds)) if seconds[i] - seconds[i - 1] > 1800), len(seconds)]
        sizes = [b - a for a, b in zip(starts, starts[1:])]
        if max(sizes) >= 100:
            expected[user] = (len(seconds), len(sizes), sum(s >= 100 for s in sizes), max(sizes))
    found = {r.user_id: tuple(r)[1:] for r in jobs.crawler_users(spark, sf001).collect()}
    assert expected and {user: row[:4] for user, row in found.items()} == expected
    for user, (*_, median) in found.items():
        assert max(sum(p < median for p in pauses[user]), sum(p > median for p in pauses[user])) <= 0.51 * len(pauses[user])
