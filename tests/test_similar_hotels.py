"""Similar hotels on a small hand-made log."""

from __future__ import annotations

from staylens.plans.user_journeys import similar_hotels

# Made-up visits for the test: user and hotel key.
A, B, C = (1, 10, 100), (1, 10, 200), (2, 20, 100)
VISITS = [
    *[(user, hotel) for user in (1, 2, 3) for hotel in (A, B)],
    *[(user, C) for user in (2, 3, 4)],
    (1, A), (1, A), (4, A),  # repeated visits add nothing
    (5, (3, 30, 300)), (1, (3, 30, 300)),  # a single common user shows no pattern
    *[(None, hotel) for hotel in (A, B, C)],  # no user
    *[(user, (1, 10, None)) for user in (1, 2, 3)],  # no whole hotel key
]


def test_repeated_visits_and_missing_values_add_nothing(spark):
    rows = [(user, *hotel) for user, hotel in VISITS]
    events = spark.createDataFrame(rows, "user_id int, hotel_continent int, hotel_country int, hotel_market int")
    found = {(tuple(r)[:3], r["rank"]): tuple(r)[4:] for r in similar_hotels(events).collect()}
    assert found == {
        (A, 1): (*B, 3, 3 / 4), (A, 2): (*C, 3, 3 / 4),  # equally alike, so the lower key comes first
        (B, 1): (*A, 3, 3 / 4), (B, 2): (*C, 2, 2 / 4),
        (C, 1): (*A, 3, 3 / 4), (C, 2): (*B, 2, 2 / 4),
    }
    assert similar_hotels(events.limit(0)).isEmpty()
