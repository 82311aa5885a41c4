"""Scores of tracked searches: one for every row, and better than chance."""

from __future__ import annotations

import pytest

from staylens import jobs
from staylens.plans.models import exact_auc, score_searches
from staylens.sources import read_events, read_tracked_events
from tests.conftest import data_root


@pytest.mark.parametrize("folder,precision", [("sf0.001", 0.10), ("sf0.01", 0.30), ("odd", 0.30)])
def test_scores_are_useful(spark, folder, precision):
    data_dir = f"{data_root()}/{folder}"
    scores = jobs.score_tracked_searches(spark, data_dir)
    truth = read_tracked_events(spark, data_dir)
    rows = scores.join(truth.select("event_id", "is_booking", "hotel_cluster"), "event_id").persist()
    assert rows.count() == truth.count()
    assert rows.where("booking_chance IS NULL OR booking_chance NOT BETWEEN 0 AND 1 OR size(array_distinct(clusters)) != 5").isEmpty()
    labelled = rows.where("is_booking IN (0, 1)")
    assert exact_auc(labelled, "booking_chance", "is_booking").first().auc >= 0.60
    assert labelled.selectExpr("abs(avg(booking_chance) - avg(is_booking)) AS off").first().off <= 0.04
    found = rows.where("is_booking = 1 AND hotel_cluster IS NOT NULL").selectExpr(
        "avg(coalesce(1 / nullif(array_position(clusters, hotel_cluster), 0), 0)) AS precision"
    )
    assert found.first().precision >= precision
    rows.unpersist()


def test_without_history_every_search_still_gets_scores(spark, sf0001):
    scored = score_searches(read_events(spark, sf0001).limit(0), read_tracked_events(spark, sf0001))
    assert {(r.booking_chance, tuple(r.clusters)) for r in scored.collect()} == {(0.5, (0, 1, 2, 3, 4))}
