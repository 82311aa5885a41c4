"""Data checks on the event log: how conditions and parses see the raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import (
    adult_count,
    booked,
    children_not_booked,
    domestic,
    not_booked,
    two_adults,
    with_children,
)
from staylens.schema import HOTEL_KEY

# The report conditions checked by ``filter_row_counts``, in report order.
CONDITIONS = {
    "two_adults": two_adults,
    "domestic": domestic,
    "booked": booked,
    "with_children": with_children,
    "not_booked": not_booked,
    "children_not_booked": children_not_booked,
}


def adult_count_readings(events: DataFrame) -> DataFrame:
    """Every distinct adult-count text (NULL included), how it reads, and its row count.

    The parse runs after the aggregation, once per distinct text.
    """
    counts = events.groupBy("srch_adults_cnt").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("srch_adults_cnt", adult_count().alias("adults"), "rows")


def filter_row_counts(events: DataFrame) -> DataFrame:
    """Rows kept by each report condition, from one scan: (condition, rows).

    A single global aggregation computes all six counts; the one-row result is
    then unpivoted into one row per condition.
    """
    totals = events.agg(*[F.count_if(make()).alias(name) for name, make in CONDITIONS.items()])
    return totals.unpivot([], list(CONDITIONS), "condition", "rows")


def hotel_key_conflicts(events: DataFrame) -> DataFrame:
    """Hotel markets whose rows disagree on the continent.

    Only rows with a full hotel key count. The continents of a (country, market)
    pair come from a bounded domain, so collecting the distinct set per pair is
    cheap, and it is merged map-side before the shuffle.
    """
    full_key = F.col("hotel_continent").isNotNull() & F.col("hotel_country").isNotNull()
    full_key = full_key & F.col("hotel_market").isNotNull()
    per_market = (
        events.where(full_key)
        .groupBy("hotel_country", "hotel_market")
        .agg(
            F.sort_array(F.collect_set("hotel_continent")).alias("continents"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return per_market.where(F.size("continents") > 1)


def project_hotel_key(events: DataFrame) -> DataFrame:
    """The hotel key of every row, repeats and NULL parts kept."""
    return events.select(*HOTEL_KEY)
