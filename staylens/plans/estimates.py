"""Sketch-based versions of the reports: one pass, fixed memory, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import children_not_booked, domestic_booking, two_adults
from staylens.operators import approx_distinct_by_key, approx_top_k_by_count
from staylens.schema import COUPLES, DEFAULT_LIMITS, DOMESTIC, FAMILY, HOTEL_KEY


def approx_top_couple_hotels(events: DataFrame, limit: int = DEFAULT_LIMITS[COUPLES]) -> DataFrame:
    """Estimated top hotel keys for two adults, counts within 0.1% of the kept rows."""
    return approx_top_k_by_count(events.where(two_adults()), HOTEL_KEY, limit)


def approx_top_unbooked_family_hotels(
    events: DataFrame, limit: int = DEFAULT_LIMITS[FAMILY]
) -> DataFrame:
    """Estimated top hotel keys for unbooked searches with children."""
    return approx_top_k_by_count(events.where(children_not_booked()), HOTEL_KEY, limit)


def approx_top_domestic_countries(
    events: DataFrame, limit: int = DEFAULT_LIMITS[DOMESTIC]
) -> DataFrame:
    """Estimated top countries by domestic bookings."""
    top = approx_top_k_by_count(events.where(domestic_booking()), ["hotel_country"], limit)
    return top.select(
        "hotel_country", F.col("hotel_country").alias("user_location_country"), "count"
    )


def approx_distinct_users_by_hotel(events: DataFrame) -> DataFrame:
    """Estimated distinct users per hotel key, from a fixed-size HLL sketch per key."""
    return approx_distinct_by_key(events, HOTEL_KEY, "user_id", name="users")
