"""Hotel search and booking analytics on Spark.

Reads the event log (CSV as delivered, or columnar tables), ranks the hotel
markets most popular with couples, the countries with the most domestic
bookings and the markets with the most unbooked family searches, and keeps
those reports current as new files arrive.
"""

from staylens.plans.reports import (
    all_reports,
    hotel_segment_counts,
    monthly_reports,
    top_couple_hotels,
    top_domestic_countries,
    top_unbooked_family_hotels,
)
from staylens.schema import EVENT_SCHEMA, HOTEL_KEY

__all__ = [
    "EVENT_SCHEMA",
    "HOTEL_KEY",
    "all_reports",
    "hotel_segment_counts",
    "monthly_reports",
    "top_couple_hotels",
    "top_domestic_countries",
    "top_unbooked_family_hotels",
]
