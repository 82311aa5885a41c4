"""The row conditions behind the reports.

Each is a plain SQL comparison, so a NULL operand never meets a condition: two
NULL countries are not domestic, and a booking flag of NULL or 2 is neither
booked nor unbooked. ``not_booked`` is therefore not the negation of ``booked``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.adults import adult_count


def two_adults() -> Column:
    """The adult-count text reads as exactly two; children and booking do not matter."""
    return adult_count() == 2


def domestic() -> Column:
    """The user is located in the hotel's country (both non-NULL)."""
    return F.col("user_location_country") == F.col("hotel_country")


def booked() -> Column:
    """The event is a booking: the flag is exactly 1."""
    return F.col("is_booking") == 1


def not_booked() -> Column:
    """The event is a search only: the flag is exactly 0."""
    return F.col("is_booking") == 0


def with_children() -> Column:
    """The search included at least one child."""
    return F.col("srch_children_cnt") > 0


def no_children() -> Column:
    """The search was for no children (exactly 0; NULL is unknown, not zero)."""
    return F.col("srch_children_cnt") == 0


def domestic_booking() -> Column:
    """A booking made by a user located in the hotel's own country."""
    return booked() & domestic()


def children_not_booked() -> Column:
    """A search with children that was not a booking, judged on this row alone."""
    return with_children() & not_booked()
