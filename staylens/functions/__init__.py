"""Column expressions: parsing of dirty text fields and the report conditions.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from staylens.functions.adults import adult_count
from staylens.functions.event_time import arrival_micros, event_date_text, event_month, event_timestamp, exact_event_second
from staylens.functions.predicates import (
    booked,
    children_not_booked,
    domestic,
    domestic_booking,
    no_children,
    not_booked,
    two_adults,
    with_children,
)

__all__ = [
    "adult_count",
    "arrival_micros",
    "booked",
    "children_not_booked",
    "domestic",
    "domestic_booking",
    "event_date_text",
    "event_month",
    "event_timestamp",
    "exact_event_second",
    "no_children",
    "not_booked",
    "two_adults",
    "with_children",
]
