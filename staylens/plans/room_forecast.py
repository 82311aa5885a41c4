"""Forecasting the rooms that will be taken on coming nights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import event_date_text
from staylens.plans.reports import room_nights
from staylens.schema import HOTEL_KEY

FIRST_NIGHT = date(2014, 9, 1)
NIGHTS = 28
#: Nights before the first one that the forecast learns from: whole weeks, about a year.
PAST_NIGHTS = 364


def forecast_room_demand(
    events: DataFrame, first_night: date = FIRST_NIGHT, nights: int = NIGHTS, past_nights: int = PAST_NIGHTS
) -> DataFrame:
    """Rooms booked so far, expected and in the end taken, for each hotel key and coming night.

    Only events dated before ``first_night`` are learned from. A night k days ahead can
    still gain the bookings that are made at most k days before a stay. Their share of all
    rooms is learned over all hotel keys, as most keys have few bookings, and the rooms of
    a usual night from the key's own past. ``actual`` takes in later events, to compare.
    The log is read once, and reduced to a few rows for each hotel key.
    """
    start = F.lit(first_night)
    booked_on = F.try_to_date(event_date_text(), "yyyy-MM-dd")
    known = F.coalesce(F.col("booked_on") < start, F.lit(False))
    ahead = F.datediff("night", start)
    lead = F.greatest(F.datediff("night", "booked_on"), F.lit(0))
    rooms = (
        room_nights(events.withColumn("booked_on", booked_on), "booked_on")
        .select(
            *HOTEL_KEY,
            known.alias("known"),
            F.when(ahead.between(0, nights - 1), ahead).alias("ahead"),
            F.when(known & ahead.between(-past_nights, -1), F.least(lead, F.lit(nights))).alias("lead"),
            "rooms",
        )
        .groupBy(*HOTEL_KEY, "known", "ahead", "lead")
        .agg(F.sum("rooms").alias("rooms"))
        .checkpoint()
    )

    # One row, with the rooms of past nights by how long before the stay they were booked.
    by_lead = [F.coalesce(F.sum(F.when(F.col("lead") <= k, F.col("rooms"))), F.lit(0)) for k in range(nights + 1)]
    *late, total = rooms.agg(*by_lead).first()
    still_to_come = F.lit([count / max(total, 1) for count in late])

    def rooms_by_night(condition: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(condition & (F.col("ahead") == k), F.col("rooms"))), F.lit(0)) for k in range(nights)])

    keys = rooms.groupBy(*HOTEL_KEY).agg(
        F.bool_or("known").alias("known"),
        (F.coalesce(F.sum(F.when(F.col("lead").isNotNull(), F.col("rooms"))), F.lit(0)) / past_nights).alias("usual"),
        rooms_by_night(F.col("known")).alias("booked"),
        rooms_by_night(F.lit(True)).alias("actual"),
    )
    laid_out = keys.where("known").select("*", F.explode(F.sequence(F.lit(0), F.lit(nights - 1))).alias("ahead"))
    at_night = lambda values: F.get(values, F.col("ahead"))
    return laid_out.select(
        *HOTEL_KEY,
        F.date_add(start, F.col("ahead")).alias("night"),
        at_night(F.col("booked")).alias("booked"),
        (at_night(F.col("booked")) + F.col("usual") * at_night(still_to_come)).alias("forecast"),
        at_night(F.col("actual")).alias("actual"),
    )
