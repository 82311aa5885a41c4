"""Jobs on the log of the newer tracker, whose events have an id and an arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staylens.functions import arrival_micros, booked, exact_event_second, not_booked
from staylens.schema import EVENT_SCHEMA, HOTEL_KEY

# Microseconds after an event within which the same content is the same event, sent again.
RESEND_DELAY = 60 * 1_000_000

_HOUR = 3600 * 1_000_000


def events_sent_twice(events: DataFrame) -> DataFrame:
    """Events whose content had arrived up to a minute before, each with the ``original_id`` it repeats.

    Content is all columns but the id and the arrival. An event may be repeated again
    and again; all repeats in a row belong to the first. Arrivals of one content are
    first summed per minute, so content that never stops coming is no hot spot.
    """
    # Adding 0 makes a zero's sign disappear, which is no difference.
    content = [F.col(f.name) + 0.0 if f.dataType == DoubleType() else F.col(f.name) for f in EVENT_SCHEMA.fields]
    digest = F.sha2(F.to_json(F.struct(*[c.alias(f.name) for c, f in zip(content, EVENT_SCHEMA.fields)])), 256)
    arrived = events.select("event_id", arrival_micros().alias("at"), F.unhex(digest).alias("content"))
    arrived = arrived.withColumn("minute", F.floor(F.col("at") / RESEND_DELAY))
    minutes = arrived.groupBy("content", "minute").agg(
        F.min(F.struct("at", "event_id")).alias("first"), F.max("at").alias("last"), F.count("*").alias("events")
    )
    in_order = Window.partitionBy("content").orderBy("minute")
    pause = F.col("first.at") - F.lag("last").over(in_order)
    begins = F.coalesce(pause > RESEND_DELAY, F.lit(True))
    original = F.last(F.when(F.col("begins"), F.col("first.event_id")), ignorenulls=True).over(in_order)
    repeated = (
        minutes.withColumn("begins", begins)
        .withColumn("original_id", original)
        .where("events > 1 OR NOT begins")
        .select("content", "minute", "original_id")
    )
    return arrived.join(repeated, ["content", "minute"]).where("event_id != original_id").select("event_id", "original_id")


def demand_known_at_search(events: DataFrame) -> DataFrame:
    """For each search, how many bookings of its hotel key had arrived by then, and the last of them.

    A booking counts from its arrival on, whatever its own event time; one that
    arrives in the moment of the search is known. Bookings are counted within each
    hour, and an hour gets the total of those before it, so a popular hotel key's
    rows never meet in one task.
    """
    searched = exact_event_second() * 1_000_000
    at = F.when(booked(), arrival_micros()).when(not_booked(), searched)
    moments = events.dropna(subset=list(HOTEL_KEY)).select(
        *HOTEL_KEY, "event_id", not_booked().alias("search"), at.alias("at"), F.when(booked(), F.struct(at.alias("at"), "event_id")).alias("booking")
    )
    moments = moments.where("at IS NOT NULL").withColumn("hour", F.floor(F.col("at") / _HOUR))

    known = [F.count("booking").alias("bookings"), F.max("booking").alias("last")]
    hours = moments.groupBy(*HOTEL_KEY, "hour").agg(*known)
    earlier = Window.partitionBy(*HOTEL_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(
        *HOTEL_KEY, "hour", F.sum("bookings").over(earlier).alias("bookings_before"), F.max("last").over(earlier).alias("last_before")
    )
    # A range takes in all rows of the same moment.
    so_far = Window.partitionBy(*HOTEL_KEY, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = moments.select("*", F.count("booking").over(so_far).alias("bookings"), F.max("booking").over(so_far).alias("last"))
    return (
        within.where("search")
        .join(before, [*HOTEL_KEY, "hour"])
        .select(
            "event_id",
            *HOTEL_KEY,
            (F.col("bookings") + F.coalesce("bookings_before", F.lit(0))).alias("known_bookings"),
            F.coalesce("last.event_id", "last_before.event_id").alias("last_booking"),
        )
    )
