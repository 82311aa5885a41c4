"""What single users do: their sessions, the searches behind a booking, hotels seen together or in turn.

A crawler's events can make up a large part of the log. Each job therefore sums
events up to a size that the calendar or the geography bounds before all of a
user's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.functions import booked, exact_event_second, not_booked
from staylens.schema import HOTEL_KEY

# A longer pause than this, in seconds, starts a new session.
SESSION_PAUSE = 1800

# Partners proposed per hotel key, and the users two keys must share to be compared.
PARTNERS = 5
MIN_COMMON_USERS = 2

# A session of so many events looks like a machine's.
MACHINE_SESSION = 100
# Quantiles are off by one in so many events of a user at most.
QUANTILE_ACCURACY = 1000

_HOUR = 3600


def user_search_sessions(events: DataFrame) -> DataFrame:
    """Each user's sessions: their bounds, events, searches, bookings and booking rate.

    Events without a user or an exact event time are left out. Times are cut into
    slots as long as the pause: events of one slot are always in one session, so
    they are summed first, and only a user's slots are put in order.
    """
    timed = events.withColumn("second", exact_event_second()).where("second IS NOT NULL AND user_id IS NOT NULL")
    slots = timed.groupBy("user_id", F.floor(F.col("second") / SESSION_PAUSE).alias("slot")).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.min("date_time").alias("session_start"),
        F.max("date_time").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(not_booked()).alias("searches"),
        F.count_if(booked()).alias("bookings"),
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(by_time)
    sessions = (
        slots.withColumn("starts", (pause > SESSION_PAUSE).cast("int"))
        .withColumn("session", F.coalesce(F.sum("starts").over(by_time), F.lit(0)))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "searches", "bookings")],
        )
    )
    labelled = F.col("bookings") + F.col("searches")
    return sessions.select(
        "user_id",
        "session_start",
        "session_end",
        "events",
        "searches",
        "bookings",
        F.when(labelled > 0, F.col("bookings") / labelled).alias("booking_rate"),
    )


def successive_events(events: DataFrame, *values: str) -> DataFrame:
    """Each two events that follow each other in a user's log: ``user_id``, ``before`` and ``after``.

    Both are structs of ``second``, ``event_id`` and the ``values``, in the order of
    the first two. Events without a user or an exact event time are left out. Pairs
    are formed within each hour, and then between a user's hours.
    """
    timed = events.withColumn("second", exact_event_second()).where("second IS NOT NULL AND user_id IS NOT NULL")
    event = F.struct("second", "event_id", *values).alias("after")
    placed = timed.select("user_id", F.floor(F.col("second") / _HOUR).alias("hour"), event)
    hours = placed.groupBy("user_id", "hour").agg(F.max("after").alias("last"), F.min("after").alias("after"))
    within, between = Window.partitionBy("user_id", "hour").orderBy("after"), Window.partitionBy("user_id").orderBy("hour")
    pairs = placed.select("user_id", F.lag("after").over(within).alias("before"), "after").union(
        hours.select("user_id", F.lag("last").over(between).alias("before"), "after")
    )
    return pairs.where("before IS NOT NULL")


def crawler_users(events: DataFrame) -> DataFrame:
    """Users with a session as long as only a machine's, and the median pause between their events.

    The median comes from a sketch that tasks merge, so it is an estimate. Only the
    events of these users are put in order for it. They are picked by user and hour of
    the day, so that the events of a busy crawler never meet in one task.
    """
    long_session = F.col("events") >= MACHINE_SESSION
    users = (
        user_search_sessions(events)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("sessions"),
            F.count_if(long_session).alias("machine_sessions"),
            F.max("events").alias("longest_session"),
        )
        .where("machine_sessions > 0")
        .checkpoint()
    )
    hour_of_day = F.pmod(F.floor(exact_event_second() / _HOUR), F.lit(24))
    picked = users.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_of_day"))
    theirs = events.withColumn("hour_of_day", hour_of_day).join(picked, ["user_id", "hour_of_day"], "left_semi")
    pause = F.col("after.second") - F.col("before.second")
    pauses = successive_events(theirs).groupBy("user_id").agg(
        F.percentile_approx(pause, 0.5, QUANTILE_ACCURACY).cast("double").alias("median_pause")
    )
    return users.join(pauses, "user_id").select(*users.columns, "median_pause")


def returning_users_by_week(events: DataFrame) -> DataFrame:
    """For the users first seen in each week, how many came back and how many booked in every later week.

    Weeks begin on Monday. A user's events are reduced to one row a week inside each
    task, so the calendar bounds what meets for a user.
    """
    day = F.floor(exact_event_second() / (24 * _HOUR))
    # Day 0, 1970-01-01, was a Thursday.
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    weeks = (
        events.select("user_id", monday.alias("week"), booked().alias("booked"))
        .dropna(subset=["user_id", "week"])
        .groupBy("user_id", "week")
        .agg(F.coalesce(F.bool_or("booked"), F.lit(False)).alias("booked"))
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    cohorts = weeks.withColumn("first_week", first).groupBy("first_week", "week")
    return cohorts.agg(F.count("*").alias("users"), F.count_if("booked").alias("bookers"))


def booking_paths(events: DataFrame) -> DataFrame:
    """Per booking, the user's searches for that hotel key since their booking before it.

    Events are ordered by event time, then event_id; those without a user, a whole
    hotel key or an exact event time are left out. Paths are first built within
    each hour. Only an hour's first path can continue earlier ones, and only
    searches after its last booking can lead on, so at most two rows an hour are
    put in order for a user and hotel key, however busy they are.
    """
    keys = ["user_id", *HOTEL_KEY]
    timed = events.withColumn("second", exact_event_second()).where(F.col("second").isNotNull() & (booked() | not_booked()))
    timed = timed.dropna(subset=keys).withColumn("hour", F.floor(F.col("second") / _HOUR))

    def bookings_before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("booking").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    first = F.struct("second", "event_id", "date_time", "channel")
    within_hour = (
        timed.withColumn("booking", booked().cast("int"))
        .withColumn("path", bookings_before(Window.partitionBy(*keys, "hour").orderBy("second", "event_id")))
        .groupBy(*keys, "hour", "path")
        .agg(
            F.max(F.when(booked(), F.col("event_id"))).alias("event_id"),
            F.max("booking").alias("booking"),
            F.count_if(not_booked()).alias("searches"),
            F.min(F.when(not_booked(), first)).alias("first"),
        )
    )
    # A later path that ends in a booking is whole; the others get a number that all their parts share.
    whole = (F.col("path") > 0) & (F.col("booking") == 1)
    joined = (
        within_hour.where(~whole)
        # An hour's first path ends in the hour's first booking, after which its open searches follow.
        .withColumn("path", bookings_before(Window.partitionBy(*keys).orderBy("hour", "path")))
        .groupBy(*keys, "path")
        .agg(F.max("event_id").alias("event_id"), F.sum("searches").alias("searches"), F.min("first").alias("first"))
        .where("event_id IS NOT NULL")
    )
    columns = ["event_id", *keys, "searches", "first"]
    return (
        within_hour.where(whole)
        .select(*columns)
        .union(joined.select(*columns))
        .select("event_id", *keys, "searches", F.col("first.date_time").alias("first_search"), F.col("first.channel").alias("first_channel"))
    )


def similar_hotels(events: DataFrame) -> DataFrame:
    """Per hotel key, the five others whose users overlap most with its own.

    Similarity is the share of users of either key who looked at both; keys with a
    single common user don't count. Each task merges a user's visits into a set of hotel
    keys and sums equal pairs before it sends them on, so the geography bounds both. It
    also bounds the numbers of users, one row per hotel key, which every task gets.
    """
    hotels = F.sort_array(F.collect_set(F.struct(*HOTEL_KEY)))
    visits = events.dropna(subset=["user_id", *HOTEL_KEY]).groupBy("user_id").agg(hotels.alias("hotels"))
    users = F.broadcast(visits.select(F.explode("hotels").alias("hotel")).groupBy("hotel").agg(F.count("*").alias("users")))
    # Places count from 0 and slices from 1, so this is what follows the hotel key in its user's set.
    partners = F.slice("hotels", F.col("place") + 2, F.size("hotels"))
    common = (
        visits.select("hotels", F.posexplode("hotels").alias("place", "hotel"))
        .select("hotel", F.explode(partners).alias("partner"))
        .groupBy("hotel", "partner")
        .agg(F.count("*").alias("common_users"))
        .where(F.col("common_users") >= MIN_COMMON_USERS)
    )
    either = F.col("users") + F.col("partner_users") - F.col("common_users")
    pairs = (
        common.join(users, "hotel")
        .join(users.select(F.col("hotel").alias("partner"), F.col("users").alias("partner_users")), "partner")
        .withColumn("similarity", F.col("common_users") / either)
    )
    both_ways = F.explode(F.array(F.struct("hotel", "partner"), F.struct(F.col("partner").alias("hotel"), F.col("hotel").alias("partner"))))
    by_similarity = Window.partitionBy("pair.hotel").orderBy(F.desc("similarity"), "pair.partner")
    ranked = pairs.select(both_ways.alias("pair"), "common_users", "similarity").withColumn("rank", F.row_number().over(by_similarity))
    return ranked.where(F.col("rank") <= PARTNERS).select(
        *[f"pair.hotel.{key}" for key in HOTEL_KEY],
        "rank",
        *[F.col(f"pair.partner.{key}").alias(key.replace("hotel", "similar")) for key in HOTEL_KEY],
        "common_users",
        "similarity",
    )
