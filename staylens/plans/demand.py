"""Demand for places over time: totals at every level, lasting shifts, and where searches lead."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import booked, exact_event_second, not_booked
from staylens.plans.user_journeys import successive_events
from staylens.schema import HOTEL_KEY

PLACE_LEVELS = ("all", "continent", "country", "market")

# The days in which shifts are looked for, the shortest stretch in days, and what a further stretch must gain.
FIRST_DAY, LAST_DAY = date(2013, 1, 1), date(2014, 12, 31)
SHORTEST_STRETCH = 28
STRETCH_PENALTY = 10.0

# The chance that a walk goes on along a move, and how far off a score may be, as a share of it.
FOLLOW = 0.85
FLOW_ERROR = 1e-4# Steps of the walk between two stored tables.
_STEPS = 6
_DAY = 24 * 3600


def demand_subtotals(events: DataFrame) -> DataFrame:
    """Searches, bookings and users at every place level, by month and over all months.

    ``level`` and ``all_months`` tell a subtotal from a group of missing values. Each task
    sums its events per market and month, and merges each user's markets and months into a
    set before it sends them on. A user counts in a group at the first entry of their set
    that falls into it, so users add up like events, and only totals of markets and months
    are laid out for the eight groupings.
    """
    day = F.date_from_unix_date(F.floor(exact_event_second() / _DAY).cast("int"))
    dated = events.withColumn("month", F.trunc(day, "month"))
    keys = [*HOTEL_KEY, "month"]
    demand = dated.groupBy(*keys).agg(F.count_if(not_booked()).alias("searches"), F.count_if(booked()).alias("bookings"))
    visits = (
        dated.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.collect_set(F.struct(*keys)).alias("visits"))
        .select("user_id", F.inline("visits"))
    )

    def first_level(*order: str) -> Column:
        """The widest place level at which a user's visit begins a new group, if their visits come in this order."""
        in_order = Window.partitionBy("user_id").orderBy(*order)
        changes = {column: ~F.lag(column).over(in_order).eqNullSafe(F.col(column)) for column in order}
        begins = F.when(F.row_number().over(in_order) == 1, 0)
        for column in order[: order.index(HOTEL_KEY[0])]:
            begins = begins.when(changes[column], 0)
        for depth, column in enumerate(HOTEL_KEY, 1):
            begins = begins.when(changes[column], depth)
        return begins

    placed = visits.withColumn("first", first_level(*keys)).withColumn("first_in_month", first_level("month", *HOTEL_KEY))
    levels = range(len(PLACE_LEVELS))
    users = {f"{first}_{depth}": F.col(first) <= depth for first in ("first", "first_in_month") for depth in levels}
    visitors = placed.groupBy(*keys).agg(*[F.count_if(new).alias(c) for c, new in users.items()])
    markets = demand.unionByName(visitors, allowMissingColumns=True)
    groupings = [[*HOTEL_KEY[:depth], *months] for depth in levels for months in ([], ["month"])]
    totals = markets.groupingSets([[F.col(c) for c in group] for group in groupings], *keys).agg(
        (len(HOTEL_KEY) - sum(F.grouping(c).cast("int") for c in HOTEL_KEY)).alias("depth"),
        (F.grouping("month") == 1).alias("all_months"),
        *[F.sum(c).alias(c) for c in ("searches", "bookings", *users)],
        F.count("*").alias("rows"),
    )
    at_level = lambda values: F.element_at(F.array(*values), F.col("depth") + 1)
    counted = F.when(F.col("all_months"), at_level([f"first_{d}" for d in levels])).otherwise(at_level([f"first_in_month_{d}" for d in levels]))
    # An empty log has a grand total, but no group with rows.
    return totals.where("rows > 0").select(
        at_level([F.lit(level) for level in PLACE_LEVELS]).alias("level"),
        "all_months",
        *HOTEL_KEY,
        F.substring(F.col("month").cast("string"), 1, 7).alias("month"),
        "searches",
        "bookings",
        F.coalesce(counted, F.lit(0)).alias("users"),
    )


def best_stretches(counts: np.ndarray, shortest: int = SHORTEST_STRETCH, penalty: float = STRETCH_PENALTY) -> list[int]:
    """Where to begin each stretch of days so that the daily ``counts`` are steadiest within them.

    The score is the sum of N ln(N / L) over stretches of L days and N events, less
    the penalty for each stretch after the first. Of equal scores the fewest
    stretches win, then the earliest boundaries. The best way to divide the last
    days is found first, and each earlier start builds on those after it.
    """
    days, before = len(counts), np.append(0, np.cumsum(counts))
    if before[-1] * np.log(days / shortest) <= penalty:
        return [0]  # no stretch can be so dense that it is worth it
    score, stretches, following = np.full(days + 1, -np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    score[days] = penalty  # the last stretch pays for no other
    for start in range(days - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, days - shortest + 1), days)
        n = before[ends] - before[start]
        gains = n * np.log(np.maximum(n, 1) / (ends - start)) + score[ends] - penalty
        equal = ends[gains >= gains.max() - 1e-12 * max(1000.0, abs(gains.max()))]
        end = equal[stretches[equal].argmin()]
        score[start], stretches[start], following[start] = gains[ends == end][0], stretches[end] + 1, end
    found = [0]
    while following[found[-1]] < days:
        found.append(int(following[found[-1]]))
    return found


def demand_shifts(events: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """Each hotel key's stretches of steady demand, which lasting rises and falls divide.

    Events are counted per day first, so a hotel key has at most a row for each day
    when its days are put together.
    """
    start, days = (first_day - date(1970, 1, 1)).days, (last_day - first_day).days + 1
    day = F.floor(exact_event_second() / _DAY) - start
    counts = events.select(*HOTEL_KEY, day.alias("day")).where(F.col("day").between(0, days - 1)).groupBy(*HOTEL_KEY, "day").count()
    # The rows are few but take long, so they are dealt to all cores whatever their size.
    counts = counts.repartition(events.sparkSession.sparkContext.defaultParallelism * 4, *HOTEL_KEY)

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.bincount(rows["day"], rows["count"], days).astype(np.int64)
        begins = best_stretches(series)
        ends = [*begins[1:], days]
        events = np.add.reduceat(series, begins)
        made = {
            "from_day": [first_day + timedelta(days=b) for b in begins],
            "until_day": [first_day + timedelta(days=e - 1) for e in ends],
            "events": events,
            "per_day": events / np.subtract(ends, begins),
        }
        keys = rows[list(HOTEL_KEY)].iloc[[0] * len(begins)].reset_index(drop=True)
        return pd.concat([keys, pd.DataFrame(made)], axis=1)

    schema = ", ".join(f"{key} int" for key in HOTEL_KEY) + ", from_day date, until_day date, events long, per_day double"
    return counts.groupBy(*HOTEL_KEY).applyInPandas(divide, schema)


def hotel_flow_rank(events: DataFrame) -> DataFrame:
    """Hotel keys ranked by where users move on to: the share of an endless walk spent at each.

    The walk follows one of a key's onward moves, or jumps to any key. A score is a sum
    over all steps of the walk. If no key's step is more than h times its last one, none
    ever will be, so the steps to come add up to h / (1 - h) times this one at most;
    the smallest ratio bounds them from below. The walk ends when the bounds agree.
    Keys without onward moves jump to all alike, which only scales the scores. Moves
    are summed per pair of keys, so the geography bounds every step, not the log.
    """
    kept = events.dropna(subset=list(HOTEL_KEY)).withColumn("hotel", F.struct(*HOTEL_KEY))
    hotels = kept.where(exact_event_second().isNotNull() & F.col("user_id").isNotNull()).select("hotel").distinct().checkpoint()
    moves = (
        successive_events(kept, "hotel")
        .select(F.col("before.hotel").alias("hotel"), F.col("after.hotel").alias("next"))
        .where("hotel != next")
        .groupBy("hotel", "next")
        .agg(F.count("*").alias("moves"))
        .checkpoint()
    )
    chances = moves.groupBy("hotel").agg(
        F.sum("moves").alias("onward"), F.collect_list(F.struct("next", (FOLLOW * F.col("moves")).alias("moves"))).alias("moves")
    )

    # A key passes its step on to the next ones, and a row to itself with all it has.
    zero = F.lit(0.0)
    itself = F.struct("hotel", "score", F.col("step").alias("last"), "onward", "moves", zero.alias("step"))
    pass_on = lambda m: F.struct(
        m.next.alias("hotel"), zero.alias("score"), zero.alias("last"), F.lit(None).alias("onward"), F.lit(None).alias("moves"),
        (m.moves * F.col("step") / F.col("onward")).alias("step"),
    )
    messages = F.concat(F.array(itself), F.coalesce(F.transform("moves", pass_on), F.array()))
    scores = hotels.join(chances, "hotel", "left").select("*", F.lit(1.0).alias("score"), F.lit(1.0).alias("step"))
    ratio = F.col("step") / F.col("last")
    while True:
        for _ in range(_STEPS):
            sums = [F.sum(c).alias(c) for c in ("score", "last", "step")]
            scores = scores.select(F.inline(messages)).groupBy("hotel").agg(F.max("onward").alias("onward"), F.first("moves", True).alias("moves"), *sums)
            scores = scores.withColumn("score", F.col("score") + F.col("step"))
        scores = scores.checkpoint()
        moving = scores.where("last > 0").agg(F.min(ratio), F.max(ratio), F.max(F.col("step") / F.col("score")), F.sum("step")).first()
        low, high, largest, rest = [value or 0.0 for value in moving]
        least, most = low / (1 - low), high / (1 - high) if high < 1 else float("inf")
        if largest * (most - least) <= FLOW_ERROR:
            break
        if rest / (1 - FOLLOW) <= FLOW_ERROR:  # all that is left, were it to fall to one key
            least = most = 0.0
            break
    scores = scores.withColumn("score", F.col("score") + F.col("step") * (least + most) / 2)
    total = scores.agg(F.sum("score")).first()[0]
    moves_in = moves.groupBy(F.col("next").alias("hotel")).agg(F.sum("moves").alias("moves_in"))
    return scores.join(moves_in, "hotel", "left").select(
        *[f"hotel.{key}" for key in HOTEL_KEY], F.coalesce("moves_in", F.lit(0)).alias("moves_in"), (F.col("score") / F.lit(total)).alias("score")
    )
