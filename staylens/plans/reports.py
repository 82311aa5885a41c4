"""The hotel reports: top groups by row count under a report condition.

Every report is a lazy ``DataFrame -> DataFrame`` function that needs only the
columns it reads, so it runs on the typed event log from any source. Counts are
row counts: repeated rows count each time and ``cnt`` is not a weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import (
    booked,
    children_not_booked,
    domestic_booking,
    event_month,
    no_children,
    two_adults,
)
from staylens.operators import (
    check_limit,
    count_by_key,
    ranking_order,
    top_k_by_count,
    top_k_per_group,
)
from staylens.schema import (
    COUPLES,
    DEFAULT_LIMITS,
    DOMESTIC,
    FAMILY,
    HOTEL_KEY,
    REPORT_TABLE_COLUMNS,
)

# Names of the per-hotel measures behind the three reports.
SEGMENT_MEASURES = {
    COUPLES: "couples",
    FAMILY: "unbooked_family",
    DOMESTIC: "domestic_booked",
}


def top_hotels(events: DataFrame, condition: Column, limit: int) -> DataFrame:
    """Top ``limit`` hotel keys by the number of rows meeting ``condition``."""
    limit = check_limit(limit)
    counts = count_by_key(events.where(condition), HOTEL_KEY)
    return top_k_by_count(counts, HOTEL_KEY, limit).coalesce(1)


def top_couple_hotels(events: DataFrame, limit: int = DEFAULT_LIMITS[COUPLES]) -> DataFrame:
    """Hotel keys with the most rows for exactly two adults, booked or not, children or not."""
    return top_hotels(events, two_adults(), limit)


def top_unbooked_family_hotels(events: DataFrame, limit: int = DEFAULT_LIMITS[FAMILY]) -> DataFrame:
    """Hotel keys with the most searches with children that were not bookings.

    Each row stands alone: a search counts even if the same user booked the same
    hotel in another row.
    """
    return top_hotels(events, children_not_booked(), limit)


def couple_hotels_without_children(events: DataFrame, limit: int = 3) -> DataFrame:
    """Hotel keys with the most rows for two adults and exactly zero children."""
    return top_hotels(events, two_adults() & no_children(), limit)


def booked_couple_hotels(events: DataFrame, limit: int = 3) -> DataFrame:
    """Hotel keys with the most bookings for exactly two adults."""
    return top_hotels(events, two_adults() & booked(), limit)


def domestic_bookings_by_country(events: DataFrame) -> DataFrame:
    """Domestic bookings per hotel country; ``user_location_country`` repeats it."""
    counts = count_by_key(events.where(domestic_booking()), ["hotel_country"])
    return counts.select(
        "hotel_country", F.col("hotel_country").alias("user_location_country"), "count"
    )


def top_domestic_countries(events: DataFrame, limit: int = DEFAULT_LIMITS[DOMESTIC]) -> DataFrame:
    """Countries with the most bookings by users located in the hotel's own country."""
    limit = check_limit(limit)
    counts = domestic_bookings_by_country(events)
    return top_k_by_count(counts, ["hotel_country"], limit).coalesce(1)


def top_couple_hotels_by_continent(events: DataFrame, limit: int = 3) -> DataFrame:
    """Within each hotel continent (NULL being one), the top hotel keys for two adults."""
    counts = count_by_key(events.where(two_adults()), HOTEL_KEY)
    ranked = top_k_per_group(counts, ["hotel_continent"], ["hotel_country", "hotel_market"], limit)
    return ranked.select("rank", *HOTEL_KEY, "count")


def hotel_segment_counts(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per hotel key, the row counts behind all three reports, side by side.

    One scan and one aggregation serve all three reports: each measure is a
    ``count_if`` of its condition. Rows meeting no condition are dropped before
    the aggregation, and keys with all three measures at zero are absent.
    """
    keys = [*extra_keys, *HOTEL_KEY]
    any_report = two_adults() | children_not_booked() | domestic_booking()
    return (
        events.where(any_report)
        .groupBy(*keys)
        .agg(
            F.count_if(two_adults()).alias(SEGMENT_MEASURES[COUPLES]),
            F.count_if(children_not_booked()).alias(SEGMENT_MEASURES[FAMILY]),
            F.count_if(domestic_booking()).alias(SEGMENT_MEASURES[DOMESTIC]),
        )
    )


def resolve_limits(limits: Mapping[str, int] | None = None) -> dict[str, int]:
    """Per-report limits: the defaults, overridden by ``limits``."""
    resolved = dict(DEFAULT_LIMITS)
    for report, limit in (limits or {}).items():
        if report not in resolved:
            raise ValueError(f"unknown report {report!r}; expected one of {sorted(resolved)}")
        resolved[report] = check_limit(limit)
    return resolved


def report_rows(counts: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """A segment-count table as report rows, with the ``kept`` columns; zero counts are dropped.

    Each key yields a couples, a family and a domestic row in a single pipeline, so
    the table is read once. Domestic rows are yet to be summed per country.
    """
    no_int = F.lit(None).cast("int")

    def report_row(report: str, continent: Column, market: Column, user_country: Column) -> Column:
        return F.struct(
            F.lit(report).alias("report"),
            continent.alias("hotel_continent"),
            F.col("hotel_country").alias("hotel_country"),
            market.alias("hotel_market"),
            user_country.alias("user_location_country"),
            F.col(SEGMENT_MEASURES[report]).cast("bigint").alias("count"),
        )

    rows = counts.select(
        *kept,
        F.explode(
            F.array(
                report_row(COUPLES, F.col("hotel_continent"), F.col("hotel_market"), no_int),
                report_row(DOMESTIC, no_int, no_int, F.col("hotel_country")),
                report_row(FAMILY, F.col("hotel_continent"), F.col("hotel_market"), no_int),
            )
        ).alias("row"),
    ).select(*kept, "row.*")
    return rows.where(F.col("count") > 0)


def within_limits(limits: Mapping[str, int] | None = None) -> Column:
    """The row's ``rank`` is within its report's limit."""
    resolved = resolve_limits(limits)
    report_limit = F.lit(0)
    for report, limit in resolved.items():
        report_limit = F.when(F.col("report") == report, F.lit(limit)).otherwise(report_limit)
    return (F.col("rank") <= max(resolved.values(), default=0)) & (F.col("rank") <= report_limit)


def ranked_report_rows(counts: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Every row of the three reports, ranked, from a per-hotel segment-count table.

    Ranks are per report (and per ``partition_cols``).
    """
    group_cols = [*partition_cols, "report", *HOTEL_KEY, "user_location_country"]
    merged = report_rows(counts, partition_cols).groupBy(*group_cols).agg(F.sum("count").alias("count"))
    window = Window.partitionBy(*partition_cols, "report").orderBy(*ranking_order(HOTEL_KEY))
    return merged.withColumn("rank", F.row_number().over(window)).select(*partition_cols, *REPORT_TABLE_COLUMNS)


def reports_from_segment_counts(
    counts: DataFrame,
    limits: Mapping[str, int] | None = None,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """The three reports up to their limits, from a per-hotel segment-count table.

    The ``rank <= limit`` filter becomes a partial group limit before the shuffle, so
    only a few rows per report move.
    """
    return ranked_report_rows(counts, partition_cols).where(within_limits(limits))


def all_reports(events: DataFrame, limits: Mapping[str, int] | None = None) -> DataFrame:
    """The three reports in one table, from one scan of the events.

    Rows are (report, rank, hotel key, user_location_country, count); couples and
    family rows have no user country, domestic rows have only the two countries.
    """
    return reports_from_segment_counts(hotel_segment_counts(events), limits)


def monthly_reports(events: DataFrame, limits: Mapping[str, int] | None = None) -> DataFrame:
    """The three reports for each calendar month of event time, in one scan.

    Rows whose event time does not start with a ``yyyy-MM-dd`` date are left out.
    """
    dated = events.withColumn("month", event_month()).where(F.col("month").isNotNull())
    counts = hotel_segment_counts(dated, extra_keys=["month"])
    return reports_from_segment_counts(counts, limits, partition_cols=["month"])


def hotel_booking_rates(events: DataFrame) -> DataFrame:
    """Per hotel key: searches, bookings and the share of its events that were bookings.

    Only rows with a flag of exactly 0 or 1 count; ``booking_rate`` is
    bookings / (searches + bookings), NULL for a key with neither.
    """
    counts = events.groupBy(*HOTEL_KEY).agg(
        F.count_if(F.col("is_booking") == 0).alias("searches"),
        F.count_if(F.col("is_booking") == 1).alias("bookings"),
    )
    labelled = F.col("searches") + F.col("bookings")
    return counts.select(
        *HOTEL_KEY,
        "searches",
        "bookings",
        F.when(labelled > 0, F.col("bookings") / labelled).alias("booking_rate"),
    )


def room_nights(events: DataFrame, *keys: str) -> DataFrame:
    """Stays and rooms taken on each night, per hotel key and any further ``keys`` of the events.

    A booking counts if it has rooms and two real dates written yyyy-MM-dd, the
    check-out the later. Equal stays are summed before they are laid out as nights,
    so popular dates cost no more than others.
    """
    dates = {c: F.when(F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd")) for c in ("srch_ci", "srch_co")}
    stays = (
        events.where(booked() & (F.col("srch_rm_cnt") > 0))
        .select(*HOTEL_KEY, *keys, "srch_rm_cnt", dates["srch_ci"].alias("arrival"), dates["srch_co"].alias("departure"))
        .where(F.col("departure") > F.col("arrival"))
        .groupBy(*HOTEL_KEY, *keys, "arrival", "departure")
        .agg(F.count("*").alias("stays"), F.sum("srch_rm_cnt").alias("rooms"))
    )
    nights = F.explode(F.sequence("arrival", F.date_sub("departure", 1)))
    return stays.select(*HOTEL_KEY, *keys, nights.alias("night"), "stays", "rooms")


def nightly_room_demand(events: DataFrame) -> DataFrame:
    """Stays and rooms taken per hotel key and night, from the dates of all bookings."""
    return (
        room_nights(events)
        .groupBy(*HOTEL_KEY, "night")
        .agg(F.sum("stays").alias("stays"), F.sum("rooms").alias("rooms"))
    )
