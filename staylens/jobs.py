"""Ready-to-run jobs over a data folder.

Each job takes a ``SparkSession`` and the folder holding the columnar tables
(``stay_events.parquet``, ``stay_event_lines.parquet``, ``run_requests.parquet``,
``tracked_events.parquet``) and returns a ``DataFrame``. Most run nothing until the
caller acts on it; models, the full ranking and loading start work at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.functions import (
    booked,
    domestic,
    not_booked,
    two_adults,
    with_children,
)
from staylens.operators import count_by_key as count_rows_by_key
from staylens.operators import number_rows, ranking_order, single_partition
from staylens.operators import top_k_by_count as top_k_rows_by_count
from staylens.plans import data_checks, delivery_checks, demand, estimates, event_load, models, reports, room_forecast, tracker_log, user_journeys
from staylens.plans import run_requests as requests
from staylens.schema import EVENT_COLUMNS, HOTEL_KEY
from staylens.sources import read_event_lines, read_events, read_run_requests, read_tracked_events

# Size of the hotel-key leaderboard.
LEADERBOARD_SIZE = 10


def _filtered(spark: SparkSession, data_dir: str, condition) -> DataFrame:
    return read_events(spark, data_dir).where(condition).select(*EVENT_COLUMNS)


def project_hotel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel key of every event row."""
    return data_checks.project_hotel_key(read_events(spark, data_dir))


def filter_two_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows whose adult-count text reads as exactly two."""
    return _filtered(spark, data_dir, two_adults())


def filter_domestic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows whose user is located in the hotel's country."""
    return _filtered(spark, data_dir, domestic())


def filter_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows."""
    return _filtered(spark, data_dir, booked())


def filter_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose search included at least one child."""
    return _filtered(spark, data_dir, with_children())


def filter_not_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search rows that were not bookings."""
    return _filtered(spark, data_dir, not_booked())


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with children that were not bookings: both conditions at once."""
    return _filtered(spark, data_dir, with_children() & not_booked())


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per hotel key over the whole log."""
    return count_rows_by_key(read_events(spark, data_dir), HOTEL_KEY)


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel key ranked by its rows, 1..n, without gathering them into one task."""
    counts = count_rows_by_key(read_events(spark, data_dir), HOTEL_KEY)
    return number_rows(counts, ranking_order(HOTEL_KEY))


def top_k_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hotel keys with the most rows, ranked."""
    counts = count_rows_by_key(read_events(spark, data_dir), HOTEL_KEY)
    return top_k_rows_by_count(counts, HOTEL_KEY, LEADERBOARD_SIZE, rank_col="rank")


def single_partition_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest hotel keys, delivered as one partition in rank order."""
    return single_partition(top_k_by_count(spark, data_dir), ["rank"])


def parse_adult_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct adult-count text reads, with its row count."""
    return data_checks.adult_count_readings(read_events(spark, data_dir))


def top_couple_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 hotel keys for two adults."""
    return reports.top_couple_hotels(read_events(spark, data_dir))


def top_domestic_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country with the most domestic bookings."""
    return reports.top_domestic_countries(read_events(spark, data_dir))


def top_unbooked_family_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 hotel keys for unbooked searches with children."""
    return reports.top_unbooked_family_hotels(read_events(spark, data_dir))


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports at their default limits, from one scan."""
    return reports.all_reports(read_events(spark, data_dir))


def hotel_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel key, the three report measures side by side."""
    return reports.hotel_segment_counts(read_events(spark, data_dir))


def domestic_bookings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic bookings for every country."""
    return reports.domestic_bookings_by_country(read_events(spark, data_dir))


def couple_hotels_without_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 hotel keys for two adults with no children."""
    return reports.couple_hotels_without_children(read_events(spark, data_dir))


def booked_couple_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 hotel keys by two-adult bookings."""
    return reports.booked_couple_hotels(read_events(spark, data_dir))


def top_couple_hotels_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 two-adult hotel keys within each hotel continent."""
    return reports.top_couple_hotels_by_continent(read_events(spark, data_dir))


def monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports per calendar month of event time."""
    return reports.monthly_reports(read_events(spark, data_dir))


def filter_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by each report condition."""
    return data_checks.filter_row_counts(read_events(spark, data_dir))


def hotel_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel markets whose rows disagree on the continent."""
    return data_checks.hotel_key_conflicts(read_events(spark, data_dir))


def approx_top_couple_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the top 3 two-adult hotel keys."""
    return estimates.approx_top_couple_hotels(read_events(spark, data_dir))


def approx_top_unbooked_family_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the top 3 unbooked family hotel keys."""
    return estimates.approx_top_unbooked_family_hotels(read_events(spark, data_dir))


def approx_top_domestic_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the top domestic-booking country."""
    return estimates.approx_top_domestic_countries(read_events(spark, data_dir))


def approx_distinct_users_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per hotel key."""
    return estimates.approx_distinct_users_by_hotel(read_events(spark, data_dir))


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking model trained on older events, scored on later ones: counts and AUC."""
    return models.booking_propensity(read_events(spark, data_dir))


def hotel_cluster_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five proposed hotel clusters per later booking, scored by MAP@5."""
    return models.hotel_cluster_top5(read_events(spark, data_dir))


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, address and row limit of every submitted run."""
    return requests.validate_run_requests(read_run_requests(spark, data_dir))


def run_requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports of every acceptable run, over the delivered files that its path names."""
    return requests.run_requested_reports(read_run_requests(spark, data_dir), read_event_lines(spark, data_dir))


def resolve_source_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address each submitted path resolves to, or its rejection."""
    return requests.resolve_request_uris(read_run_requests(spark, data_dir))


def csv_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: blank lines, header, records, short/long records, bad fields."""
    return delivery_checks.csv_line_quality(read_event_lines(spark, data_dir))


def duplicate_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier file line for line."""
    return delivery_checks.duplicate_files(read_event_lines(spark, data_dir))


def nightly_room_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and rooms booked per hotel key and night."""
    return reports.nightly_room_demand(read_events(spark, data_dir))


def forecast_room_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms booked, expected and taken per hotel key on each of 28 coming nights."""
    return room_forecast.forecast_room_demand(read_events(spark, data_dir))


def hotel_booking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, bookings and booking rate per hotel key."""
    return reports.hotel_booking_rates(read_events(spark, data_dir))


def user_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' sessions with their searches, bookings and booking rate."""
    return user_journeys.user_search_sessions(read_tracked_events(spark, data_dir))


def booking_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searches that led to each booking."""
    return user_journeys.booking_paths(read_tracked_events(spark, data_dir))


def similar_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hotel keys seen by the same users, for each hotel key."""
    return user_journeys.similar_hotels(read_events(spark, data_dir))


def crawler_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose sessions look like a machine's."""
    return user_journeys.crawler_users(read_tracked_events(spark, data_dir))


def returning_users_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users of each week, and how many of them came back or booked in later weeks."""
    return user_journeys.returning_users_by_week(read_events(spark, data_dir))


def events_sent_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked events that repeat another one, and which."""
    return tracker_log.events_sent_twice(read_tracked_events(spark, data_dir))


def demand_known_at_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookings of its hotel key that had arrived when each search was made."""
    return tracker_log.demand_known_at_search(read_tracked_events(spark, data_dir))


def demand_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, bookings and users for every place and month, with all subtotals."""
    return demand.demand_subtotals(read_events(spark, data_dir))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady demand of every hotel key."""
    return demand.demand_shifts(read_events(spark, data_dir))


def hotel_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel keys ranked by where users' searches lead."""
    return demand.hotel_flow_rank(read_tracked_events(spark, data_dir))


def score_tracked_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking chance and five likely hotel clusters for each tracked event."""
    return models.score_searches(read_events(spark, data_dir), read_tracked_events(spark, data_dir))


def load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered lines into a new folder beside the session's checkpoints; returns all records.

    A session without a checkpoint folder gets it in its warehouse.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    shared = shared or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/loaded-events-{uuid.uuid4().hex}"
    event_load.load_clean_events(read_event_lines(spark, data_dir), folder)
    return event_load.loaded_records(spark, folder)
