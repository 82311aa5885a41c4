"""Checking submitted report jobs, and running them all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import children_not_booked, domestic_booking, two_adults
from staylens.functions.csv_text import is_blank, leading_fields
from staylens.plans.event_load import without_files
from staylens.plans.reports import SEGMENT_MEASURES, ranked_report_rows
from staylens.schema import (
    COUPLES,
    DEFAULT_LIMITS,
    DOMESTIC,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    FAMILY,
    HOTEL_KEY,
    REPORT_TABLE_COLUMNS,
    REPORTS,
)
from staylens.sources.csv_reader import typed_columns
from staylens.sources.uri import FILE_SYSTEMS, source_uri_column

# The report argument of a job: one report by name, or all three.
ALL_REPORTS = "all"
REPORT_ARGUMENTS = (*REPORTS, ALL_REPORTS)

# The folder that delivered files lie in, as their names and the runs' paths write it.
DELIVERY_ROOT = "drop/"


def checked_requests(requests: DataFrame) -> DataFrame:
    """Per run: the first failing check (or 'ok'), the address it opens, its row limit and its report.

    Checks, in order: a non-empty path ('no_path'), a file system of exactly
    'local' or 'hdfs' ('bad_file_system'), a known report ('bad_report') and a
    non-negative limit ('bad_limit'). A NULL limit means each report's default;
    for 'all' it stays NULL because each report keeps its own.
    """
    path = F.col("input_path")
    file_system = F.col("file_system")
    report = F.col("report")
    limit = F.col("row_limit")
    status = (
        F.when(path.isNull() | (path == ""), F.lit("no_path"))
        .when(~F.coalesce(file_system.isin(*FILE_SYSTEMS), F.lit(False)), F.lit("bad_file_system"))
        .when(~F.coalesce(report.isin(*REPORT_ARGUMENTS), F.lit(False)), F.lit("bad_report"))
        .when(limit < 0, F.lit("bad_limit"))
        .otherwise(F.lit("ok"))
    )
    default_limit = F.lit(None).cast("bigint")
    for name, value in DEFAULT_LIMITS.items():
        default_limit = F.when(report == name, F.lit(value).cast("bigint")).otherwise(default_limit)
    checked = requests.select("run_id", status.alias("status"), path, file_system, limit, report)
    ok = F.col("status") == "ok"
    return checked.select(
        "run_id",
        "status",
        F.when(ok, source_uri_column(path, file_system)).alias("uri"),
        F.when(ok, F.coalesce(limit, default_limit)).alias("effective_limit"),
        "report",
    )


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """Per run: its status, address and row limit; see ``checked_requests``."""
    return checked_requests(requests).drop("report")


def requested_targets(requests: DataFrame, root: str) -> DataFrame:
    """A row (run_id, report, row_limit, target) for each report that an acceptable run asks for.

    The target is the run's path from the last ``root`` on; runs without it are left out.
    """
    sound = checked_requests(requests).where((F.col("status") == "ok") & F.contains("uri", F.lit(root)))
    reports = F.when(F.col("report") == ALL_REPORTS, F.lit(list(REPORTS))).otherwise(F.array("report"))
    default = F.element_at(F.create_map(*[F.lit(x) for pair in DEFAULT_LIMITS.items() for x in pair]), F.col("report"))
    return sound.select(
        "run_id",
        F.explode(reports).alias("report"),
        "effective_limit",
        F.concat(F.lit(root), F.substring_index("uri", root, -1)).alias("target"),
    ).select("run_id", "report", F.coalesce("effective_limit", default).alias("row_limit"), "target")


def run_requested_reports(requests: DataFrame, lines: DataFrame, root: str = DELIVERY_ROOT) -> DataFrame:
    """The reports of all acceptable runs, each over the delivered files that its path names.

    A path names a file, or a folder with all files below it. The first line of a file
    that isn't blank is its header. However many runs name a file, its text is read once
    and reduced to counts per hotel key; runs with the same path share one ranking. Text
    of files that no run names isn't parsed.
    """
    wanted = requested_targets(requests, root).checkpoint()
    names = lines.select("file_name").distinct()
    parts = F.split("file_name", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    asked = wanted.where("row_limit > 0").select("target").distinct()
    named = names.select("file_name", F.explode(folders).alias("target")).join(asked, "target").checkpoint()
    unread = names.join(named, "file_name", "left_anti").checkpoint()

    counts = file_segment_counts(without_files(lines.select("file_name", "line_no", "line"), unread))
    totals = counts.join(named, "file_name").groupBy("target", *HOTEL_KEY).agg(*[F.sum(m).alias(m) for m in SEGMENT_MEASURES.values()])
    ranked = ranked_report_rows(totals, ["target"])
    return wanted.join(ranked, ["target", "report"]).where("rank <= row_limit").select("run_id", *REPORT_TABLE_COLUMNS)


def file_segment_counts(lines: DataFrame) -> DataFrame:
    """Per file and hotel key, the row counts behind the three reports, from the text of delivered files.

    Which line is a file's header is known only once all are seen. So the first line of
    each group is kept beside its counts, and the file's first is taken off again.
    """
    fields = leading_fields(F.col("line"), list(EVENT_COLUMNS))
    records = lines.where(~is_blank(F.col("line"))).select("file_name", "line_no", fields.alias("fields"))
    typed = records.select("file_name", "line_no", "fields.*").select("file_name", "line_no", *typed_columns(EVENT_SCHEMA))
    conditions = {COUPLES: two_adults(), FAMILY: children_not_booked(), DOMESTIC: domestic_booking()}
    measures = {SEGMENT_MEASURES[report]: F.coalesce(condition, F.lit(False)).cast("long") for report, condition in conditions.items()}
    flagged = typed.select("file_name", "line_no", *HOTEL_KEY, *[flag.alias(m) for m, flag in measures.items()])
    counts = flagged.groupBy("file_name", *HOTEL_KEY).agg(
        *[F.sum(m).alias(m) for m in measures], F.min(F.struct("line_no", *measures)).alias("first")
    )
    header = F.col("first.line_no") == F.min("first.line_no").over(Window.partitionBy("file_name"))
    taken_off = [(F.col(m) - F.when(F.col("header"), F.col(f"first.{m}")).otherwise(0)).alias(m) for m in measures]
    return counts.withColumn("header", header).select("file_name", *HOTEL_KEY, *taken_off)


def resolve_request_uris(requests: DataFrame) -> DataFrame:
    """For each run with a path: the address the reader would open, or a rejection.

    Only the file system is checked; the path is used exactly as given.
    """
    with_path = requests.where(F.col("input_path").isNotNull())
    uri = source_uri_column(F.col("input_path"), F.col("file_system"))
    known = F.coalesce(F.col("file_system").isin(*FILE_SYSTEMS), F.lit(False))
    return with_path.select("run_id", uri.alias("uri"), (~known).alias("rejected"))
