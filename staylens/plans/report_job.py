"""The report job as launched: read delivered CSV files, print and return the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.reports import all_reports
from staylens.plans.run_requests import ALL_REPORTS, REPORT_ARGUMENTS
from staylens.schema import REPORTS
from staylens.sources.csv_reader import read_events_csv
from staylens.sources.uri import LOCAL


# Rows of each report that are printed at most; the returned table has all.
PRINTED_ROWS = 100


def format_report(report: str, rows: list) -> str:
    """A report as a plain-text table, like ``DataFrame.show`` prints it."""
    columns = (
        ["hotel_country", "user_location_country", "count"]
        if report == "domestic"
        else ["hotel_continent", "hotel_country", "hotel_market", "count"]
    )
    cells = [[("NULL" if row[c] is None else str(row[c])) for c in columns] for row in rows]
    widths = [max([len(c)] + [len(line[i]) for line in cells]) for i, c in enumerate(columns)]
    rule = "+" + "+".join("-" * w for w in widths) + "+"
    header = "|" + "|".join(c.rjust(w) for c, w in zip(columns, widths)) + "|"
    body = ["|" + "|".join(v.rjust(w) for v, w in zip(line, widths)) + "|" for line in cells]
    return "\n".join([f"{report}:", rule, header, rule, *body, rule])


def run_reports(
    spark: SparkSession,
    path: str | None,
    file_system: str = LOCAL,
    report: str = ALL_REPORTS,
    limit: int | None = None,
    echo: bool = True,
) -> DataFrame:
    """Read the CSV files at ``path``, compute the reports once, print them in order.

    ``report`` is 'couples', 'domestic', 'family' or 'all'; ``limit`` overrides
    the rows per report (for 'all', every report's). The input is scanned once
    for all three reports. The returned table is persisted, as printing its first
    PRINTED_ROWS rows has computed it; release it with ``unpersist()``.
    """
    if not path:
        raise ValueError("an input path is required")
    if report not in REPORT_ARGUMENTS:
        raise ValueError(f"report must be one of {list(REPORT_ARGUMENTS)}, got {report!r}")
    events = read_events_csv(spark, path, file_system)
    chosen = REPORTS if report == ALL_REPORTS else (report,)
    limits = {name: (limit if name in chosen else 0) for name in REPORTS} if limit is not None else None
    if limit is None and report != ALL_REPORTS:
        limits = {name: 0 for name in REPORTS if name not in chosen}
    result = all_reports(events, limits).orderBy("report", "rank").persist()
    if echo:
        rows = result.where(F.col("rank") <= PRINTED_ROWS).orderBy("report", "rank").collect()
        for name in chosen:
            print(format_report(name, [r for r in rows if r["report"] == name]))
    return result
