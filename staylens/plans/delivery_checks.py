"""Checks on delivered CSV files, held as a table of (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.csv_text import field_count, fits_type, is_blank, leading_fields
from staylens.schema import EVENT_SCHEMA

FIELD_COUNT = len(EVENT_SCHEMA.fields)
PRINT_PARTS = tuple(f"print_{i}" for i in range(4))


def csv_line_quality(lines: DataFrame) -> DataFrame:
    """Per file: line count, blank lines, header, records, short and long records, bad fields.

    The first non-blank line of a file is its header; every other non-blank line
    is a record. One aggregation per file does it all: totals are taken over all
    non-blank lines and the header's share, picked with ``min_by`` on the line
    number, is subtracted, so no window or self-join is needed.
    """
    names = list(EVENT_SCHEMA.fieldNames())
    bad_fields = F.lit(0)
    for field in EVENT_SCHEMA.fields:
        text = F.col(f"fields.{field.name}")
        bad = (text != "") & ~fits_type(text, field.dataType)
        bad_fields = bad_fields + F.coalesce(bad.cast("int"), F.lit(0))
    per_line = (
        lines.select("file_name", "line_no", "line")
        .withColumn("blank", is_blank(F.col("line")))
        .withColumn("fields", F.when(~F.col("blank"), leading_fields(F.col("line"), names)))
        .withColumn("field_count", field_count(F.col("line")))
        .select(
            "file_name",
            "line_no",
            "blank",
            (F.col("field_count") < FIELD_COUNT).cast("int").alias("short"),
            (F.col("field_count") > FIELD_COUNT).cast("int").alias("long"),
            bad_fields.alias("bad"),
        )
    )
    record = ~F.col("blank")
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(record).alias("non_blank"),
        *[F.sum(F.when(record, F.col(c))).alias(f"{c}_all") for c in ("short", "long", "bad")],
        *[F.min_by(c, F.when(record, F.col("line_no"))).alias(f"{c}_header") for c in ("short", "long", "bad")],
    )
    has_header = F.col("non_blank") > 0

    def header_share(name: str):
        return F.when(has_header, F.col(f"{name}_header")).otherwise(0)

    return per_file.select(
        "file_name",
        "lines",
        "blank",
        has_header.cast("int").alias("header"),
        (F.col("non_blank") - has_header.cast("bigint")).alias("records"),
        (F.coalesce(F.col("short_all"), F.lit(0)) - header_share("short")).cast("bigint").alias("short"),
        (F.coalesce(F.col("long_all"), F.lit(0)) - header_share("long")).cast("bigint").alias("long"),
        (F.coalesce(F.col("bad_all"), F.lit(0)) - header_share("bad")).cast("bigint").alias("bad_fields"),
    )


def file_prints(lines: DataFrame) -> DataFrame:
    """Each file's fingerprint: ``lines``, their number, and four parts of 60 bits each.

    The parts are the XOR of every line's SHA-256, taken with the line number so that
    order matters. Different files share a fingerprint with a chance of 2^-240, so
    equal ones mean equal content, and no text is shuffled or gathered.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    # 15 hexadecimal digits at a time fit a BIGINT.
    parts = {name: F.conv(F.substring("digest", 15 * i + 1, 15), 16, 10).cast("bigint") for i, name in enumerate(PRINT_PARTS)}
    return (
        lines.select("file_name", digest.alias("digest"))
        .groupBy("file_name")
        .agg(F.count("*").alias("lines"), *[F.bit_xor(part).alias(name) for name, part in parts.items()])
    )


def repeated_files(prints: DataFrame) -> DataFrame:
    """Files that share their fingerprint with one of a smaller name, which is ``same_as``."""
    same = Window.partitionBy("lines", *PRINT_PARTS)
    copies = prints.withColumn("same_as", F.min("file_name").over(same)).where(F.col("file_name") != F.col("same_as"))
    return copies.select("file_name", "same_as", "lines")


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats a file with a smaller name, line for line. The text is read once."""
    return repeated_files(file_prints(lines))
