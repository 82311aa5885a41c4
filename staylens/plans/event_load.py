"""Loading delivered CSV lines into a clean event table, with broken records set aside.

A folder loaded here has two parts, written in one pass: the clean events, typed,
and the broken records with their text and the reason why each was refused. The
names of re-sent files, which are skipped, lie beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from staylens.functions import exact_event_second
from staylens.functions.csv_text import field_count, fits_type, is_blank, leading_fields
from staylens.plans.delivery_checks import duplicate_files
from staylens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from staylens.sources.csv_reader import typed_columns

# Up to so many names of skipped files are sent to every task; of more, only a filter is.
BROADCAST_NAMES = 200_000
FILTER_SLOTS = 1 << 20

HEADER = ",".join(EVENT_COLUMNS)
BYTE_ORDER_MARK = "\ufeff"

# Spark's readers pass over names that begin with an underscore.
SKIPPED = "_skipped_files"

LOADED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("line", StringType()),
        StructField("sound", BooleanType()),
        *EVENT_SCHEMA.fields,
    ]
)


def without_files(lines: DataFrame, skipped: DataFrame, broadcast_names: int = BROADCAST_NAMES) -> DataFrame:
    """``lines`` without those of the files in ``skipped`` (file_name), which should be stored.

    Lines are never shuffled for this unless their file may be skipped: if there are
    too many names to send to every task, a filter of one byte a slot goes out
    instead, and only lines that it lets through are joined to the names.
    """
    names = skipped.select("file_name")
    if names.count() <= broadcast_names:
        return lines.join(F.broadcast(names), "file_name", "left_anti")
    slot = F.pmod(F.xxhash64("file_name"), F.lit(FILTER_SLOTS)).cast("int")
    taken = bytearray(FILTER_SLOTS)
    for (number,) in names.select(slot).distinct().collect():
        taken[number] = 1
    may_be_skipped = F.substring(F.lit(bytes(taken)), slot + 1, F.lit(1)) == F.lit(b"\x01")
    return lines.where(~may_be_skipped).unionByName(lines.where(may_be_skipped).join(names, "file_name", "left_anti").select(*lines.columns))


def checked_records(lines: DataFrame) -> DataFrame:
    """Every record of the lines: typed if it is sound, else with a ``reason``.

    Blank lines and headers, wherever they stand, are no records.
    A record is refused for its number of fields ('field_count'), a field that
    doesn't fit its column ('bad_value') or an inexact event time ('bad_time'),
    the first of these that holds. Refused records keep their ``line`` and have no
    typed values; sound ones have no ``line``.
    """
    given = lines.select("file_name", "line_no", "line")
    records = given.where(~is_blank(F.col("line")) & ~F.col("line").isin(HEADER, BYTE_ORDER_MARK + HEADER))
    fields = records.withColumn("fields", leading_fields(F.col("line"), list(EVENT_COLUMNS))).select(*given.columns, "fields.*")
    misfits = [
        (F.col(field.name) != "") & ~fits_type(F.col(field.name), field.dataType)
        for field in EVENT_SCHEMA.fields
        if field.dataType != StringType()
    ]
    reason = (
        F.when(field_count(F.col("line")) != len(EVENT_COLUMNS), "field_count")
        .when(F.exists(F.array(*misfits), lambda misfit: F.coalesce(misfit, F.lit(False))), "bad_value")
        .when(exact_event_second().isNull(), "bad_time")
    )
    sound = F.col("reason").isNull()
    typed = fields.withColumn("reason", reason).select(
        "file_name", "line_no", "reason", F.when(~sound, F.col("line")).alias("line"), sound.alias("sound"), *typed_columns(EVENT_SCHEMA)
    )
    return typed.select(*typed.columns[:5], *[F.when(F.col("sound"), F.col(c)).alias(c) for c in EVENT_COLUMNS])


def load_clean_events(lines: DataFrame, folder: str) -> None:
    """Write all records of ``lines`` to the new ``folder``, sound and broken ones apart.

    A file that repeats one of a smaller name is skipped; see ``skipped_files``.
    """
    duplicate_files(lines).write.parquet(f"{folder}/{SKIPPED}")
    kept = without_files(lines, skipped_files(lines.sparkSession, folder))
    checked_records(kept).write.mode("append").partitionBy("sound").parquet(folder)


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files that weren't loaded, each with the earlier one that it repeats."""
    return spark.read.parquet(f"{folder}/{SKIPPED}")


def loaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded records: typed values for sound ones, a reason for broken ones."""
    return spark.read.schema(LOADED_SCHEMA).parquet(folder).select("file_name", "line_no", "reason", *EVENT_COLUMNS)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The sound records as a typed event log, with the file and line each came from."""
    return spark.read.schema(LOADED_SCHEMA).parquet(folder).where("sound").select("file_name", "line_no", *EVENT_COLUMNS)


def broken_records(spark: SparkSession, folder: str) -> DataFrame:
    """The refused records with their text and the reason."""
    return spark.read.schema(LOADED_SCHEMA).parquet(folder).where("NOT sound").select("file_name", "line_no", "line", "reason")
