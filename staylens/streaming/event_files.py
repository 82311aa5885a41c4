"""Delivered CSV event files read as a stream from a landing folder."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schema import EVENT_SCHEMA
from staylens.sources.csv_reader import CSV_OPTIONS, text_schema, typed_columns
from staylens.sources.uri import LOCAL, resolve_source_uri

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_file_name(file_path: Column, root: str) -> Column:
    """The part of a file's path below ``root`` (both with or without a scheme).

    Spark gives file paths percent-encoded, except that a plus sign stays as it is.
    """
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    root_path = re.sub(_SCHEME_AND_HOST, "", root).rstrip("/")
    path = F.regexp_replace(file_path, _SCHEME_AND_HOST, "")
    prefix = "^.*?" + re.escape(root_path) + "/" if root_path else "^/"
    return F.regexp_replace(path, prefix, "")


def read_event_file_stream(
    spark: SparkSession,
    landing: str,
    file_system: str = LOCAL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed event rows of every CSV file that appears under ``landing``, with ``source_file``.

    Parsing is the batch reader's: the fixed schema, the header skipped, bad
    values nulled field by field. The file source records which files each
    micro-batch took, so with a checkpoint every file is processed once.
    """
    uri = resolve_source_uri(landing, file_system)
    reader = spark.readStream.schema(text_schema(EVENT_SCHEMA)).options(**CSV_OPTIONS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(uri)
    return rows.select(*typed_columns(EVENT_SCHEMA), relative_file_name(F.col("_metadata.file_path"), uri).alias("source_file"))
