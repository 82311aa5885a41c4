"""Clean events kept current while files are delivered, each file counted once.

Whole files arrive in any order. Every micro-batch adds two folders: its records,
sound and broken ones apart, and the fingerprints of its files. A file that repeats
one of a smaller name has no records. If the smaller name arrives later, the
fingerprints tell readers to leave the earlier arrival out, so the table doesn't depend on
the order. Both folders are named for the batch, and a batch that is run again
after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staylens.plans.delivery_checks import PRINT_PARTS, file_prints, repeated_files
from staylens.plans.event_load import LOADED_SCHEMA, checked_records, without_files
from staylens.schema import EVENT_COLUMNS
from staylens.sources.uri import LOCAL, resolve_source_uri
from staylens.streaming.event_files import relative_file_name

PRINTS_SCHEMA = StructType([StructField("file_name", StringType())] + [StructField(c, LongType()) for c in ("lines", *PRINT_PARTS)])


def read_line_stream(spark: SparkSession, landing: str, file_system: str = LOCAL, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of every file that appears under ``landing``: ``file_name``, ``line_no`` from 1, and ``line``.

    A file is read as one value so that its lines can be numbered; a delivered file
    has a few thousand lines.
    """
    uri = resolve_source_uri(landing, file_system)
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = relative_file_name(F.col("_metadata.file_path"), uri)
    # The line break after the last line doesn't begin another one.
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    files = reader.text(uri, wholetext=True, recursiveFileLookup=True).where("value != ''").select(name.alias("file_name"), F.posexplode(lines).alias("at", "line"))
    return files.select("file_name", (F.col("at") + 1).cast("long").alias("line_no"), "line")


def _records(output: str) -> str:
    return f"{output.rstrip('/')}/records"


def _prints(output: str) -> str:
    return f"{output.rstrip('/')}/files"


def _known_files(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The fingerprints of all files so far, or of those in batches ``before`` that number."""
    schema = StructType([*PRINTS_SCHEMA.fields, StructField("batch", LongType())])
    folder = spark._jvm.org.apache.hadoop.fs.Path(_prints(output))
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    known = spark.read.schema(schema).parquet(_prints(output))
    return known if before is None else known.where(F.col("batch") < before)


def start_clean_event_stream(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Load the streamed ``lines`` (file_name, line_no, line) into clean events under ``output``.

    All lines of a file must come in one micro-batch, as ``read_line_stream`` gives them.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # read for the fingerprints and for the records
        prints, records = f"{_prints(output)}/batch={batch_id}", f"{_records(output)}/batch={batch_id}"
        file_prints(batch).write.mode("overwrite").parquet(prints)
        arrived = spark.read.schema(PRINTS_SCHEMA).parquet(prints)
        known = _known_files(spark, output, before=batch_id).select(*arrived.columns)
        copies = repeated_files(arrived.unionByName(known)).join(arrived.select("file_name"), "file_name", "left_semi").persist()
        checked_records(without_files(batch, copies)).write.mode("overwrite").partitionBy("sound").parquet(records)
        copies.unpersist()
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _current(spark: SparkSession, output: str) -> DataFrame:
    known = _known_files(spark, output)
    if known.isEmpty():
        return spark.createDataFrame([], LOADED_SCHEMA)
    records = spark.read.schema(LOADED_SCHEMA).option("basePath", _records(output)).parquet(f"{_records(output)}/batch=*")
    return without_files(records, repeated_files(known))


def streamed_records(spark: SparkSession, output: str) -> DataFrame:
    """All records so far: typed values for sound ones, a reason for broken ones."""
    return _current(spark, output).select("file_name", "line_no", "reason", *EVENT_COLUMNS)


def streamed_clean_events(spark: SparkSession, output: str) -> DataFrame:
    """The sound records so far as a typed event log, with the file and line each came from."""
    return _current(spark, output).where("sound").select("file_name", "line_no", *EVENT_COLUMNS)


def streamed_broken_records(spark: SparkSession, output: str) -> DataFrame:
    """The refused records so far with their text and the reason."""
    return _current(spark, output).where("NOT sound").select("file_name", "line_no", "line", "reason")
