"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words on white space: the space and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
#: ASCII characters that are neither digits nor letters, and so end a word.
NON_WORD_RUN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def blank_separated_words(text: Column) -> Column:
    """The words of ``text`` between white space; no words for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, BLANK_RUN)))


def totals_before(lengths: Column) -> Column:
    """For each element of an integer array, the sum of the elements before it.

    Sums are taken per block first, so the work grows with the length of the
    array and not with its square.
    """
    zero = F.lit(0).cast("long")

    def total(part: Column) -> Column:
        return F.aggregate(part, zero, lambda acc, x: acc + x)

    def within(values: Column, offsets: Column) -> Column:
        def before(_: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            return F.get(offsets, block) + total(F.slice(values, block * _BLOCK + 1, i % _BLOCK))

        return F.transform(values, before)

    def blocks(values: Column) -> Column:
        count = F.floor((F.size(values) - 1) / _BLOCK).cast("int")
        sums = F.transform(F.sequence(F.lit(0), count), lambda b: total(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))))
        return F.aggregate(sums, F.array(zero), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    return let(
        lengths,
        lambda values: F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(
            let(blocks(values), lambda offsets: within(values, offsets))
        ),
    )


def all_of(conditions: list[Column]) -> Column:
    """True when every condition holds."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def set_aside(df: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and all others in one column ``others``, so that their names can't clash with new ones."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*others, F.lit(None).alias("nothing")).alias("others"))


def brought_back(df: DataFrame, columns: list[str], used: list[str], added: list[str]) -> DataFrame:
    """The original ``columns`` of a table after ``set_aside``, then the ``added`` ones, which replace any of their name."""
    place = lambda c: F.col(c) if c in used else F.col("others")[c].alias(c)
    return df.select(*[place(c) for c in columns if c not in added], *added)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors share: ``spark.checkpoint.dir``.

    Only a session without that setting gets a folder here, beside its warehouse.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that lost executors cost no more than a read."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a new Parquet table in the shared folder, for loops.

    A checkpoint passes on what its plan says of the columns. Over several rounds of joins
    that grows until planning takes longer than the work; a table starts afresh.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
