"""Boilerplate lines, found by how common they are within their own site.

A menu or footer stands on most pages of one site and nowhere else, so each line
is judged by the share of its site's pages that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.expressions import BLANKS, stored
from staylens.sources.tables import read_table

#: A line on more than this share of its site's pages is boilerplate.
MAX_SHARE = 0.2
#: A line on fewer pages is never boilerplate, however small the site.
MIN_PAGES = 3
#: Largest set of boilerplate lines that is sent to every task, in lines.
BROADCAST_LINES = 1_000_000


def _key(line: Column) -> Column:
    """Lines are equal if they differ only in the white space around them."""
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) == ""


def boilerplate_lines(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE
) -> DataFrame:
    """One row per site that has boilerplate: ``host`` and the keys of its ``lines``.

    Copies of a page count as one page, so that a text that was crawled many
    times isn't taken for boilerplate. Each site has few such lines: at most the
    lines of a mean page divided by ``max_share``.
    """
    page = F.xxhash64(F.col(text_col))
    pages = docs.where(F.col(host_col).isNotNull() & F.col(text_col).isNotNull())
    totals = pages.select(F.col(host_col).alias("host"), page.alias("page")).distinct().groupBy("host").count()
    lines = F.filter(F.split(text_col, "\n"), lambda line: ~_is_blank(line))
    counts = (
        pages.select(F.col(host_col).alias("host"), page.alias("page"), F.explode(F.transform(lines, _key)).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= MIN_PAGES)
    )
    return (
        counts.join(totals, "host")
        .where(F.col("pages") > max_share * F.col("count"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE
) -> DataFrame:
    """Every document, its text without the lines that are boilerplate on its site.

    Blank lines stay, and so do NULL and empty texts and documents without a
    site. Repeated rows are cleaned alike. A text whose every line is boilerplate
    becomes empty. Columns keep their names and order.
    """
    found = stored(boilerplate_lines(docs, host_col, text_col, max_share))
    n_lines = found.agg(F.sum(F.size("lines"))).first()[0] or 0
    if n_lines <= BROADCAST_LINES:
        found = F.broadcast(found)
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: _is_blank(line) | ~F.array_contains("lines", _key(line))), "\n"
    )
    return (
        docs.select(F.struct("*").alias("row"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
        .join(found, "host", "left")
        .withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept))
        .select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that its source repeats on many pages taken out."""
    docs = read_table(spark, data_dir, "documents")
    lines = lambda text: F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n")))
    return (
        drop_boilerplate(docs.select("doc_id", "source", "text", lines("text").alias("n_lines")))
        .withColumn("n_dropped", F.when(F.col("text") == "", F.col("n_lines")).otherwise(F.col("n_lines") - lines("text")))
        .select("doc_id", "source", "text", "n_lines", "n_dropped")
    )
