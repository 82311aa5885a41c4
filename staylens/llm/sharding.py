"""Shards of equal size, cut at boundaries found from a weighted sample.

Records are ordered by a hash of their text, so copies of a text lie together. A
sample that favours large records, but has small ones too, gives quantile boundaries, which deal the
records into many ranges of similar size. A range that comes out overfull is
subdivided at further sample points. Ranges are then laid end to end, and each
shard takes an equal stretch of the whole length.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.expressions import brought_back, set_aside, stored
from staylens.sources.tables import read_table

SHARDS = 16
#: Ranges for each shard: a shard's size is off by about one range at most.
RANGES_PER_SHARD = 64
#: Expected sample points for each range. The driver holds this many per range.
SAMPLES_PER_RANGE = 16
#: A range is overfull when it holds this many times its share.
OVERFULL = 2

_LOWEST = -(2**63)


def _sample(records: DataFrame, points: int) -> list[tuple[int, int]]:
    """About ``points`` sorted (group, tie) keys, drawn with a chance that grows with weight.

    The draw is a hash of the record, so a retried task draws the same records.
    """
    total = records.agg(F.sum("weight")).first()[0] or 0
    if not total:
        return []
    chance = F.pmod(F.xxhash64("group", "tie", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = records.where(chance < F.col("weight") * (points / total)).select("group", "tie").collect()
    return sorted({(r["group"], r["tie"]) for r in drawn})


def _whole_groups(keys: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Move each boundary to the start of its group, unless the group spans several ranges."""
    often = {a[0] for a, b in zip(keys, keys[1:]) if a[0] == b[0]}
    return sorted({(group, tie if group in often else _LOWEST) for group, tie in keys})


def _quantiles(keys: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    return sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []


def _range_of(boundaries: list[tuple[int, int]]) -> Column:
    """How many of the sorted boundaries are at or below a record, by binary search."""
    if not boundaries:
        return F.lit(0)
    groups, ties = (F.lit(list(column)) for column in zip(*boundaries))
    steps = F.lit([1 << k for k in reversed(range(len(boundaries).bit_length()))])

    def step(low: Column, by: Column) -> Column:
        group, tie = (F.get(column, low + by - 1) for column in (groups, ties))
        reached = (group < F.col("group")) | ((group == F.col("group")) & (tie <= F.col("tie")))
        return F.when(reached, low + by).otherwise(low)

    return F.aggregate(steps, F.lit(0), step)


def _subdivide(records: DataFrame, boundaries: list, keys: list, ranges: int) -> list:
    """Add sample points as boundaries inside every range that holds too much."""
    weights = records.groupBy(_range_of(boundaries).alias("part")).agg(F.sum("weight").alias("weight")).collect()
    limit = OVERFULL * sum(r["weight"] for r in weights) / ranges
    more = []
    for part, weight in weights:
        if weight > limit:
            low = bisect_left(keys, boundaries[part - 1]) if part else 0
            high = bisect_left(keys, boundaries[part]) if part < len(boundaries) else len(keys)
            more += _quantiles(keys[low:high], int(OVERFULL * weight / limit) + 1)
    return sorted({*boundaries, *more})


def _weighted(records: DataFrame) -> DataFrame:
    """Add ``weight``: the record's size and that of a mean record, so that a range is bounded in rows as well."""
    mean = records.agg(F.avg("size")).first()[0] or 0
    return records.withColumn("weight", F.col("size") + F.lit(int(mean)))


def range_boundaries(records: DataFrame, ranges: int) -> list[tuple[int, int]]:
    """Sorted (group, tie) keys that cut the records into at least ``ranges`` ranges.

    None holds much more than its share of the total size, nor of the rows.
    """
    records = _weighted(records)
    keys = _sample(records, ranges * SAMPLES_PER_RANGE)
    return _subdivide(records, _whole_groups(_quantiles(keys, ranges)), keys, ranges)


def assign_shards(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``records`` has ``group`` and ``tie`` (longs that order the records), ``size``
    (a positive long) and any other columns. Shards are equal in total size to
    within about one range. Records of one group share a shard, unless the group
    is larger than a range. Records equal in group and tie are all kept, in any
    order. An empty table gives an empty result. A record of any size stays whole.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    session, given = records.sparkSession, records.columns
    records = stored(set_aside(records, ["group", "tie", "size"]))
    ranges = max(shards * RANGES_PER_SHARD, int(session.conf.get("spark.sql.shuffle.partitions")))
    boundaries = range_boundaries(records, ranges)

    in_range = Window.partitionBy("part").orderBy("group", "tie")
    laid_out = records.withColumn("part", _range_of(boundaries)).withColumn(
        "before", F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    laid_out = laid_out.withColumn("group_at", F.min("before").over(Window.partitionBy("part", "group")))

    # One size per range, so the offsets are as many as the boundaries.
    sizes = dict(records.groupBy(_range_of(boundaries).alias("part")).agg(F.sum("size")).collect())
    offsets = [0, *accumulate(sizes.get(part, 0) for part in range(len(boundaries) + 1))]
    at = F.get(F.lit(offsets), F.col("part")) + F.col("group_at")
    shard = F.least(F.floor(at * shards / F.lit(max(offsets[-1], 1))), F.lit(shards - 1)).cast("int")
    placed = stored(
        laid_out.withColumn("shard", shard)
        .withColumn("slot", F.row_number().over(Window.partitionBy("part", "shard").orderBy("group", "tie")) - 1)
        .drop("before", "group_at")
    )

    # A range ends one shard and begins the next at most a few times: again a row per range.
    counts = placed.groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    numbered = placed.join(F.broadcast(firsts), ["shard", "part"]).withColumn("slot", F.col("slot") + F.col("first"))
    return brought_back(numbered.select("group", "tie", "size", "others", "shard", "slot"), given, ["group", "tie", "size"], ["shard", "slot"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of near equal size in bytes, copies of a text together.

    A document's size is its text's bytes in UTF-8 plus 1; NULL text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.coalesce(F.col("doc_id"), F.lit(_LOWEST)).cast("long").alias("tie"),
    )
    return assign_shards(records).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
