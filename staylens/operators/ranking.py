"""Grouped row counts and deterministic rankings over them.

Every ranking sorts by the count, largest first, then by each key column
ascending with NULLs last, so ties always resolve the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position within its partition below it.
_POSITION_BITS = 33


def check_limit(limit: object) -> int:
    """Return ``limit`` as an int, rejecting negatives and non-integers (bool included)."""
    if isinstance(limit, bool) or not isinstance(limit, Integral):
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    if limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return int(limit)


def ranking_order(keys: Sequence[str], count_col: str = "count") -> list[Column]:
    """Sort order of a ranking: count descending, then keys ascending, NULLs last."""
    return [F.col(count_col).desc()] + [F.col(key).asc_nulls_last() for key in keys]


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact row count per key; NULL key parts form groups of their own.

    Planned as a partial (map-side) and a final hash aggregate, so a hot key is
    collapsed inside each task before the shuffle and does not skew it.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_k_by_count(
    counts: DataFrame, keys: Sequence[str], k: int, rank_col: str | None = None
) -> DataFrame:
    """The ``k`` largest groups of a count table; rows tied with the k-th are not added.

    Sort and limit fuse into a top-k (``TakeOrderedAndProject``): each task keeps
    only ``k`` rows and one task merges them, so no full sort happens. When
    ``rank_col`` is given, a 1-based rank is added; it numbers at most ``k`` rows.
    """
    k = check_limit(k)
    order = ranking_order(keys)
    top = counts.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in top.columns])


def top_k_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` largest rows of each group, ranked 1..k within the group.

    The ``rank <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    k = check_limit(k)
    window = Window.partitionBy(*group_cols).orderBy(*ranking_order(keys))
    ranked = counts.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted, each row gets its position within
    its partition, and a partition's offset is the number of rows in the
    partitions before it. The offsets table has one row per partition, so it is
    bounded and safe to broadcast. The numbered rows are checkpointed to the
    session's checkpoint folder first, so the positions and the offsets are read
    from the same materialised partitions even if a task is retried.
    """
    with_ids = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _POSITION_BITS))
        .withColumn("_pos", F.col("_row_id") - F.shiftleft(F.col("_part"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        with_ids.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    numbered = with_ids.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int")
    )
    return numbered.select(rank_col, *df.columns)


def single_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The same rows in one partition, sorted; meant for small, bounded results."""
    return df.coalesce(1).sortWithinPartitions(*order)
