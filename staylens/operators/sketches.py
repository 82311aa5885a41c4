"""One-pass, bounded-memory estimates: frequent keys and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.operators.ranking import check_limit

# Counters kept by the frequent-items sketch. Its count error is at most about
# 3.5 / (4/3 * this) of the rows seen, i.e. under 0.03% of them.
DEFAULT_ITEMS_TRACKED = 10_000

# HLL sketch size (2^14 buckets): about 0.8% relative standard error, and exact
# for small sets, which the sketch keeps as a list.
DEFAULT_HLL_LG_K = 14


def approx_top_k_by_count(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    max_items_tracked: int = DEFAULT_ITEMS_TRACKED,
) -> DataFrame:
    """Estimate the ``k`` most frequent keys of ``df`` with a frequent-items sketch.

    Each task folds its rows into a fixed-size sketch, the sketches are merged, and
    at most ``k`` keys come out with their estimated counts. A multi-column key,
    NULL parts included, travels through the sketch as one JSON text.
    """
    k = check_limit(k)
    schema: StructType = df.select(*keys).schema
    single = len(keys) == 1
    item = F.col(keys[0]) if single else F.to_json(F.struct(*keys))
    top = df.select(
        F.explode(
            F.call_function("approx_top_k", item, F.lit(max(k, 1)), F.lit(max_items_tracked))
        ).alias("top")
    )
    if single:
        decoded = top.select(F.col("top.item").alias(keys[0]), F.col("top.count").alias("count"))
    else:
        decoded = top.select(
            F.from_json(F.col("top.item"), schema).alias("key"), F.col("top.count").alias("count")
        ).select(*[F.col(f"key.{name}").alias(name) for name in keys], "count")
    order = [F.col("count").desc()] + [F.col(name).asc_nulls_last() for name in keys]
    return decoded.orderBy(*order).limit(k)


def approx_distinct_by_key(
    df: DataFrame, keys: Sequence[str], value: str, lg_k: int = DEFAULT_HLL_LG_K, name: str = "users"
) -> DataFrame:
    """Estimate distinct non-NULL ``value``s per key with mergeable HLL sketches.

    Memory per group is fixed by ``lg_k`` whatever the group's size; a group
    whose values are all NULL estimates 0.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(name)
    )
