"""Reusable relational operators: grouped counts, rankings, top-k and sketches."""

from staylens.operators.ranking import (
    check_limit,
    count_by_key,
    number_rows,
    ranking_order,
    single_partition,
    top_k_by_count,
    top_k_per_group,
)
from staylens.operators.sketches import approx_distinct_by_key, approx_top_k_by_count

__all__ = [
    "approx_distinct_by_key",
    "approx_top_k_by_count",
    "check_limit",
    "count_by_key",
    "number_rows",
    "ranking_order",
    "single_partition",
    "top_k_by_count",
    "top_k_per_group",
]
