"""Per-key joins and aggregations that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table using null-safe equality on `keys`.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate on
    the same key meets neither condition. A null-safe join meets both, because Spark partitions it
    by derived expressions. Spark's size check decides whether `lookup_df` is broadcast.
    """
    key_aliases = {key: f"sought_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in key_aliases.items())
    )
    aliased_df = lookup_df.toDF(
        *(key_aliases.get(name, name) for name in lookup_df.columns)
    )
    joined_df = df.join(aliased_df, join_condition, how)
    return (
        joined_df if how in ("semi", "anti") else joined_df.drop(*key_aliases.values())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df` and broadcast it if small, to avoid shuffling the large side. Assumes a few numeric columns."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never collects a group in one task."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, preserving null values. Aggregates map-side, unlike a window."""
    return _one_per_key(df, keys, F.min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, preserving null values. Aggregates map-side, unlike a window."""
    return _one_per_key(df, keys, F.max_by, order_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Sequence[str],
) -> DataFrame:
    # One aggregate per column lets Spark prune columns that are unused downstream. All values
    # come from the same row as long as rows that tie on `order_by` are exact duplicates.
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    return df.groupBy(*keys).agg(
        *(
            agg_func(name, sort_key).alias(name)
            for name in df.columns
            if name not in keys
        )
    )
