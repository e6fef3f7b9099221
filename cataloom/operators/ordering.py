"""Row numbers, running totals and lagged values within groups that may be too large for one task.

A window partitioned by key sends all of that key's rows to one task. These operators split each group
into consecutive blocks instead: the window runs within a block, and the carry-over from preceding blocks
is joined in from a table with one row per block.

`order_by` must have no ties, and `block` must be non-decreasing in that order. If `block` is omitted, the
blocks are range partitions, which are balanced regardless of the data distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cataloom.session import checkpoint

BLOCK_ROWS = 20_000


def block_of(ordinal_column: str) -> Column:
    """Return the block number for rows already ordered by a unique ordinal."""
    return F.expr(f"{ordinal_column} div {BLOCK_ROWS}")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` per key, including the current row."""
    partitioned_df = _range_partition(df, keys, order_by, block)
    block_keys = [*keys, "block"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        partitioned_df.groupBy(*block_keys)
        .agg(F.sum(value).alias("total"))
        .select(*block_keys, F.sum("total").over(preceding_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(name, F.sum(value).over(running_window))
        .join(block_offsets, block_keys, "left")
        .withColumn(name, F.expr(f"{name} + coalesce(carried, 0)"))
        .drop("block", "carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str = "position",
    block: Column | None = None,
) -> DataFrame:
    """Add column `name` with the 1-based row number within each key."""
    return with_running_total(df, keys, order_by, name, F.lit(1), block)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    column: str,
    block: Column | None = None,
) -> DataFrame:
    """Add column `name` with the lag of `column`, which must not contain nulls. Each key's first row gets null."""
    partitioned_df = _range_partition(df, keys, order_by, block)
    block_keys = [*keys, "block"]
    previous_block_values = (
        partitioned_df.groupBy(*block_keys)
        .agg(F.max_by(column, F.struct(*order_by)).alias("last"))
        .select(
            *block_keys,
            F.lag("last")
            .over(Window.partitionBy(*keys).orderBy("block"))
            .alias("carried"),
        )
        .filter("carried IS NOT NULL")
    )
    return (
        partitioned_df.withColumn(
            name, F.lag(column).over(Window.partitionBy(*block_keys).orderBy(*order_by))
        )
        .join(previous_block_values, block_keys, "left")
        .withColumn(name, F.coalesce(name, "carried"))
        .drop("block", "carried")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column | None
) -> DataFrame:
    if block is not None:
        return df.withColumn("block", block)
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same blocks.
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )
