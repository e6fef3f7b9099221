"""Generate surrogate ids without a global counter.

Rows are hashed into `LANES` buckets and numbered within each, so no single task processes them all.
The ids have gaps but depend only on the data, so a retried task generates the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

LANES = 1 << 14


def new_id(unique_key: str, above: Column | int, count: Column | int = 1) -> Column:
    """Reserve `count` ids greater than `above` for each row and return the first; see `nth_id`."""
    bucket = F.pmod(F.xxhash64(unique_key), F.lit(LANES))
    running_window = (
        Window.partitionBy(bucket)
        .orderBy(unique_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offset = F.sum(F.lit(count)).over(running_window) - count
    return bucket_offset * LANES + bucket + 1 + above


def nth_id(first_id_column: str, offset: Column) -> Column:
    """Return the id at `offset` from `first_id_column` in the same reserved range. Ids increase with the offset."""
    return F.col(first_id_column) + offset.cast("bigint") * LANES
