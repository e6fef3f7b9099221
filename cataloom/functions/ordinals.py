"""Count distinct records under at-least-once delivery without shuffling every record.

A frame's ordinals are stored as a bitmap in 64-bit buckets. Setting a bit is idempotent, so a regular
aggregation deduplicates records, combines map-side and distributes a large frame across many keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordinal_bitmap_bucket() -> Column:
    """Return the bitmap bucket (`word`) for a record's ordinal. Group by it along with the scan and frame."""
    return F.expr("shiftright(ordinal, 6) AS word")


def count_distinct_ordinals() -> Column:
    """Return an aggregate that counts distinct ordinals. Each group must fall within one bitmap bucket."""
    return F.expr("bit_count(bit_or(shiftleft(1L, ordinal & 63)))")
