"""128-bit fingerprints for comparing wide rows and entire sets without shuffling their contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Hash the given columns. Null is distinct from every value, and its position affects the result."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(
        f"struct(xxhash64(0, {hash_args}) AS low, xxhash64(1, {hash_args}) AS high)"
    )


def set_fingerprint(member: Column) -> Column:
    """Aggregate the fingerprints of a set's distinct members into a single fingerprint.

    XOR is order-independent, so partial results combine map-side and no set is ever collected.
    """
    return F.struct(
        F.bit_xor(member["low"]).alias("low"), F.bit_xor(member["high"]).alias("high")
    )
