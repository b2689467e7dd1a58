"""Rounding, null handling and checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_half_up(value: Column | str, decimals: int = 2) -> Column:
    """Round a double to ``decimals`` places by scaling it first, with ties rounded away from zero.

    Spark's ``round(v, 2)`` rounds the decimal string representation of a double, so 1.005 becomes 1.01. Scaling first
    rounds the stored binary value, which matches the tools analysts use to verify results.
    """
    scale = 10.0**decimals
    return F.round(as_column(value) * scale) / scale


def round_half_even(value: Column | str, decimals: int = 2) -> Column:
    """Round a double to ``decimals`` places by scaling it first, with ties rounded to even."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Unvalidated input uses NaN for missing values, and Spark sorts NaN above all numbers."""
    return F.nanvl(value, F.lit(None).cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def content_checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum over all values in ``columns`` that is independent of row order."""
    # xxhash64 skips nulls, so without the null flags a value shifting into an adjacent null column would go undetected.
    hash_args = ", ".join(f"isnull({name}), {name}" for name in columns)
    return F.expr(f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(20)))")
