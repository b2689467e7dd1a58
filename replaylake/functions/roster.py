"""Expressions over ``players``, the nested roster of a parsed match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from replaylake.schemas import ALIGNED_SERIES


def project_roster(*fields: str) -> Column:
    """Project the roster to the given fields. A null roster becomes an empty array.

    Selecting the fields before applying any lambda enables nested column pruning in the Parquet scan.
    """
    field_refs = ", ".join(f"players.{name}" for name in fields)
    return F.expr(f"coalesce(arrays_zip({field_refs}), array())")


def aligned_length(entry: Column) -> Column:
    """Return a roster entry's sample count, or null unless all three series are non-null and of equal length."""
    position_len, net_worth_len, xp_len = (
        F.array_size(entry[name]) for name in ALIGNED_SERIES
    )
    return F.when(
        (position_len == net_worth_len) & (position_len == xp_len), position_len
    )
