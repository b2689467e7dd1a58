"""Counts, sums and searches over the elements of an array column, and dense arrays from sparse ones."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(values: Column, test: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter(values, test)).cast("long")


def count_nulls(values: Column) -> Column:
    return count_where(values, lambda value: value.isNull())


def count_distinct(values: Column) -> Column:
    """The number of different non-null elements."""
    return F.array_size(F.array_distinct(F.array_compact(values))).cast("long")


def sum_by(
    values: Column, amount: Callable[[Column], Column] = lambda value: value
) -> Column:
    """The integer sum of an amount over the elements, skipping null amounts."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        values, zero, lambda total, value: total + F.coalesce(amount(value), zero)
    )


def binary_search_floor(ordered: Column, field: str, limit: Column) -> Column:
    """In an array of structs sorted by a field, the last one whose field is not above the limit: a binary search.

    ``ordered`` is read at every step, so it must be a plain column rather than a computation.
    """

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(ordered, count + stride - 1)[field] <= limit, count + stride
        ).otherwise(count)

    strides = F.expr(
        f"array({', '.join(str(2**power) for power in range(30, -1, -1))})"
    )
    return F.get(ordered, F.aggregate(strides, F.lit(0), advance) - 1)


def densify(places: Column, values: Column, size: int, filler: Column) -> Column:
    """An array of ``size`` elements with the values at their ascending places and the filler elsewhere.

    Lambdas are interpreted, so this runs one per value, for it and the gap before it, not one per element.
    """

    def with_gap(place: Column, index: Column) -> Column:
        gap = place - F.coalesce(F.get(places, index - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(filler, gap), F.array(F.get(values, index)))

    rest = size - 1 - F.coalesce(F.array_max(places), F.lit(-1))
    return F.concat(
        F.flatten(F.transform(places, with_gap)), F.array_repeat(filler, rest)
    )
