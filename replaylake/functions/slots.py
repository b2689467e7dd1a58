"""Binned equi-join keys for point-in-interval range joins."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from replaylake.functions.numbers import as_column


@dataclass(frozen=True)
class CyclicBins:
    """Bins of size ``width`` along an axis, with bin ids taken modulo ``count``.

    A point maps to one bin and an interval is replicated to every bin it overlaps, so an equi-join followed by
    the exact range predicate finds each pair exactly once. The modulo caps replication at ``count`` copies,
    regardless of interval length.
    """

    width: float
    count: int

    def of(self, point: Column | str) -> Column:
        return F.pmod(self._step(point), F.lit(self.count))

    def covering(self, low: Column | str, high: Column | str) -> Column:
        """Return the array of bin ids that overlap the closed interval ``[low, high]``."""
        bin_span = self._step(high).cast("decimal(20,0)") - self._step(low)
        offsets = F.sequence(
            F.lit(0), F.least(bin_span, F.lit(self.count - 1)).cast("int")
        )
        return F.transform(offsets, lambda offset: (self.of(low) + offset) % self.count)

    def _step(self, value: Column | str) -> Column:
        return F.floor(as_column(value) / self.width)
