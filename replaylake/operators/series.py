"""Skew-tolerant ordered windows that stay exact and distributed for series of any length.

A window sorts each series in a single task. That is the cheapest plan for a typical recording or match
history, but an oversized one causes a straggler. :class:`SeriesSet` therefore picks a plan per series by length.
Only long series are split into chunks by the ordering column, and only boundary rows or partial aggregates
are carried over between chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from replaylake.operators.lookup import prepare_for_skew_join, filter_by_ids
from replaylake.operators.ranking import top_n_per_group
from replaylake.workspace import checkpoint

MAX_WINDOW_ROWS = 2**18

_CHUNK = "_chunk"


@dataclass(frozen=True)
class SeriesSpec:
    """Window operations over rows partitioned by non-null ``keys`` and ordered by an integer column unique per key.

    ``chunk_width`` is the range of the ordering column that one window partition may hold; ``None`` disables
    chunking.
    """

    keys: Sequence[str]
    order: str
    chunk_width: int | None = None

    @property
    def is_whole(self) -> bool:
        return self.chunk_width is None

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` for each column, holding its value from the preceding row of the series."""
        return self.looking_back(
            rows,
            1,
            lambda window: {
                f"previous_{name}": F.lag(name).over(window) for name in columns
            },
        )

    def looking_back(
        self,
        rows: DataFrame,
        depth: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``depth`` preceding rows."""
        if self.is_whole:
            return rows.withColumns(build_columns(self._window()))
        chunked = rows.withColumn(_CHUNK, self._chunk())
        return (
            chunked.unionByName(self._rows_before_each_chunk(chunked, depth))
            .withColumns(build_columns(self._window(_CHUNK)))
            .filter(F.col(_CHUNK) == self._chunk())
            .drop(_CHUNK)
        )

    def with_running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each non-null value over the series, all in one pass."""
        return self._running(
            rows,
            values,
            F.sum,
            lambda chunk_sum, offset: chunk_sum + F.zeroifnull(offset),
        )

    def with_running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the cumulative maximum of ``value`` over the series, ignoring nulls."""
        return self._running(rows, {name: value}, F.max, F.greatest)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the whole series to each of its rows."""
        if self.is_whole:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: total.over(window) for name, total in aggregates.items()}
            )
        totals = rows.groupBy(*self.keys).agg(
            *[total.alias(name) for name, total in aggregates.items()]
        )
        return rows.join(prepare_for_skew_join(totals), list(self.keys))

    def _running(
        self, rows: DataFrame, values: Mapping[str, Column], aggregate, combine
    ) -> DataFrame:
        def cumulative_columns(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: aggregate(value).over(frame) for name, value in values.items()
            }

        if self.is_whole:
            return rows.withColumns(cumulative_columns(self._window()))
        chunked = rows.withColumn(_CHUNK, self._chunk())
        preceding_chunks = self._chunks().rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = (
            chunked.groupBy(*self.keys, _CHUNK)
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
            .select(
                *self.keys,
                _CHUNK,
                *[
                    aggregate(name).over(preceding_chunks).alias(f"_before_{name}")
                    for name in values
                ],
            )
        )
        within_chunk = cumulative_columns(self._window(_CHUNK))
        return chunked.join(prefix_aggregates, [*self.keys, _CHUNK]).select(
            *rows.columns,
            *[
                combine(column, F.col(f"_before_{name}")).alias(name)
                for name, column in within_chunk.items()
            ],
        )

    def _rows_before_each_chunk(self, chunked: DataFrame, depth: int) -> DataFrame:
        """Return copies of the ``depth`` rows that precede each chunk, tagged with that chunk's id."""
        chunk_keys = [*self.keys, _CHUNK]
        row_struct = F.struct(
            self.order,
            *[
                name
                for name in chunked.columns
                if name not in (*chunk_keys, self.order)
            ],
        )
        last_rows = top_n_per_group(chunked, chunk_keys, [F.desc(self.order)], depth)
        tails = last_rows.groupBy(*chunk_keys).agg(
            F.collect_list(row_struct).alias("_tail")
        )
        preceding_rows = F.flatten(
            F.collect_list("_tail").over(self._chunks().rowsBetween(-depth, -1))
        )
        lookback_rows = F.slice(F.sort_array(preceding_rows, asc=False), 1, depth)
        return tails.select(*chunk_keys, lookback_rows.alias("_rows")).select(
            *chunk_keys, F.inline("_rows")
        )

    def _chunk(self) -> Column:
        return F.floor(F.col(self.order) / self.chunk_width)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_CHUNK)


@dataclass(frozen=True)
class SeriesSet:
    """The series in a table, where ``long_keys`` identifies those that may be too long for one window partition."""

    keys: Sequence[str]
    order: str
    long_keys: DataFrame

    @classmethod
    def by_range(
        cls,
        source: DataFrame,
        keys: Sequence[str],
        order: str,
        *,
        by: str | None = None,
        step: int = 1,
    ) -> "SeriesSet":
        """Detect long series from a dense ordering column, whose value range bounds the series length.

        If the ordering column is derived as ``floor(by / step)``, the filter is applied to ``by``. Predicate
        pushdown on Parquet row-group statistics reads only the row groups that contain a long series.
        """
        position = F.col(by or order)
        threshold = MAX_WINDOW_ROWS * step
        return cls(
            keys,
            order,
            source.filter((position <= -threshold) | (position >= threshold)).select(
                *keys
            ),
        )

    @classmethod
    def by_count(
        cls, source: DataFrame, keys: Sequence[str], order: str
    ) -> "SeriesSet":
        """Detect long series by row count, for a sparse ordering column such as the match id.

        ``source`` must have at least as many rows per key as the series being processed.
        """
        return cls(
            keys,
            order,
            source.groupBy(*keys)
            .count()
            .filter(F.col("count") > MAX_WINDOW_ROWS)
            .select(*keys),
        )

    def apply(
        self, rows: DataFrame, compute: Callable[[DataFrame, SeriesSpec], DataFrame]
    ) -> DataFrame:
        """Run ``compute`` on short series unchunked. Long series are checkpointed and computed separately in chunks."""
        if self.long_keys.isEmpty():
            return compute(rows, SeriesSpec(self.keys, self.order))
        keys = list(self.keys)
        long_keys = prepare_for_skew_join(self.long_keys.distinct())
        long_rows = checkpoint(
            filter_by_ids(rows, long_keys, keys[0]).join(long_keys, keys, "left_semi")
        )
        long_result = checkpoint(
            compute(long_rows, SeriesSpec(keys, self.order, MAX_WINDOW_ROWS))
        )
        return compute(
            rows.join(long_keys, keys, "left_anti"), SeriesSpec(keys, self.order)
        ).unionByName(long_result)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` for each column, holding its value from the preceding row of the series."""
        return self.apply(rows, lambda df, series: series.with_previous(df, *columns))


def with_previous_id(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``previous_<order>``, holding the preceding id within each group."""
    return SeriesSet.by_count(rows, keys, order).with_previous(rows, order)
