"""Join a large table to an ID list or aggregate, choosing the join strategy from its actual row count."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from replaylake.workspace import checkpoint

MAX_LITERAL_IDS = 100
MAX_BROADCAST_ROWS = 1_000_000


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join with a DataFrame that may be skewed on the join key.

    AQE splits skewed partitions only if both sides come directly from a shuffle, which an aggregate on the join key
    does not. The aggregate is therefore checkpointed first, then broadcast if it is small and reshuffled otherwise.
    """
    checkpointed = checkpoint(summary)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_ROWS
        else checkpointed
    )


def filter_by_ids(
    rows: DataFrame, wanted: DataFrame, column: str = "match_id"
) -> DataFrame:
    """Keep the rows whose ID appears in ``wanted``, choosing the strategy by the number of IDs.

    A few IDs become an ``isin`` filter; more become a range filter plus a semi-join. Either filter lets Parquet prune
    row groups, so a run on recent matches does not scan historical data. The IDs are broadcast only if they fit
    within ``MAX_BROADCAST_ROWS``.
    """
    ids = wanted.select(column)
    count, min_id, max_id = ids.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()
    if count <= MAX_LITERAL_IDS:
        return rows.filter(_isin_collected_ids(ids, column))
    ids = (
        F.broadcast(ids)
        if count <= MAX_BROADCAST_ROWS
        else prepare_for_skew_join(ids.distinct())
    )
    return rows.filter(F.col(column).between(min_id, max_id)).join(
        ids, column, "left_semi"
    )


def broadcast_join_in_chunks(
    large_df: DataFrame, wanted: DataFrame, column: str
) -> Iterator[DataFrame]:
    """Yield an inner join in chunks to be computed sequentially, without shuffling ``large_df``.

    ``wanted`` should already be materialized. It is counted and split by hash into chunks small enough to broadcast.
    """
    num_chunks = wanted.count() // MAX_BROADCAST_ROWS + 1
    for chunk_index in range(num_chunks):
        chunk = wanted.filter(
            F.pmod(F.xxhash64(*wanted.columns), F.lit(num_chunks)) == chunk_index
        )
        count, min_id, max_id = chunk.agg(
            F.count(column), F.min(column), F.max(column)
        ).first()
        id_filter = (
            F.col(column).between(min_id, max_id)
            if count > MAX_LITERAL_IDS
            else _isin_collected_ids(chunk, column)
        )
        yield large_df.filter(id_filter).join(F.broadcast(chunk), column)


def _isin_collected_ids(ids: DataFrame, column: str) -> Column:
    return F.col(column).isin(
        [value for (value,) in ids.select(column).dropna().collect()]
    )


def collect_in_batches(
    rows: DataFrame, order: Sequence[str], size: int
) -> Iterator[list[Row]]:
    """Collect a materialized DataFrame in order, about ``size`` rows at a time. Only the last batch may be smaller."""
    if count := rows.count():
        sorted_df = rows.repartitionByRange(
            -(-count // size), *order
        ).sortWithinPartitions(*order)
        row_iterator = sorted_df.toLocalIterator()
        while batch := list(islice(row_iterator, size)):
            yield batch
