"""Top-N selection, overall and per group. Both prune rows within each task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: Column | str, *tiebreakers: str) -> list[Column]:
    """Return sort columns for a ranking: the metric descending, then the tiebreakers ascending, all nulls last."""
    return [
        F.desc_nulls_last(metric),
        *[F.asc_nulls_last(name) for name in tiebreakers],
    ]


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with ``rank`` as the first column. The limit is applied before the ranking window."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark plans the filter as a partial group limit, so a skewed group shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_n_per_group(df, keys, order, 1).drop("rank")
