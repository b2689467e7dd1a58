"""Helpers for reading, keying, indexing and filtering rows whose ids may be null or duplicated."""

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.sources.tables import get_table_path
from replaylake.workspace import checkpoint

KEY_TYPE = "struct<unnamed: boolean, id: bigint, content: bigint>"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null composite ``key`` from the id and a content hash. Keys sort by id, null ids last."""
    row_id = F.col(id_column).cast("long")
    fields = (
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(content_column).alias("content"),
    )
    return F.struct(*fields).cast(KEY_TYPE).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and a non-null ``text``, so input columns cannot collide with intermediate ones."""
    return docs.select(row_key(), text_or_empty().alias("text"))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents whose ``key`` is not marked ``kept``, and keep one row per duplicate key.

    ``decisions`` must have a row for at least every dropped or duplicated document row. Only keys with rows to drop
    are joined to the documents, and only rows with duplicate keys are grouped.
    """
    key_stats = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = checkpoint(key_stats.filter("rows > 1 OR NOT kept"))
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    retained_docs = keyed_docs.join(
        prepare_for_skew_join(affected_keys.select("key")), "key", "left_anti"
    )
    if not (duplicate_keys := affected_keys.filter("kept").select("key")).isEmpty():
        retained_docs = retained_docs.union(
            keyed_docs.join(
                prepare_for_skew_join(duplicate_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return retained_docs.select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_scan_order(df: DataFrame) -> DataFrame:
    """Add a ``place`` column that sorts scanned rows in write order, since Spark reads the largest files first.

    Rows that do not come from a file, or that come from a join of several tables, sort in their current order.
    """
    current_order = F.monotonically_increasing_id().alias("number")
    file_order = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        current_order,
    )
    try:
        return df.withColumn("place", file_order)
    except AnalysisException:
        return df.withColumn("place", current_order)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def zip_with_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each row as a ``row`` struct with a zero-based ``number`` in current order, plus the total row count.

    Only the per-partition counts are moved to a single partition.
    """
    partition_id = F.spark_partition_id().alias("part")
    monotonic_id = F.monotonically_increasing_id().alias("place")
    checkpointed_df = checkpoint(
        df.select(F.struct("*").alias("row"), partition_id, monotonic_id)
    )
    partition_stats = checkpoint(
        checkpointed_df.groupBy("part").agg(
            F.count("*").alias("rows"), F.min("place").alias("first")
        )
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    partition_offsets = F.broadcast(
        partition_stats.select("part", (preceding_rows - F.col("first")).alias("shift"))
    )
    total_rows = partition_stats.agg(F.sum("rows")).first()[0] or 0
    return (
        checkpointed_df.join(partition_offsets, "part").selectExpr(
            "row", "place + shift AS number"
        ),
        total_rows,
    )
