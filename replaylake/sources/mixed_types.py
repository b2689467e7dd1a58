"""Read a directory of Parquet files with inconsistent column types.

Tools that infer a schema per file write an integer column as doubles if it contains a null, and leave an
all-null column untyped. Spark cannot scan such files together, even with
``mergeSchema``.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from replaylake.functions.numbers import nan_as_null
from replaylake.operators.lookup import collect_in_batches
from replaylake.schemas import STRING, get_field_types, record
from replaylake.sources import folders
from replaylake.sources.footers import FooterCache
from replaylake.sources.listing import list_files


def read_mixed_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    within: DataFrame | None = None,
) -> DataFrame:
    """Read all Parquet files under ``folder``, or only the subdirectories in ``within``, and cast them to ``schema``.

    A column missing from a file is taken from a ``column=<number>`` partition directory in its path, or is null. NaN
    is converted to null, and a fractional value in an integer column raises an error if that column is used.

    Files with the same schema share a native scan, with column pruning and row group skipping. A scan needs explicit
    file paths, so these are collected from the directory's :class:`FooterCache` in bounded batches. Each full batch
    is compacted into a few large files that are read instead from then on, and the remainder is scanned in place. The
    driver therefore holds at most one batch of paths, and later reads open only the footers of new files.
    """
    footer_cache = FooterCache(spark, folder, schema.names)
    files_df = footer_cache.describe(
        list_files(spark, folder, "*.parquet", within).filter("size_bytes > 0")
    )
    copies_by_schema, scans = defaultdict(list), []
    for schema_json, copy_id in (
        files_df.select("stored", "copy").dropna().distinct().collect()
    ):
        copies_by_schema[schema_json].append(copy_id)
    for batch in collect_in_batches(
        files_df.filter("copy IS NULL"), ["stored", "uri"], folders.MAX_FILES_PER_SCAN
    ):
        for schema_json, group in groupby(batch, lambda file: file.stored):
            df = _scan(spark, group_files := list(group), schema_json, schema)
            if len(batch) < folders.MAX_FILES_PER_SCAN:
                scans.append(df)
            else:
                copies_by_schema[schema_json].append(
                    footer_cache.add_copy(df, group_files)
                )
    scans += [
        footer_cache.read_copies(copy_ids, _build_read_schema(schema_json, schema))
        for schema_json, copy_ids in copies_by_schema.items()
    ]
    return reduce(
        DataFrame.union,
        [_cast_to_schema(df, schema) for df in scans],
        folders.empty_dataframe(spark, schema),
    )


def _parse_stored_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def _build_read_schema(schema_json: str, schema: StructType) -> StructType:
    return record(
        **dict.fromkeys(schema.names, STRING)
        | get_field_types(_parse_stored_schema(schema_json))
    )


def _scan(
    spark: SparkSession, files: Sequence[Row], schema_json: str, schema: StructType
) -> DataFrame:
    """Read files with their stored types, filling missing columns with string partition values from the path."""
    df = spark.read.schema(_parse_stored_schema(schema_json)).parquet(
        *[folders.escape_glob(file.uri) for file in files]
    )
    partition_columns = {
        name: F.nullif(
            F.regexp_extract("_metadata.file_path", f"/{re.escape(name)}=([0-9]+)/", 1),
            F.lit(""),
        )
        for name in schema.names
        if name not in df.columns
    }
    return df.withColumns(partition_columns)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    def normalize_column(field: StructField) -> Column:
        if not isinstance(df.schema[field.name].dataType, (DoubleType, FloatType)):
            return F.col(field.name)
        value = nan_as_null(field.name)
        if isinstance(field.dataType, IntegralType):
            return F.when(
                value != F.rint(value), F.raise_error(f"a fraction in {field.name}")
            ).otherwise(value)
        return value

    return df.select(
        *[
            normalize_column(field).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
