"""Readers for the input tables when the data directory uses a file-per-match layout.

    raw/api/leagues/<league id>.json             league_responses
    raw/api/matches/<match id>.json              match_documents
    raw/replays, staging/replays                 replay_files
    silver/<table>/match_id=<id>/*.parquet       the Silver tables and silver_files
    map_constants.json, camp_catalog.json        the two map tables

The id in each file name is negated and used as the response or fetch id, so files rank as older than any landed row.

Full directory listings run on executors. Files for specific matches are looked up directly by path instead.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replaylake import schemas
from replaylake.functions.paths import (
    ID_PATTERN,
    REPLAY_PATHS,
    SILVER_FOLDERS,
    extract_match_id,
)
from replaylake.sources import folders
from replaylake.sources.listing import list_files, with_file_contents
from replaylake.sources.mixed_types import read_mixed_parquet

# These tables combine response files with landed rows. For all others, a Parquet table supersedes the files.
RESPONSE_TABLES = ("league_responses", "match_documents")


def _read_responses(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    within: DataFrame | None = None,
) -> DataFrame:
    """Read each non-empty ``<id>.json`` file as one row of (response id, requested id, modification time, body)."""
    requested_id = extract_match_id(rf"{ID_PATTERN}\.json")
    files_df = list_files(spark, folder, "*.json", within).filter(
        requested_id.isNotNull() & (F.col("size_bytes") > 0)
    )
    responses_df = with_file_contents(files_df).select(
        -requested_id, requested_id, "modified_at", F.col("content").cast("string")
    )
    return responses_df.toDF(*schema.names)


def _read_catalog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)


def _list_files_with_prefix(
    spark: SparkSession, folder: str, prefix: str, within: DataFrame | None = None
) -> DataFrame:
    return list_files(spark, folder, within=within).withColumn(
        "path", F.concat(F.lit(f"{prefix}/"), "path")
    )


def _list_silver(
    spark: SparkSession, folder: str, within: DataFrame | None = None
) -> DataFrame:
    return _list_files_with_prefix(spark, folder, "silver", within).filter(
        "size_bytes > 0"
    )


_READERS = {
    "league_responses": (
        "raw/api/leagues",
        partial(_read_responses, schema=schemas.LEAGUE_RESPONSES_SCHEMA),
    ),
    "match_documents": (
        "raw/api/matches",
        partial(_read_responses, schema=schemas.MATCH_DOCUMENTS_SCHEMA),
    ),
    "silver_match": (
        "silver/match",
        partial(read_mixed_parquet, schema=schemas.MATCH_SCHEMA),
    ),
    "player_match": (
        "silver/player_match",
        partial(read_mixed_parquet, schema=schemas.PLAYER_MATCH_SCHEMA),
    ),
    "player_timeseries": (
        "silver/player_timeseries",
        partial(read_mixed_parquet, schema=schemas.PLAYER_TIMESERIES_SCHEMA),
    ),
    "silver_files": ("silver", _list_silver),
    "map_constants": (
        "map_constants.json",
        partial(_read_catalog, schema=schemas.MAP_CONSTANTS_SCHEMA),
    ),
    "camp_catalog": (
        "camp_catalog.json",
        partial(_read_catalog, schema=schemas.CAMP_CATALOG_SCHEMA),
    ),
}

# Path templates for a match's files, relative to the directory of each table that is stored per match.
_MATCH_PATH_TEMPLATES = {
    "match_documents": ["%d.json"],
    **dict.fromkeys(
        ["silver_match", "player_match", "player_timeseries"], ["match_id=%d"]
    ),
    "silver_files": [f"{folder}/match_id=%d" for folder in SILVER_FOLDERS],
}


def _build_match_paths(
    matches_df: DataFrame | None, templates: Sequence[str]
) -> DataFrame | None:
    paths = F.array(*[F.format_string(template, "match_id") for template in templates])
    return (
        None
        if matches_df is None
        else matches_df.filter("match_id IS NOT NULL").select(F.explode(paths))
    )


def is_available(spark: SparkSession, data_dir: str, table: str) -> bool:
    return table in _READERS and folders.exists(
        spark, f"{data_dir}/{_READERS[table][0]}"
    )


def read(
    spark: SparkSession, data_dir: str, table: str, matches_df: DataFrame | None = None
) -> DataFrame:
    """Read a table. With ``matches_df``, per-match tables access only the files for its ``match_id`` values."""
    relative_path, reader = _READERS[table]
    if table in _MATCH_PATH_TEMPLATES:
        reader = partial(
            reader, within=_build_match_paths(matches_df, _MATCH_PATH_TEMPLATES[table])
        )
    return reader(spark, f"{data_dir}/{relative_path}")


def read_replay_files(
    spark: SparkSession,
    data_dir: str,
    matches_df: DataFrame | None = None,
    layer: str | None = None,
) -> DataFrame:
    """List replay files, optionally limited to one ``layer`` or to ``matches_df``. Missing directories are empty."""
    listings = []
    for template in [REPLAY_PATHS[layer]] if layer else REPLAY_PATHS.values():
        subdir, _, name_template = template.rpartition("/")
        listings.append(
            _list_files_with_prefix(
                spark,
                f"{data_dir}/{subdir}",
                subdir,
                _build_match_paths(matches_df, [name_template]),
            )
        )
    return reduce(DataFrame.union, listings)


def write_match_folders(df: DataFrame, data_dir: str, table: str) -> None:
    """Write Silver rows partitioned by ``match_id``, for tools that expect it. Other partitions are preserved."""
    writer = (
        df.hint("rebalance", "match_id").write.partitionBy("match_id").mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        f"{data_dir}/{_READERS[table][0]}"
    )
