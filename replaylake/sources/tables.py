"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory of files."""

from collections.abc import Collection
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replaylake.functions.grid import MapBounds
from replaylake.functions.paths import REPLAY_PATHS, replay_path
from replaylake.operators.lookup import filter_by_ids
from replaylake.schemas import TABLE_SCHEMAS
from replaylake.sources import folders, loose_files
from replaylake.sources.file_swap import read_committed
from replaylake.sources.keyed_table import prune_block_partitions

# View names under which the Silver tables are exposed to ad-hoc SQL.
SILVER_VIEWS = {
    "silver_match": "matches",
    "player_match": "player_matches",
    "player_timeseries": "player_timeseries",
}

MatchIds = int | Collection[int] | None


class PlayerNotFound(LookupError):
    """Raised when the requested match or player has no samples."""


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return folders.resolve_table_dir(spark, get_table_path(data_dir, name)) is not None


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    match_ids: MatchIds | DataFrame = None,
    *,
    schema: StructType | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a table with its declared schema or a narrower ``schema``, optionally filtered by match.

    ``match_ids`` is either literal ids or a materialized DataFrame of any size with a ``match_id`` column. If there is
    no such Parquet table, the same rows are read from loose files, as laid out in :mod:`replaylake.sources.loose_files`.
    With ``missing_ok``, a missing table is returned as an empty DataFrame.
    """
    schema = schema or TABLE_SCHEMAS[name]
    is_dataframe = isinstance(match_ids, DataFrame)

    def read_loose_files() -> DataFrame:
        matches_df = (
            match_ids
            if is_dataframe or match_ids is None
            else create_match_ids_df(spark, match_ids)
        )
        return loose_files.read(spark, data_dir, name, matches_df)

    if path := folders.resolve_table_dir(spark, get_table_path(data_dir, name)):
        df = read_committed(spark, path, schema)
        if name in loose_files.RESPONSE_TABLES and loose_files.is_available(
            spark, data_dir, name
        ):
            df = df.unionByName(read_loose_files())
    elif loose_files.is_available(spark, data_dir, name):
        df = read_loose_files()
    elif missing_ok:
        df = folders.empty_dataframe(spark, schema)
    else:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    key_col = (
        "requested_match_id" if "requested_match_id" in schema.names else "match_id"
    )
    if is_dataframe:
        df = filter_by_ids(
            df, match_ids.select(F.col("match_id").alias(key_col)), key_col
        )
    elif match_ids is not None:
        df = prune_block_partitions(df, normalize_match_ids(match_ids)).filter(
            F.col(key_col).isin(normalize_match_ids(match_ids))
        )
    return df.selectExpr(*schema.names)


def read_silver_listing(
    spark: SparkSession, data_dir: str, matches_df: DataFrame | None = None
) -> DataFrame:
    """List the files of a directory-per-match Silver layout, covering at least the matches in ``matches_df``.

    Uses the stored listing if there is one. Otherwise tasks list the directories of those matches, or of all matches.
    """
    if matches_df is None or is_parquet_table(spark, data_dir, "silver_files"):
        return read_table(spark, data_dir, "silver_files", missing_ok=True)
    return loose_files.read(spark, data_dir, "silver_files", matches_df)


def read_silver(
    spark: SparkSession, data_dir: str, match_ids: MatchIds = None
) -> list[DataFrame]:
    """Read the match, player and sample tables. A missing table is returned as an empty DataFrame."""
    return [
        read_table(spark, data_dir, name, match_ids, missing_ok=True)
        for name in SILVER_VIEWS
    ]


def read_results(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the player results and their matches."""
    return read_table(spark, data_dir, "player_match"), read_table(
        spark, data_dir, "silver_match"
    )


def read_replay_files(
    spark: SparkSession,
    data_dir: str,
    matches_df: DataFrame | None = None,
    layer: str | None = None,
) -> DataFrame:
    """Read the replay files with their ``size_bytes``. Loose files also get a ``uri`` to stream them from.

    ``matches_df`` is converted to exact paths. For a Parquet table these are pushed down to the scan, which skips other
    replays' bytes. For loose files they are looked up individually, which avoids listing the directory.
    """
    if not is_parquet_table(spark, data_dir, "replay_files"):
        return loose_files.read_replay_files(spark, data_dir, matches_df, layer)
    files_df = read_table(spark, data_dir, "replay_files").withColumn(
        "size_bytes", F.octet_length("content").cast("long")
    )
    if matches_df is None:
        return (
            files_df
            if layer is None
            else files_df.filter(F.col("path").startswith(f"{layer}/"))
        )
    path_dfs = [
        matches_df.select(replay_path(name).alias("path"))
        for name in ([layer] if layer else REPLAY_PATHS)
    ]
    return reduce(
        DataFrame.union,
        [filter_by_ids(files_df, paths_df, "path") for paths_df in path_dfs],
    )


def normalize_match_ids(match_ids: int | Collection[int]) -> list[int]:
    """Return one or more match ids as a sorted, deduplicated list."""
    return [match_ids] if isinstance(match_ids, int) else sorted(set(match_ids))


def create_match_ids_df(
    spark: SparkSession, match_ids: int | Collection[int]
) -> DataFrame:
    """Create a DataFrame with a single ``match_id`` column from the given ids."""
    return spark.createDataFrame(
        pa.table({"match_id": pa.array(normalize_match_ids(match_ids), pa.int64())})
    )


def read_samples(
    spark: SparkSession,
    data_dir: str,
    match_id: int | None = None,
    player_name: str | None = None,
) -> DataFrame:
    """Read the sample table, optionally filtered by match and by exact, case-sensitive player name.

    Raises :class:`PlayerNotFound` if a filter is given and matches no rows.
    """
    samples_df = read_table(spark, data_dir, "player_timeseries", match_id)
    if player_name is not None:
        samples_df = samples_df.filter(F.col("player_name") == player_name)
    if (match_id is not None or player_name is not None) and samples_df.isEmpty():
        player_label = (
            "any player" if player_name is None else f"player {player_name!r}"
        )
        match_label = "any match" if match_id is None else f"match {match_id}"
        raise PlayerNotFound(
            f"not found: no samples of {player_label} in {match_label}"
        )
    return samples_df


def read_map_bounds(spark: SparkSession, data_dir: str) -> MapBounds:
    """Read the world bounds from the single-row ``map_constants`` table."""
    rows = read_table(spark, data_dir, "map_constants").select("world_bounds.*").take(2)
    if len(rows) != 1:
        raise ValueError("map_constants must hold exactly one row")
    return MapBounds(**rows[0].asDict())


def read_map_picture(spark: SparkSession, data_dir: str) -> bytes | None:
    """Read the PNG from the single-row ``map_picture`` table, or return ``None`` if the table is missing."""
    row = read_table(spark, data_dir, "map_picture", missing_ok=True).first()
    return row and bytes(row["content"])


def register_silver_views(spark: SparkSession, data_dir: str) -> None:
    """Register the Silver tables as temporary views under the names in :data:`SILVER_VIEWS`."""
    for df, view_name in zip(read_silver(spark, data_dir), SILVER_VIEWS.values()):
        df.createOrReplaceTempView(view_name)
