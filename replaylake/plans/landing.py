"""Landing jobs: poll leagues, fetch match documents, and download and parse replays.

These jobs append to the input tables and replay directories under ``data_dir``. Each requests only missing
data and returns one row per request with its ``error``, if any.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators.documents import is_valid_payload, get_replay_urls
from replaylake.operators.storage import filter_complete_replays
from replaylake.plans.discovery import pending_matches
from replaylake.plans.ingest import league_day_ingest, match_ingest
from replaylake.schemas import TABLE_SCHEMAS, TIMESTAMP_NTZ
from replaylake.sources import folders, loose_files, remote
from replaylake.sources.lake import Lake
from replaylake.sources.parser import Parser, parse_replays
from replaylake.sources.remote import HttpClient
from replaylake.sources.staging import stage_replays
from replaylake.sources.tables import (
    MatchIds,
    create_match_ids_df,
    read_table,
    get_table_path,
)
from replaylake.workspace import checkpoint

# Exceeds the partition count of any landing job, so IDs generated in different partitions cannot collide.
_ID_STRIDE = 2**20


def poll_league(
    spark: SparkSession,
    data_dir: str,
    api_url: str,
    league_id: int,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Fetch a league's match list from the API and append the response to ``league_responses``."""
    responses = remote.fetch_responses(
        create_match_ids_df(spark, league_id), f"{api_url}/leagues/{{}}/matches", client
    )
    return _land_responses(Lake(spark, data_dir), "league_responses", responses)


def fetch_documents(
    spark: SparkSession,
    data_dir: str,
    api_url: str,
    match_ids: MatchIds,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Fetch the given matches' documents into ``match_documents``, even if they were fetched before."""
    return _fetch_documents(
        Lake(spark, data_dir), create_match_ids_df(spark, match_ids), api_url, client
    )


def download_replays(
    spark: SparkSession,
    data_dir: str,
    match_ids: MatchIds = None,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Download each replay that has a URL but no complete file yet to ``raw/replays``."""
    documents = read_table(spark, data_dir, "match_documents", match_ids)
    return _download_replay_files(Lake(spark, data_dir), documents, client)


def parse_staged_replays(
    spark: SparkSession, data_dir: str, parser: Parser, match_ids: MatchIds = None
) -> DataFrame:
    """Parse staged replays into ``parsed_matches``: reparse the given matches, or by default parse all unparsed ones."""
    lake = Lake(spark, data_dir)
    if match_ids is None:
        return _parse_and_append(
            lake,
            _filter_unparsed(lake, _read_complete_replays(lake, "staging")),
            parser,
        )
    return _parse_and_append(
        lake,
        _read_complete_replays(lake, "staging", create_match_ids_df(spark, match_ids)),
        parser,
    )


def sync_matches(
    spark: SparkSession,
    data_dir: str,
    api_url: str,
    parser: Parser,
    match_ids: MatchIds,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Ingest the given matches end to end, from the API into the Silver tables in ``data_dir``."""
    _land_matches(
        Lake(spark, data_dir),
        create_match_ids_df(spark, match_ids),
        api_url,
        parser,
        client,
    )
    return match_ingest(spark, data_dir, data_dir, match_ids)


def sync_league(
    spark: SparkSession,
    data_dir: str,
    api_url: str,
    parser: Parser,
    league_id: int,
    day: date | None = None,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Poll a league and ingest its pending matches, optionally for one UTC day, into the Silver tables."""
    lake = Lake(spark, data_dir)
    if error := poll_league(spark, data_dir, api_url, league_id, client).first()[
        "error"
    ]:
        raise ConnectionError(f"league {league_id} could not be polled: {error}")
    pending = lake.report("landing").write(
        "pending", pending_matches(spark, data_dir, league_id, day)
    )
    _land_matches(lake, pending.select("match_id"), api_url, parser, client)
    return league_day_ingest(spark, data_dir, data_dir, league_id, day, ingest=True)


def _land_matches(
    lake: Lake, matches: DataFrame, api_url: str, parser: Parser, client: HttpClient
) -> None:
    valid_documents = _read_input_table(lake, "match_documents", matches).filter(
        is_valid_payload()
    )
    _fetch_documents(
        lake, matches.join(valid_documents, "match_id", "left_anti"), api_url, client
    )
    _download_replay_files(
        lake, _read_input_table(lake, "match_documents", matches), client
    )
    downloads = _read_complete_replays(lake, "raw", matches)
    lake.report("landing").write(
        "staging", stage_replays(downloads, lake.staging_dir, reuse=True)
    )
    _parse_and_append(
        lake,
        _filter_unparsed(lake, _read_complete_replays(lake, "staging", matches)),
        parser,
    )


def _fetch_documents(
    lake: Lake, matches: DataFrame, api_url: str, client: HttpClient
) -> DataFrame:
    return _land_responses(
        lake,
        "match_documents",
        remote.fetch_responses(matches, f"{api_url}/matches/{{}}", client),
    )


def _download_replay_files(
    lake: Lake, documents: DataFrame, client: HttpClient
) -> DataFrame:
    replay_urls = checkpoint(
        get_replay_urls(documents).filter(F.isnotnull("replay_url"))
    )
    missing = replay_urls.join(
        _read_complete_replays(lake, "raw", replay_urls), "match_id", "left_anti"
    )
    downloads = remote.download_replays(missing, f"{lake.folder}/raw/replays", client)
    return lake.report("landing").write("downloads", downloads)


def _parse_and_append(lake: Lake, staged: DataFrame, parser: Parser) -> DataFrame:
    results = lake.report("landing").write("parses", parse_replays(staged, parser))
    parses = results.filter(F.isnull("error")).withColumn("parsed_at", _utc_now())
    _append_with_new_ids(lake, "parsed_matches", parses)
    return results


def _land_responses(lake: Lake, table: str, responses: DataFrame) -> DataFrame:
    _, key_col, timestamp_col, payload_col = TABLE_SCHEMAS[table].names
    responses = lake.report("landing").write(
        table, responses.toDF(key_col, payload_col, "error")
    )
    _append_with_new_ids(lake, table, responses.withColumn(timestamp_col, _utc_now()))
    return responses.drop(payload_col)


def _append_with_new_ids(lake: Lake, table: str, rows: DataFrame) -> None:
    """Append rows to an input table, assigning surrogate IDs above its current maximum."""
    columns = TABLE_SCHEMAS[table].names
    max_id = (
        _read_input_table(lake, table)
        .agg(F.greatest(F.max(columns[0]), F.lit(0)))
        .first()[0]
    )
    index_in_partition = F.monotonically_increasing_id() % 2**33
    rows_with_ids = rows.withColumn(
        columns[0],
        max_id + 1 + index_in_partition * _ID_STRIDE + F.spark_partition_id(),
    )
    folders.append_parquet(
        rows_with_ids.select(*columns).write, get_table_path(lake.folder, table)
    )


def _read_input_table(
    lake: Lake, table: str, matches: DataFrame | None = None
) -> DataFrame:
    return read_table(lake.spark, lake.folder, table, matches, missing_ok=True)


def _read_complete_replays(
    lake: Lake, layer: str, matches: DataFrame | None = None
) -> DataFrame:
    return filter_complete_replays(
        loose_files.read_replay_files(lake.spark, lake.folder, matches, layer)
    )


def _filter_unparsed(lake: Lake, staged: DataFrame) -> DataFrame:
    parsed_match_ids = _read_input_table(lake, "parsed_matches").select(
        F.col("requested_match_id").alias("match_id")
    )
    return staged.join(parsed_match_ids, "match_id", "left_anti")


def _utc_now() -> Column:
    return F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast(TIMESTAMP_NTZ)
