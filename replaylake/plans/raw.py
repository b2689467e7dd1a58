"""Raw layer jobs: archive match documents, and list, download and decompress replays."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import documents, downloads, storage
from replaylake.operators.lookup import broadcast_join_in_chunks, filter_by_ids
from replaylake.operators.ranking import first_per_group
from replaylake.plans.discovery import ingested_match_ids
from replaylake.schemas import STRING, record
from replaylake.sources.lake import Lake
from replaylake.sources.staging import (
    StagingCopy,
    compute_file_digests,
    compute_replay_digests,
    stage_replays,
    store_downloads,
    with_leading_bytes,
    with_file_presence,
)
from replaylake.sources.tables import (
    MatchIds,
    create_match_ids_df,
    read_replay_files,
    read_table,
)
from replaylake.workspace import Scratch, checkpoint


def _count_fetches(fetches: DataFrame, name: str) -> DataFrame:
    return fetches.groupBy("match_id").agg(F.count_distinct("fetch_id").alias(name))


def raw_match_archive(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Archive each match's first valid document unchanged, never overwriting an existing one.

    Invalid fetches go to the lake's quarantine. Returns one row per match with the checksum of the archived
    payload, computed by reading it back, and the counts of ignored and failed fetches.
    """
    archive = Lake(spark, lake_dir).archive()
    fetches = read_table(spark, data_dir, "match_documents", match_ids)
    archive.add(archive.screen(fetches))

    archived_docs = archive.documents.around(fetches).select(
        "match_id",
        F.col("fetch_id").alias("stored_fetch_id"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )
    failed_count = F.zeroifnull("failed")
    ignored_count = (
        F.col("fetches")
        - failed_count
        - F.col("stored_fetch_id").isNotNull().cast("int")
    )
    return (
        _count_fetches(fetches, "fetches")
        .join(
            _count_fetches(archive.quarantine.around(fetches), "failed"),
            "match_id",
            "left",
        )
        .join(archived_docs, "match_id", "left")
        .select(
            *archived_docs.columns,
            ignored_count.alias("ignored_fetches"),
            failed_count.alias("failed_fetches"),
        )
    )


def raw_match_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Upsert each match's latest valid fetch into the archive, e.g. to pick up a late-arriving replay URL.

    Reads back each fetched match's archived document and returns how it compares with the first valid fetch.
    """
    archive = Lake(spark, lake_dir).archive()
    fetches = read_table(spark, data_dir, "match_documents", match_ids)
    valid_fetches = archive.screen(fetches)
    archive.add(valid_fetches)
    archive.refresh(valid_fetches)

    def select_checksum_and_url(df: DataFrame) -> DataFrame:
        checksum = F.sha2("payload", 256)
        url = documents.replay_url()
        return df.select(
            "match_id", "fetch_id", checksum.alias("checksum"), url.alias("replay_url")
        )

    first_fetches = first_per_group(
        select_checksum_and_url(valid_fetches), ["match_id"], "fetch_id"
    ).alias("first")
    archived_docs = select_checksum_and_url(archive.documents.around(fetches)).alias(
        "held"
    )
    action = (
        F.when(F.col("held.fetch_id") == F.col("first.fetch_id"), "kept")
        .when(F.col("held.checksum") == F.col("first.checksum"), "unchanged")
        .otherwise("replaced")
    )
    return archived_docs.join(first_fetches, "match_id").select(
        "match_id",
        F.col("held.fetch_id").alias("stored_fetch_id"),
        "held.replay_url",
        action.alias("action"),
        (F.isnotnull("held.replay_url") & F.isnull("first.replay_url")).alias(
            "url_gained"
        ),
    )


def replay_urls(
    spark: SparkSession, data_dir: str, match_ids: MatchIds = None
) -> DataFrame:
    """Return each match's replay URL for the downloader, or the reason it is missing."""
    return documents.get_replay_urls(
        read_table(spark, data_dir, "match_documents", match_ids)
    )


def replay_download(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Write missing replays to the lake's raw directory, using the HTTP responses recorded in ``replay_answers``.

    Replays already in the data directory or the lake are marked ``present`` and skipped. Writes the
    ``work_list`` and per-match ``outcomes``. To make live HTTP requests, use ``download_replays``.
    """
    lake = Lake(spark, lake_dir)
    report = lake.report("replay_download")
    with Scratch(spark) as scratch:
        urls = scratch.keep(
            replay_urls(spark, data_dir, match_ids).select("match_id", "replay_url")
        )
        digest_dfs = [
            compute_file_digests(
                storage.filter_complete_replays(
                    read_replay_files(spark, base_dir, urls.dropna(), "raw")
                )
            )
            for base_dir in (data_dir, lake.folder)
        ]
        existing = scratch.keep(
            first_per_group(DataFrame.union(*digest_dfs), ["match_id"], "sha256")
        )
        pending = report.write(
            "work_list", urls.dropna().join(existing, "match_id", "left_anti")
        )
        responses = read_table(spark, data_dir, "replay_answers")
        raw_dir = f"{lake.folder}/raw/replays"
        resolved = scratch.keep(
            downloads.resolve_final_responses(pending, responses).drop("replay_url")
        )
        stored_batches = [
            scratch.keep(store_downloads(batch, raw_dir))
            for batch in downloads.iter_download_results(resolved, responses)
        ]
        download_results = resolved.drop("outcome").join(
            reduce(DataFrame.union, stored_batches), "match_id"
        )
        results = download_results.unionByName(
            resolved.dropna(subset="outcome"), allowMissingColumns=True
        )
        results = results.unionByName(
            existing.withColumn("outcome", F.lit("present")), allowMissingColumns=True
        )
        outcomes = urls.join(results, "match_id", "left").fillna({"outcome": "no_url"})
        return report.write(
            "outcomes",
            outcomes.select(
                *urls.columns,
                "outcome",
                "final_url",
                "http_status",
                "size_bytes",
                "sha256",
            ),
        )


def replay_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed downloads and staged replays with their size and the codec detected from their magic bytes."""
    replays = storage.filter_complete_replays(read_replay_files(spark, data_dir))
    return storage.build_replay_inventory(with_leading_bytes(replays))


def replay_staging(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Decompress the downloaded replays into the lake's staging directory.

    Returns one row per download. The ``files`` report also includes the error for each failure.
    """
    lake = Lake(spark, lake_dir)
    requested_ids = None if match_ids is None else create_match_ids_df(spark, match_ids)
    files = storage.filter_complete_replays(
        read_replay_files(spark, data_dir, requested_ids, "raw")
    )
    return (
        lake.report("replay_staging")
        .write("files", stage_replays(files, lake.staging_dir))
        .drop("error")
    )


def staged_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each staged replay against its raw download, since ingestion reuses staged files without checking them.

    The status is ``intact``, ``differs``, ``unverifiable`` (corrupt download) or ``orphaned`` (no download).
    """
    files = read_replay_files(spark, data_dir)
    files_to_verify = filter_by_ids(
        storage.filter_complete_replays(files),
        storage.filter_complete_replays(files, "staging"),
    )
    return storage.verify_staged_copies(compute_replay_digests(files_to_verify))


def disposable_staged_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the staging directory by whether it is safe to delete. Nothing is deleted.

    Safe to delete: ``leftover`` (match already ingested) and ``recreatable`` (an intact download exists).
    Must be retained: ``foreign``, ``pending`` (match not yet ingested) and ``only_copy``.
    """
    files = read_replay_files(spark, data_dir, layer="staging")
    staged_files = checkpoint(
        storage.classify_staged_files(files, ingested_match_ids(spark, data_dir))
    )
    raw_files = read_replay_files(
        spark, data_dir, staged_files.filter(F.isnull("reason")), "raw"
    )
    return storage.resolve_disposable_files(
        staged_files, compute_replay_digests(storage.filter_complete_replays(raw_files))
    )


def staging_cleanup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Copy the staging directory to the lake and remove the disposable replays from that copy.

    File names are preserved so that the lake's ingestion reuses them. Reruns copy only new files and never delete
    files retained by an earlier run. Returns one row per staged file with its ``disposable_staged_replays``
    reason, whether it is absent from the lake's staging directory afterwards, and the bytes freed.
    """
    lake = Lake(spark, lake_dir)
    classified_files = checkpoint(disposable_staged_replays(spark, data_dir))
    processed_log = lake.table(
        "logs/copied_staged_files", record(path=STRING), "path", hash_blocks=16
    )
    new_files = checkpoint(processed_log.missing(classified_files))
    staged_files = read_replay_files(spark, data_dir, layer="staging")
    for chunk in broadcast_join_in_chunks(
        staged_files, new_files.select("path", "disposable"), "path"
    ):
        StagingCopy(chunk, lake.staging_dir).settle()
    processed_log.append(new_files)
    results = with_file_presence(classified_files, lake.staging_dir).selectExpr(
        "path",
        "match_id",
        "reason",
        "NOT present AS removed",
        "IF(present, 0, size_bytes) AS freed_bytes",
    )
    return lake.report("staging_cleanup").write("files", results)
