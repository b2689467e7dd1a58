"""Derive each match's status from storage listings: which files exist and which ingest stages are pending."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.display import megabytes_label
from replaylake.functions.paths import ID_PATTERN, SILVER_FOLDERS, extract_match_id
from replaylake.sources.compression import MAGIC_BYTES


def check_silver_completeness(listing: DataFrame) -> DataFrame:
    """Flag which Silver tables, partitioned by match, contain each match. Only completed data files count."""
    data_file_pattern = rf"silver/({'|'.join(SILVER_FOLDERS)})/match_id={ID_PATTERN}/part-00000\.parquet"
    table_flags = {
        table: F.bool_or(F.col("path").startswith(f"silver/{table}/"))
        for table in SILVER_FOLDERS
    }
    return (
        listing.withColumn("match_id", extract_match_id(data_file_pattern, group=2))
        .filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            *[flag.alias(f"has_{table}") for table, flag in table_flags.items()],
            F.least(*table_flags.values()).alias("ingested"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def get_ingested_match_ids(listing: DataFrame) -> DataFrame:
    """Return the ids of matches present in all three Silver tables."""
    return check_silver_completeness(listing).filter("ingested").select("match_id")


def filter_complete_replays(files: DataFrame, layer: str | None = None) -> DataFrame:
    """Return non-empty downloads (``layer`` raw) and staged copies (staging) with their ``match_id``."""
    raw_match_id = extract_match_id(rf"raw/replays/{ID_PATTERN}\.dem\.bz2")
    staged_match_id = extract_match_id(rf"staging/replays/{ID_PATTERN}\.dem")
    layer_files = (
        files if layer is None else files.filter(F.col("path").startswith(f"{layer}/"))
    )
    return layer_files.withColumns(
        {
            "layer": F.substring_index("path", "/", 1),
            "match_id": F.coalesce(raw_match_id, staged_match_id),
        }
    ).filter(F.col("match_id").isNotNull() & (F.col("size_bytes") > 0))


def build_replay_inventory(replays: DataFrame) -> DataFrame:
    """List :func:`filter_complete_replays` rows with their size and the codec detected from magic bytes in ``head``."""
    head_hex = F.lower(F.hex("head"))
    codec_cases = [
        F.when(head_hex.startswith(magic.hex()), codec)
        for codec, magic in MAGIC_BYTES.items()
    ]
    return replays.select(
        "path",
        "layer",
        "match_id",
        "size_bytes",
        megabytes_label("size_bytes").alias("size_text"),
        F.rtrim(F.regexp_replace(head_hex, "..", "$0 ")).alias("magic"),
        F.when(
            F.col("layer") == "raw", F.coalesce(*codec_cases, F.lit("unknown"))
        ).alias("codec"),
    )


def build_resume_plan(
    wanted: DataFrame, documented: DataFrame, replays: DataFrame, ingested: DataFrame
) -> DataFrame:
    """For each match in ``wanted``, flag the ingest stages whose output is missing.

    The inputs are unioned and aggregated once, instead of joining the match list four times.
    """
    output_layer_by_flag = {
        "need_metadata": "document",
        "need_download": "raw",
        "need_decompress": "staging",
        "need_silver": "silver",
    }
    tagged_inputs = [
        df.select("match_id", F.lit(layer).alias("layer"))
        for layer, df in (
            ("wanted", wanted),
            ("document", documented),
            ("silver", ingested),
        )
    ]
    layer = F.col("layer")
    return (
        reduce(DataFrame.union, tagged_inputs, replays.select("match_id", "layer"))
        .groupBy("match_id")
        .agg(
            F.bool_or(layer == "wanted").alias("wanted"),
            *[
                F.bool_and(layer != output_layer).alias(flag)
                for flag, output_layer in output_layer_by_flag.items()
            ],
        )
        .filter("wanted")
        .drop("wanted")
    )


def filter_staging_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").startswith("staging/replays/"))


def classify_staged_files(files: DataFrame, ingested: DataFrame) -> DataFrame:
    """Label each staging file with a ``reason`` to keep or delete it, or null if that depends on its download."""
    reason = (
        F.when(F.isnull("match_id"), "foreign")
        .when(F.isnull("ingested"), "pending")
        .when(F.col("path").endswith(".part") | (F.col("size_bytes") == 0), "leftover")
    )
    return (
        filter_staging_files(files)
        .withColumn(
            "match_id", extract_match_id(rf"staging/replays/{ID_PATTERN}\.dem(\.part)?")
        )
        .join(ingested.withColumn("ingested", F.lit(True)), "match_id", "left")
        .select("path", "match_id", "size_bytes", reason.alias("reason"))
    )


def resolve_disposable_files(
    staged_files: DataFrame, download_digests: DataFrame
) -> DataFrame:
    """Flag disposable files, resolving null :func:`classify_staged_files` reasons by whether the download has a replay."""
    is_restorable = F.col("sha256") != F.sha2(F.lit(""), 256)
    reason = F.coalesce(
        "reason", F.when(is_restorable, "recreatable").otherwise("only_copy")
    )
    is_disposable = reason.isin("leftover", "recreatable")
    return staged_files.join(download_digests, "match_id", "left").select(
        "path",
        "match_id",
        reason.alias("reason"),
        is_disposable.alias("disposable"),
        "size_bytes",
    )


def verify_staged_copies(digests: DataFrame) -> DataFrame:
    """Compare both layers' digests to mark each staged copy ``intact``, ``differs``, ``unverifiable`` or ``orphaned``."""
    is_raw = F.col("layer") == "raw"
    download_digest, staged_digest = (
        F.max(F.when(in_layer, F.col("sha256"))) for in_layer in (is_raw, ~is_raw)
    )
    status = (
        F.when(~F.bool_or(is_raw), "orphaned")
        .when(download_digest.isNull(), "unverifiable")
        .when(download_digest == staged_digest, "intact")
        .otherwise("differs")
    )
    return digests.groupBy("match_id").agg(
        status.alias("status"),
        staged_digest.alias("staged_sha256"),
        download_digest.alias("download_sha256"),
    )
