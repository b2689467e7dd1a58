"""Jobs that profile parser output to assess its quality and decide which fields to store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import inspection
from replaylake.operators.lookup import filter_by_ids
from replaylake.operators.parses import get_latest_parses
from replaylake.sources.reports import Report
from replaylake.sources.tables import create_match_ids_df, read_table
from replaylake.workspace import Scratch


def _load_player_requests(
    spark: SparkSession, data_dir: str, match_id: int | None, player_name: str | None
) -> DataFrame:
    if (match_id is None) != (player_name is None):
        raise ValueError("give both a match and a player name, or neither")
    if match_id is None:
        return read_table(spark, data_dir, "player_requests")
    request_columns = {
        "request_id": F.lit(1).cast("long"),
        "player_name": F.lit(player_name),
    }
    return create_match_ids_df(spark, match_id).withColumns(request_columns)


def player_inspection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_id: int | None = None,
    player_name: str | None = None,
) -> DataFrame:
    """Look up one player by match and name, or by default every entry in ``player_requests``, in parsed matches.

    Returns ``answers``: each player's summary, or the roster if the player is not found. For matched players,
    also writes ``series_profiles``, ``series_checkpoints``, ``match_context`` and ``log_profiles``.
    """
    requests = _load_player_requests(spark, data_dir, match_id, player_name)
    parses = read_table(spark, data_dir, "parsed_matches", match_id)
    report = Report(spark, "player_inspection_report", output_dir)
    with Scratch(spark) as scratch:
        # Materialize the rosters so the join can split a skewed key (many requests for one match) across tasks.
        rosters = get_latest_parses(parses, *inspection.SUMMARY_FIELDS).select(
            "requested_match_id", "match_id", "players"
        )
        lookup_results = report.write(
            "answers", inspection.find_players(requests, scratch.keep(rosters))
        )

    matched_keys = (
        lookup_results.select(*inspection.ROSTER_ENTRY_KEY).dropna().distinct()
    )
    matched_parses = filter_by_ids(
        parses, lookup_results.filter(F.isnotnull("roster_index")), "requested_match_id"
    )

    def filter_to_matched_players(details: DataFrame) -> DataFrame:
        flagged = details.join(
            matched_keys.withColumn("found", F.lit(True)),
            list(inspection.ROSTER_ENTRY_KEY),
            "left",
        )
        return flagged.filter(F.col("found") | F.isnull("roster_index")).drop("found")

    report.write_all(
        series_profiles=filter_to_matched_players(
            inspection.series_profiles(matched_parses)
        ),
        series_checkpoints=filter_to_matched_players(
            inspection.series_checkpoints(matched_parses)
        ),
        match_context=inspection.match_context(matched_parses),
        log_profiles=filter_to_matched_players(inspection.log_profiles(matched_parses)),
    )
    return lookup_results.drop(*inspection.ROSTER_ENTRY_KEY)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every parsed player's gold, experience and net-worth series."""
    return inspection.series_profiles(read_table(spark, data_dir, "parsed_matches"))


def series_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five checkpoints per parsed player, to verify that position, net worth and experience are aligned."""
    return inspection.series_checkpoints(read_table(spark, data_dir, "parsed_matches"))


def match_context_tick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each parsed match and estimate its tick rate, to verify the assumed 30 ticks per second."""
    return inspection.match_context(read_table(spark, data_dir, "parsed_matches"))


def nested_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, size and first three entries of every log in the parsed matches."""
    return inspection.log_profiles(read_table(spark, data_dir, "parsed_matches"))
