"""Data quality jobs: pre-publish validation of parses and audits of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import audit, documents, samples, validation
from replaylake.operators.ranking import first_per_group
from replaylake.schemas import PARSES_WITHOUT_POSITIONS_SCHEMA
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_silver, read_table


def _read_parses_for_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "parsed_matches", schema=PARSES_WITHOUT_POSITIONS_SCHEMA
    )


def match_validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the match ID, match columns and roster of every parse, returning all errors, warnings and notes."""
    return validation.check_match_rules(_read_parses_for_validation(spark, data_dir))


def timeseries_validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the samples that each parse would produce, returning all errors and warnings."""
    return validation.check_sample_rules(_read_parses_for_validation(spark, data_dir))


def series_length_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parsed players whose position, net worth and XP arrays have incompatible lengths."""
    return validation.find_length_mismatches(
        _read_parses_for_validation(spark, data_dir)
    )


def publish_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each parse for publishing, recording the first failed check as the rejection reason.

    Writes the validation results to ``decisions`` and the full rejected records to ``quarantine``.
    """
    report = Report(spark, "publish_gate", output_dir)
    decisions = report.write(
        "decisions",
        validation.build_validation_summary(
            _read_parses_for_validation(spark, data_dir)
        ),
    )
    rejection_reasons = decisions.filter(~F.col("accepted")).select(
        "parse_id", "reason"
    )
    rejected_parses = read_table(spark, data_dir, "parsed_matches").join(
        rejection_reasons, "parse_id"
    )
    report.write(
        "quarantine", first_per_group(rejected_parses, ["parse_id"], "parsed_at")
    )
    return decisions


def lane_efficiency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``player_match`` rows whose lane efficiency is outside the range 0 to 100."""
    return audit.find_lane_efficiency_outliers(
        read_table(spark, data_dir, "player_match")
    )


def lane_efficiency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear regressions of the parser's lane efficiency on net worth and XP per minute to find the best predictor."""
    players_df, samples_df = (
        read_table(spark, data_dir, name)
        for name in ("player_match", "player_timeseries")
    )
    return audit.fit_lane_efficiency(players_df, samples_df)


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check consistency across the three Silver tables, since they are not written in a single transaction."""
    return audit.find_integrity_violations(*read_silver(spark, data_dir))


def document_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Silver match's league, score, winner and duration with its raw document."""
    fetches = read_table(spark, data_dir, "match_documents")
    return documents.find_field_mismatches(
        fetches, read_table(spark, data_dir, "silver_match")
    )


def recording_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each recording's sampling interval, gaps and missing values.

    Heatmaps and camp reports assume one sample per second; this shows which players violate that assumption.
    """
    matches_df, _, samples_df = read_silver(spark, data_dir)
    return audit.compute_recording_health(samples_df, matches_df)


def timeseries_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten samples of every stored match."""
    return samples.preview_samples(read_table(spark, data_dir, "player_timeseries"))
