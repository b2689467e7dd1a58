import numpy as np
import pytest

from replaylake.models.playstyles import MEASURES
from replaylake.plans import learning
from replaylake.plans.learning_sql import (
    DRAFTED_MATCHES_SQL,
    LANING_PLAYERS_SQL,
    MATCH_CHECKPOINTS_SQL,
)
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.made_up import land, sample


@pytest.mark.parametrize(
    "job, examples, least_area, most_loss",
    [
        (learning.win_probability_model, MATCH_CHECKPOINTS_SQL, 0.78, 0.6),
        (learning.draft_win_model, DRAFTED_MATCHES_SQL, 0.55, 0.72),
    ],
    ids=["economy", "draft"],
)
def test_win_models_meet_holdout_auc_and_log_loss_thresholds(
    spark, test_data, tmp_path, job, examples, least_area, most_loss
):
    result_df = job(spark, f"{test_data}/sf0.1", str(tmp_path))
    assert_matches_sql(
        result_df.drop("win_probability"), examples, f"{test_data}/sf0.1"
    )

    holdout_pdf = result_df.where("held_out").toPandas()
    labels = holdout_pdf["radiant_win"].to_numpy()
    probabilities = holdout_pdf["win_probability"].to_numpy()
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    log_loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
    assert auc >= least_area and log_loss <= most_loss

    metrics = spark.read.parquet(f"{tmp_path}/{job.__name__}/quality").first()
    assert (metrics.area_under_roc, metrics.log_loss) == pytest.approx((auc, log_loss))
    assert list(tmp_path.glob("*/models/*/metadata"))


def test_lane_role_model_meets_holdout_accuracy_threshold(spark, test_data, tmp_path):
    result_df = learning.lane_role_model(spark, f"{test_data}/sf0.1", str(tmp_path))
    assert_matches_sql(
        result_df.drop("predicted_role"), LANING_PLAYERS_SQL, f"{test_data}/sf0.1"
    )

    rows = result_df.collect()
    accuracy = np.mean(
        [
            row.lane_role == row.predicted_role
            for row in rows
            if row.held_out and row.lane_role
        ]
    )
    assert accuracy >= 0.75 and {row.predicted_role for row in rows} <= {1, 2, 3, 4}
    overall_metrics = (
        spark.read.parquet(f"{tmp_path}/lane_role_model/quality")
        .where("lane_role IS NULL")
        .first()
    )
    assert overall_metrics.accuracy == pytest.approx(accuracy)


def with_altered_holdout_labels(tables: dict) -> dict:
    def alter_labels(rows: list[dict], label_col: str, transform) -> list[dict]:
        mask = [row["match_id"] % 5 == 0 and row[label_col] is not None for row in rows]
        return [
            {**row, label_col: transform(row[label_col])} if selected else row
            for row, selected in zip(rows, mask)
        ]

    return {
        **tables,
        "silver_match": alter_labels(
            tables["silver_match"], "radiant_win", lambda won: not won
        ),
        "player_match": alter_labels(
            tables["player_match"], "lane_role", lambda role: 4 - role
        ),
    }


def with_altered_future_samples(tables: dict) -> dict:
    """Alter samples after minute 10 in holdout matches. Predictions for minute 10 must not be affected."""
    overrides = {"net_worth": 99_999, "xp": 0, "x": 9000.0, "is_radiant": True}
    samples = [
        (
            {**row, **overrides}
            if row["match_id"] % 5 == 0 and row["game_time_seconds"] > 600
            else row
        )
        for row in tables["player_timeseries"]
    ]
    return {**tables, "player_timeseries": samples}


@pytest.mark.parametrize(
    "job, examples",
    [
        (learning.win_probability_model, MATCH_CHECKPOINTS_SQL),
        (learning.draft_win_model, DRAFTED_MATCHES_SQL),
        (learning.lane_role_model, LANING_PLAYERS_SQL),
    ],
    ids=["economy", "draft", "lane role"],
)
def test_no_leakage_from_holdout_labels_or_future_samples(
    spark, odd_dir, odd_rows, tmp_path, job, examples
):
    def collect_predictions(df) -> list:
        rows = df.drop("radiant_win", "lane_role").collect()
        return [row for row in rows if row.asDict().get("minute", 10) == 10]

    result_df = job(spark, odd_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), examples, odd_dir)
    assert len({row[-1] for row in collect_predictions(result_df)}) > 1 and any(
        row.held_out for row in collect_predictions(result_df)
    )
    altered_dir = land(
        tmp_path, **with_altered_future_samples(with_altered_holdout_labels(odd_rows))
    )
    assert_rows_equal(
        collect_predictions(job(spark, altered_dir)), collect_predictions(result_df)
    )


def test_insufficient_training_data_yields_default_predictions(spark, tmp_path):
    data_dir = land(
        tmp_path,
        silver_match=[
            {"match_id": 1, "radiant_win": True},
            {"match_id": 5, "radiant_win": False},
        ],
        player_match=[
            {
                "match_id": 5,
                "player_id": 0,
                "hero_id": 1,
                "is_radiant": True,
                "lane_role": 3,
            }
        ],
        player_timeseries=[sample(1, 0, 0, 600), sample(5, 0, 0, 1, x=1, y=1)],
    )
    assert_rows_equal(
        learning.win_probability_model(spark, data_dir), [(1, 10, False, True, 0.5)]
    )
    assert_rows_equal(
        learning.draft_win_model(spark, data_dir), [(5, True, False, 0.5)]
    )
    assert_rows_equal(learning.lane_role_model(spark, data_dir), [(5, 0, True, 3, 1)])
    assert_rows_equal(learning.playstyle_clusters(spark, data_dir), [])


def test_playstyle_clusters_have_low_within_cluster_variance(
    spark, test_data, tmp_path
):
    data_dir = f"{test_data}/sf0.1"
    result_pdf = (
        learning.playstyle_clusters(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("account_id")
    )
    with connect_duckdb(data_dir) as connection:
        games_pdf = (
            connection.sql(
                f"SELECT account_id, {', '.join(MEASURES)} FROM player_match"
            )
            .df()
            .dropna()
        )
    counts = games_pdf.groupby("account_id").size()
    means = games_pdf.groupby("account_id").mean()[counts >= 3].astype(float)
    assert (
        dict(zip(result_pdf["account_id"], result_pdf["games"]))
        == counts[counts >= 3].to_dict()
    )

    features = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    labels = result_pdf["cluster"].to_numpy()
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(
        result_pdf["distance"], distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (result_pdf["distance"] ** 2).sum() <= 0.35 * (features**2).sum()
    sizes_df = spark.read.parquet(f"{tmp_path}/playstyle_clusters/clusters").select(
        "cluster", "accounts"
    )
    assert_rows_equal(sizes_df, list(enumerate(np.bincount(labels).tolist())))


def test_identical_accounts_form_one_cluster(spark, tmp_path):
    game = {"match_id": 1, "hero_id": 1, **dict.fromkeys(MEASURES, 3)}
    data_dir = land(
        tmp_path,
        player_match=[
            {**game, "account_id": account} for account in (1, 1, 1, 2, 2, 2, 3)
        ],
    )
    assert_rows_equal(
        learning.playstyle_clusters(spark, data_dir), [(1, 3, 0, 0.0), (2, 3, 0, 0.0)]
    )
