import numpy as np
import pytest
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.learning import bots, price_impact, segments, survival
from swaptally.learning.classifier import Classifier
from swaptally.sources.tables import Table
from tests.builders import at, buy, only, build_staged_trades, values

HOUR, DAY = 3600, 86400


def compute_pairwise_auc(labeled_scores):
    """Compute ROC AUC from (label, score) rows by pairwise comparison, counting ties as 0.5."""
    positives = np.array([[score] for label, score in labeled_scores if label])
    negatives = np.array([score for label, score in labeled_scores if not label])
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_bot_classifier_meets_auc_threshold_on_test_split(spark, large_dir, output_dir):
    scores_df = bots.bot_wallet_scores_job(spark, large_dir, output_dir)
    holdout_df = scores_df.where("split = 'test'").join(
        Dataset(spark, large_dir).wallet_labels, "trader"
    )
    auc = compute_pairwise_auc(holdout_df.select("is_bot", "bot_score").collect())
    metrics = only(Table(spark, f"{output_dir}/bot_classifier/quality", "json").read())
    assert auc >= 0.75
    assert metrics.auc == pytest.approx(auc)
    assert any(
        Classifier.load(spark, f"{output_dir}/bot_classifier/model").weights.values()
    )


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, output_dir):
    dataset = Dataset(spark, sample_dir)
    flipped_df = dataset.wallet_labels.withColumn(
        "is_bot", F.expr("is_bot != (trader RLIKE '[0-9]$')")
    )
    original_scores, flipped_scores = (
        sorted(bots.bot_wallet_scores(dataset.staged, labels_df, output_dir).collect())
        for labels_df in (dataset.wallet_labels, flipped_df)
    )
    assert original_scores == flipped_scores


def test_single_class_training_set_gives_constant_scores(spark, dataset_of):
    labels = {"a": True, "b1": False, "c": None, "never traded": False}
    trades = [
        buy(1, 1, trader=name, block_timestamp="") for name in ("", "a", "b1", "c", "d")
    ]
    data_dir = dataset_of(
        *trades, labels=[{"trader": k, "is_bot": v} for k, v in labels.items()]
    )
    assert values(
        bots.bot_wallet_scores_job(spark, data_dir), "trader", "split", "bot_score"
    ) == [
        ("a", "train", 0.5),
        ("b1", "test", 0.5),
        ("c", "unlabelled", 0.5),
        ("d", "unlabelled", 0.5),
    ]


@pytest.mark.parametrize(
    "job", [bots.bot_wallet_scores_job, survival.token_survival_scores_job]
)
def test_scores_are_probabilities_on_edge_case_data(spark, awkward_dir, job):
    scores = [row[-1] for row in job(spark, awkward_dir).collect()]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_survival_classifier_meets_auc_threshold_on_test_split(spark, large_dir):
    holdout_df = survival.token_survival_scores_job(spark, large_dir).where(
        "split = 'test'"
    )
    assert (
        compute_pairwise_auc(holdout_df.select("survived", "survival_score").collect())
        >= 0.62
    )


def test_survival_labels_use_second_day_and_features_use_first_hour(spark, output_dir):
    token_lifetimes = {
        "a": (0, DAY),
        "b": (0, DAY - 1),
        "c": (10, 2 * DAY - 1),
        "d": (10, 2 * DAY),
        "e": (11, HOUR),
    }
    trades = [
        buy(1, 50 if token == "a" or age else 1, token, second=launch + age)
        for token, (launch, last_age) in token_lifetimes.items()
        for age in (0, last_age)
    ]
    scores_df = survival.token_survival_scores(
        build_staged_trades(spark, *trades), output_dir, test_from=at(10)
    )
    assert values(scores_df, "token_mint", "survived", "split") == [
        ("a", True, "train"),
        ("b", False, "train"),
        ("c", True, "test"),
        ("d", False, "test"),
        ("e", None, "pending"),
    ]
    first, *others = (
        score for _, score in values(scores_df, "token_mint", "survival_score")
    )
    assert len(set(others)) == 1 and first > others[0]


def test_segments_are_compact_and_centroids_are_saved(spark, sample_dir, output_dir):
    segments_df = segments.trader_segments_job(spark, sample_dir, output_dir).orderBy(
        "trades", "trader"
    )
    matrix = np.array([row[1:] for row in segments_df.collect()])
    features = np.column_stack([np.log1p(matrix[:, :3]), matrix[:, 3]])
    features, assignments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), matrix[:, 4]
    clusters = [features[assignments == segment] for segment in range(5)]

    def compute_inertia(clustering):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clustering
        )

    assert all(len(cluster) for cluster in clusters)
    distances = [
        ((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == assignments).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(np.array_split(features, 5))
    assert (
        Table(spark, f"{output_dir}/segment_model/centres", "json").read().count() == 5
    )


def test_identical_traders_share_a_segment(spark, output_dir):
    staged_df = build_staged_trades(
        spark, *(buy(1, 1, trader=name, sol_usd_price=-1) for name in ("", "a", "b"))
    )
    assert sorted(
        map(tuple, segments.trader_segments(staged_df, output_dir).collect())
    ) == [
        ("a", 1, 0.0, 1, 1.0, 0),
        ("b", 1, 0.0, 1, 1.0, 0),
    ]


def test_distinct_trader_profiles_get_separate_segments_when_fewer_than_k(
    spark, output_dir
):
    staged_df = build_staged_trades(
        spark, buy(1, 1, trader="a"), buy(1, 1, trader="b"), buy(1, 9, trader="c")
    )
    (_, segment_a), (_, segment_b), (_, segment_c) = values(
        segments.trader_segments(staged_df, output_dir), "trader", "segment"
    )
    assert segment_a == segment_b != segment_c


def test_price_impact_regression_recovers_known_fee(spark):
    def make_buy_with_impact(cost):
        return buy(f"{2 * cost / (1.003 + cost / 1000):.9f}", cost)

    constant_size_trades = [buy(2, 1, dex="constant")] * 40
    trades = [
        *map(make_buy_with_impact, range(1, 31)),
        buy(100, 1),
        *constant_size_trades,
    ]
    regression = only(
        price_impact.price_impact_model(build_staged_trades(spark, *trades))
    )
    assert regression[1:] == pytest.approx((30, 0.003, 1, 1), rel=1e-5)
