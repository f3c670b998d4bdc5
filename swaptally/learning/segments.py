"""Trader segmentation using k-means on trade count, volume, distinct tokens and buy share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from swaptally.dataset import Dataset
from swaptally.functions.columns import alias_columns
from swaptally.functions.decimals import as_double, sum_where
from swaptally.functions.trades import (
    HAS_TRADER,
    HAS_POSITIVE_VOLUME,
    is_buy,
    filter_trades,
)
from swaptally.sources.scratch import materialize, output_folder
from swaptally.sources.tables import publish

NUM_SEGMENTS = 5
MAX_ITERATIONS = 100
SEED = 7

# Features before scaling. Log transforms keep a few very large traders from dominating clusters.
FEATURE_EXPRESSIONS = {
    "activity": "log1p(trades)",
    "size": "log1p(volume_usd)",
    "breadth": "log1p(tokens)",
    "buying": "buy_share",
}


def trader_profiles(staged: DataFrame) -> DataFrame:
    """Aggregate trade count, USD volume, distinct token count and buy share per trader."""
    return (
        filter_trades(staged, HAS_TRADER)
        .groupBy("trader")
        .agg(
            *alias_columns(
                trades=F.count("*"),
                volume_usd=sum_where(
                    F.expr(HAS_POSITIVE_VOLUME), as_double("volume_usd")
                ),
                tokens=F.count_distinct("token_mint"),
                buy_share=F.count_if(is_buy()) / F.count("*"),
            )
        )
    )


def trader_segments(staged: DataFrame, model_dir: str) -> DataFrame:
    """Cluster traders and return each profile with its assigned `segment`.

    Writes scaling statistics to `<model_dir>/scaling` and centroids to `<model_dir>/centres`.
    """
    profiles = materialize(trader_profiles(staged), "profiles")
    scaling_stats = publish(
        profiles.select(_scaling_aggregates()), f"{model_dir}/scaling", "json"
    )
    features = _standardized_features(scaling_stats.first())
    # Spark's k-means fails when k exceeds the number of distinct points.
    num_clusters = profiles.select(features).distinct().limit(NUM_SEGMENTS).count()
    if num_clusters > 1:
        vectors = profiles.withColumn("features", array_to_vector(features))
        kmeans = KMeans(
            k=num_clusters, maxIter=MAX_ITERATIONS, seed=SEED, predictionCol="segment"
        )
        model = kmeans.fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        assignments = model.transform(vectors).drop("features")
    else:
        centroids = [[0.0] * len(FEATURE_EXPRESSIONS)]
        assignments = profiles.withColumn("segment", F.lit(0))
    centroids_df = scaling_stats.select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre")
    )
    publish(centroids_df, f"{model_dir}/centres", "json")
    return assignments


def trader_segments_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all traders into at most five segments."""
    model_dir = f"{output_folder(spark, output_dir)}/segment_model"
    return trader_segments(Dataset(spark, data_dir).staged, model_dir)


def _scaling_aggregates() -> list[Column]:
    return [
        F.expr(
            f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS deviation) AS {feature}"
        )
        for feature, expr in FEATURE_EXPRESSIONS.items()
    ]


def _standardized_features(scaling_stats: Row) -> Column:
    """Standardize features to zero mean and unit variance. Constant features become 0."""

    def standardize(feature: str) -> Column:
        mean, stddev = scaling_stats[feature]
        return (
            (F.expr(FEATURE_EXPRESSIONS[feature]) - mean) / stddev
            if stddev
            else F.lit(0.0)
        )

    return F.array(*map(standardize, FEATURE_EXPRESSIONS))
