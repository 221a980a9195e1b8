"""Cluster similar feeders into peer groups for benchmarking."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.logic import map_code
from gridmart.functions.numbers import exact_mean
from gridmart.session import cached, map_concurrently
from gridmart.sources.storage import materialize
from gridmart.warehouse.model import FACT_CONSUMPTION
from gridmart.warehouse.star import StarSchema

_PROFILE_FEATURES = {
    "avg_loss_rate_pct": "loss_rate_pct",
    "avg_collection_efficiency": "collection_efficiency_pct",
    "avg_hours_of_supply": "hours_of_supply",
}

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = range(4)


def build_feeder_profiles(star: StarSchema, min_facts: int = 12) -> DataFrame:
    """Average loss, collection efficiency and supply hours per feeder with enough fact rows."""
    return (
        star.table(FACT_CONSUMPTION)
        .groupBy("feeder_id")
        .agg(
            F.count("*").alias("facts"),
            *(
                exact_mean(source_col).alias(name)
                for name, source_col in _PROFILE_FEATURES.items()
            ),
        )
        .filter(F.col("facts") >= min_facts)
        .drop("facts")
        .dropna()
    )


def segment_feeders(star: StarSchema, num_clusters: int = 4) -> DataFrame:
    return cluster(
        materialize(build_feeder_profiles(star), "profiles"),
        list(_PROFILE_FEATURES),
        num_clusters,
    )


def cluster(df: DataFrame, columns: Sequence[str], num_clusters: int) -> DataFrame:
    """Add a `segment` by k-means on standardised columns, numbered by the first column's mean."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in columns
    ]
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
        if has_variance
    ]
    if not scaled_cols:
        return df.withColumn("segment", F.lit(1))
    features_df = df.withColumn("features", array_to_vector(F.array(scaled_cols)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=100, tol=1e-6
        ).fit(features_df)

    with cached(features_df):
        models = map_concurrently(df.sparkSession, fit_kmeans, _SEEDS)
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
        centroids = (
            clustered_df.groupBy("prediction").agg(*map(F.avg, columns)).collect()
        )
    sorted_centroids = sorted(centroids, key=lambda row: row[1:])
    segment_ids = {
        row.prediction: idx for idx, row in enumerate(sorted_centroids, start=1)
    }
    return clustered_df.select(
        *df.columns, map_code("prediction", segment_ids).alias("segment")
    )
