"""Segment accounts using k-means on transaction count, deposit share and transaction size."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from tallyhouse.lakehouse.postings import is_deposit, filter_with_account_id
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# k-means converges to a local optimum, so it is run with several seeds.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 30
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.01


def segment_accounts(accepted: DataFrame, segments: int = 4) -> DataFrame:
    """Return each account's profile across all batches and currencies, with its zero-based ``segment``."""
    profiles = (
        filter_with_account_id(accepted)
        .groupBy("account_id")
        .agg(
            count("*").alias("transaction_count"),
            avg(is_deposit().cast("double")).alias("deposit_share"),
            avg(log("amount")).alias("mean_log_amount"),
        )
    )
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    features = [log("transaction_count"), col("deposit_share"), col("mean_log_amount")]
    points = profiles.withColumn(
        "features", array_to_vector(array(*_standardize_features(profiles, features)))
    )
    models = run_concurrently(
        accepted.sparkSession,
        [partial(_fit_kmeans, points, segments, seed) for seed in SEEDS],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Convert each feature to a z-score, or to 0 if it is constant up to rounding error."""
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # Spark's block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    return kmeans.setPredictionCol("segment").fit(points)
