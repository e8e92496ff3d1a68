"""Cluster machines by their weekly working pattern."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import work_day
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.workspace import checkpoint

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def build_weekday_profiles(master_df: DataFrame, min_records: int = 50) -> DataFrame:
    """Compute the share of records per weekday for each machine with enough dated records."""
    weekday = F.col("weekday")
    share_aggs = [
        F.try_divide(F.count_if(weekday == index), F.count(weekday)).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    return (
        master_df.filter(F.col("maquina").isNotNull())
        .withColumn("weekday", F.weekday(work_day(F.col("fecha"))))
        .groupBy("maquina")
        .agg(F.count(weekday).alias("registros"), *share_aggs)
        .filter(F.col("registros") >= min_records)
    )


def cluster_schedules(
    profiles_df: DataFrame, output_dir: str, k: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign `cluster_no` with k-means and write the centroids to the `centres` table.

    K-means can converge to a poor local optimum, so the best of `num_restarts` runs is used.
    """
    features_df = checkpoint(
        profiles_df.withColumn("features", array_to_vector(F.array(*WEEKDAYS)))
    )
    k = features_df.select(*WEEKDAYS).distinct().limit(k).count()
    if k < 2:
        clustered_df = features_df.withColumn("cluster_no", F.lit(0))
    else:
        estimator = KMeans(k=k, predictionCol="cluster_no", initSteps=k, maxIter=200)
        models = [
            estimator.fit(features_df, {estimator.seed: seed})
            for seed in range(num_restarts)
        ]
        clustered_df = min(models, key=_model_selection_key).transform(features_df)

    centroids_df = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("maquinas"), *(F.avg(name).alias(name) for name in WEEKDAYS)
    )
    overwrite_table(centroids_df, output_dir, "centres")
    return clustered_df.drop("features")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    num_non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_non_empty_clusters, model.summary.trainingCost
