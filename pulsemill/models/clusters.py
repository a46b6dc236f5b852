"""Device clustering by the mean and variability of event duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, lit, log

from pulsemill.functions import measures
from pulsemill.operators.events import filter_positive_duration
from pulsemill.workspace import materialize

_FEATURES = ("mean_log", "std_log")
# K-means converges once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def compute_device_features(events: DataFrame, min_rows: int = 20) -> DataFrame:
    """Compute the mean and standard deviation of log duration for devices with enough events."""
    duration = col("event_duration")
    is_valid = col("device_id").isNotNull() & measures.is_finite(duration)
    return (
        filter_positive_duration(events)
        .filter(is_valid)
        .select("device_id", log(duration).alias("log"))
        .groupBy("device_id")
        .agg(
            count("*").alias("event_rows"),
            measures.mean(col("log")).alias("mean_log"),
            measures.sample_stddev(col("log")).alias("std_log"),
        )
        .filter(col("event_rows") >= max(min_rows, 2))
    )


def cluster_devices(
    events: DataFrame,
    num_clusters: int = 4,
    min_rows: int = 20,
    num_runs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return device features with a k-means ``cluster_id``, numbered from fastest to slowest.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` runs is used.
    """
    devices = materialize(compute_device_features(events, min_rows))
    if devices.isEmpty():
        return devices.withColumn("cluster_id", lit(0))
    scaled = _standardize_features(devices)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    points = assembler.transform(devices.withColumns(dict(zip(_FEATURES, scaled))))
    k_means = KMeans(k=num_clusters, maxIter=100, tol=_CONVERGENCE_TOLERANCE)
    models = (k_means.setSeed(seed + run).fit(points) for run in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return devices.withColumn("cluster_id", nearest_cluster.cast("int"))


def _standardize_features(devices: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance; a constant feature becomes 0."""
    features = [col(name) for name in _FEATURES]
    moments = (
        array(measures.mean(feature), measures.sample_stddev(feature))
        for feature in features
    )
    return [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, devices.agg(*moments).first())
    ]
