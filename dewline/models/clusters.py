"""Cluster devices by climate, using k-means on their median temperature and humidity."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    hypot,
    stddev_pop,
)

from dewline.functions.numbers import EPSILON
from dewline.models.fitting import (
    feature_vector,
    sort_deterministically,
    load_parameters,
    save_parameters,
)
from dewline.operators.cleaning import METRICS, identified
from dewline.operators.quantiles import exact_median
from dewline.operators.skew import measure_skew
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset

MEDIAN_COLUMNS = [f"median_{metric}" for metric in METRICS]


def compute_device_medians(readings: DataFrame) -> DataFrame:
    """Compute exact medians for each device that has reported both metrics."""
    valid_readings = identified(readings)
    skew = measure_skew(valid_readings, ["id"])
    temperature_medians, humidity_medians = (
        exact_median(valid_readings, ["id"], *column_names, skew)
        for column_names in zip(METRICS, MEDIAN_COLUMNS)
    )
    return materialize(temperature_medians.join(humidity_medians, "id").dropna())


def train(
    device_medians: DataFrame, model_dir: Folder, num_clusters: int = 8, seed: int = 0
) -> None:
    """Fit k-means on the standardized medians, and save the scaling parameters and standardized centroids."""
    stats = device_medians.agg(
        *map(avg, MEDIAN_COLUMNS), *map(stddev_pop, MEDIAN_COLUMNS)
    ).first()
    means = [mean or 0.0 for mean in stats[:2]]
    scale_factors = [
        1 / stddev if stddev and stddev > EPSILON else 0.0 for stddev in stats[2:]
    ]
    centroids = np.zeros((1, len(MEDIAN_COLUMNS)))
    # K-means needs at least two distinct points.
    if any(scale_factors):
        train_df = sort_deterministically(device_medians, ["id"]).select(
            feature_vector(_scale_features(means, scale_factors), 0.0).alias("features")
        )
        centroids = np.array(
            KMeans(k=num_clusters, maxIter=100, tol=1e-3, seed=seed)
            .fit(train_df)
            .clusterCenters()
        )
    save_parameters(
        model_dir, means=means, factors=scale_factors, centres=centroids.tolist()
    )


def score(device_medians: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``cluster``, the index of the nearest saved centroid."""
    params = load_parameters(model_dir)
    scaled_features = _scale_features(params["means"], params["factors"])
    distances = array(
        *(
            hypot(*(x - c for x, c in zip(scaled_features, centroid)))
            for centroid in params["centres"]
        )
    )
    return device_medians.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _scale_features(means: list[float], scale_factors: list[float]) -> list[Column]:
    return [
        (col(name) - mean) * factor
        for name, mean, factor in zip(MEDIAN_COLUMNS, means, scale_factors)
    ]


def device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices to find site categories that are not recorded in the registry."""
    device_medians = compute_device_medians(FleetDataset(spark, data_dir).readings())
    model_dir = scratch_folder(spark, "clusters")
    train(device_medians, model_dir)
    return score(device_medians, model_dir)
