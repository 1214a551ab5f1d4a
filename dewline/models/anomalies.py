"""Rank device-hours by their deviation from the baseline for their device type and time of day.

A multivariate Gaussian is fitted per device type, then refitted without the outliers of the first fit. Features are
scored sequentially, each conditioned on the preceding ones, which also identifies the most anomalous feature.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pandas_udf, struct

from dewline.functions.clock import HOUR
from dewline.models.features import aggregate_features
from dewline.models.fitting import load_parameters, save_parameters
from dewline.operators.enrichment import enrich_summaries
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import DEVICE_WINDOW_KEYS
from dewline.operators.ordered import in_order, sum_before
from dewline.operators.skew import measure_skew
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset

# Time-of-day covariates condition the features but do not contribute to the score themselves.
_COVARIATES = ("sine", "cosine")
FEATURES = (
    "temperature",
    "humidity",
    "log_interval",
    "temperature_jitter",
    "repeat_share",
    "error_share",
)
_VARIABLES = (*_COVARIATES, *FEATURES)

_LOWER_TRIANGLE = np.tril_indices(len(_VARIABLES))
# A baseline is stored as raw moments: the mean of each variable, followed by the mean of each pairwise product.
_MOMENT_COLUMNS = [
    f"moment_{i}" for i in range(len(_VARIABLES) + len(_LOWER_TRIANGLE[0]))
]

# Each type's baseline is shrunk towards the fleet baseline, which has the weight of this many device-hours.
_FLEET_PRIOR_HOURS = 2
_OUTLIER_THRESHOLD = 5.0
# Added to every variance so that a feature that was constant in training does not produce infinite scores.
_MIN_VARIANCE = 0.01


def build_hourly_features(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Aggregate features per device and hour, and add the device type."""
    hourly_features = aggregate_features(readings, HOUR).select(
        *DEVICE_WINDOW_KEYS, "reading_count", *_VARIABLES
    )
    return materialize(enrich_summaries(hourly_features, device_types))


def train(hourly_features: DataFrame, model_dir: Folder) -> None:
    """Fit and save the baselines, using only device-hours with no missing features."""
    complete_df = hourly_features.dropna(subset=_VARIABLES)
    type_moments, fleet_moments = _fit_moments(
        _score_hours(complete_df, *_fit_moments(complete_df)).where(
            col("score") <= _OUTLIER_THRESHOLD
        )
    )
    type_moments.write.parquet((model_dir / "types").path)
    save_parameters(model_dir, fleet=fleet_moments)


def score(hourly_features: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``score`` (Mahalanobis distance over non-null features), ``main_trait`` (top feature) and ``place`` (rank)."""
    type_moments = model_dir.spark.read.parquet((model_dir / "types").path)
    fleet_moments = load_parameters(model_dir)["fleet"]
    scored_df = materialize(
        _score_hours(hourly_features, type_moments, fleet_moments)
    ).withColumn("normality", -col("score"))
    return (
        in_order(
            scored_df,
            [],
            ["normality", *DEVICE_WINDOW_KEYS],
            measure_skew(scored_df, []),
        )
        .scan(ahead=sum_before(lit(1)))
        .to_frame()
        .withColumn("place", col("ahead") + 1)
        .select(
            *DEVICE_WINDOW_KEYS,
            "type_name",
            "reading_count",
            *FEATURES,
            "score",
            "main_trait",
            "place",
        )
    )


def _fit_moments(hourly_features: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return a DataFrame of row counts (``hours``) and moments per device type, and the fleet-wide moments."""
    terms = [
        *map(col, _VARIABLES),
        *(col(_VARIABLES[i]) * col(_VARIABLES[j]) for i, j in zip(*_LOWER_TRIANGLE)),
    ]
    moment_exprs = (avg(term).alias(name) for term, name in zip(terms, _MOMENT_COLUMNS))
    type_moments = materialize(
        hourly_features.groupBy("type_name").agg(
            count("*").alias("hours"), *moment_exprs
        )
    )
    fleet_moments = type_moments.agg(
        *(F.sum(col(name) * col("hours")) / F.sum("hours") for name in _MOMENT_COLUMNS)
    ).first()
    return type_moments, [moment or 0.0 for moment in fleet_moments]


def _estimate_baselines(
    hour_counts: np.ndarray, moments: np.ndarray, fleet_moments: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each type's means and covariance Cholesky factor. Types without data fall back to the fleet baseline."""
    num_variables = len(_VARIABLES)
    moments = np.vstack((moments, fleet_moments))
    means = moments[:, :num_variables]
    covariances = np.zeros((len(moments), num_variables, num_variables))
    covariances[:, *_LOWER_TRIANGLE] = (
        moments[:, num_variables:]
        - means[:, _LOWER_TRIANGLE[0]] * means[:, _LOWER_TRIANGLE[1]]
    )
    type_weights = (hour_counts / (hour_counts + _FLEET_PRIOR_HOURS))[:, None]
    shrunk_covariances = (
        type_weights[:, None] * covariances[:-1]
        + (1 - type_weights[:, None]) * covariances[-1]
    )
    return type_weights * means[:-1] + (1 - type_weights) * means[
        -1
    ], np.linalg.cholesky(shrunk_covariances + _MIN_VARIANCE * np.eye(num_variables))


def _score_hours(
    hourly_features: DataFrame, type_moments: DataFrame, fleet_moments: list[float]
) -> DataFrame:
    @pandas_udf("score double, main_trait string")
    def score_batch(
        type_names: pd.Series, baselines: pd.DataFrame, variables: pd.DataFrame
    ) -> pd.DataFrame:
        _, first_indices, type_indices = np.unique(
            pd.factorize(type_names)[0], return_index=True, return_inverse=True
        )
        type_stats = np.nan_to_num(baselines.iloc[first_indices].to_numpy(float))
        means, cholesky_factors = _estimate_baselines(
            type_stats[:, 0], type_stats[:, 1:], fleet_moments
        )
        row_factors = cholesky_factors[type_indices]
        deviations = variables.to_numpy(float) - means[type_indices]
        z_scores = np.zeros_like(deviations)
        # Forward substitution. A missing feature is imputed with its conditional mean (a z-score of 0).
        for i in range(len(_VARIABLES)):
            residuals = deviations[:, i] - (row_factors[:, i] * z_scores).sum(axis=1)
            z_scores[:, i] = np.nan_to_num(residuals / row_factors[:, i, i])
        feature_scores = np.abs(z_scores[:, len(_COVARIATES) :])
        top_feature = np.take(FEATURES, feature_scores.argmax(axis=1))
        return pd.DataFrame(
            {"score": np.linalg.norm(feature_scores, axis=1), "main_trait": top_feature}
        )

    score_struct = score_batch(
        "type_name", struct("hours", *_MOMENT_COLUMNS), struct(*_VARIABLES)
    )
    return (
        lookup_join(hourly_features, type_moments, ["type_name"], "left")
        .withColumn("scored", score_struct)
        .select(*hourly_features.columns, "scored.*")
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the unsupervised model and rank all device-hours from most to least anomalous."""
    fleet = FleetDataset(spark, data_dir)
    model_dir = scratch_folder(spark, "anomalies")
    hourly_features = build_hourly_features(fleet.readings(), fleet.device_types())
    train(hourly_features, model_dir)
    return score(hourly_features, model_dir)
