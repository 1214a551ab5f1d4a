"""Shared model utilities: train/test splitting, fitting helpers and parameter persistence."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from dewline.sources.folders import Folder


def assign_split(label: Column) -> Column:
    """Return 'unlabelled' for a null label, 'test' for every fifth id, else 'train'. No device is in both splits."""
    return (
        when(label.isNull(), "unlabelled")
        .when(col("id") % 5 == 0, "test")
        .otherwise("train")
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the given range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def feature_vector(features: Sequence[Column | str], missing: float) -> Column:
    """Assemble an MLlib vector, filling nulls with ``missing``. An out-of-range sentinel lets trees split on nulls."""
    return array_to_vector(
        array(*(coalesce(feature, lit(missing)).cast("double") for feature in features))
    )


def sort_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort within partitions by ``keys`` so that seeded training on the same rows is reproducible."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def fit_ridge(
    df: DataFrame, features: Sequence[Column], target: Column, l2_penalty: float = 1.0
) -> list[float]:
    """Fit ridge regression weights without an intercept in a single aggregation. Return zeros for empty input."""
    product_sums = [
        F.sum(left * right) for left in features for right in (*features, target)
    ]
    normal_equations = np.array(
        [total or 0.0 for total in df.agg(*product_sums).first()]
    ).reshape(len(features), -1)
    return np.linalg.solve(
        normal_equations[:, :-1] + l2_penalty * np.eye(len(features)),
        normal_equations[:, -1],
    ).tolist()


def save_parameters(model_dir: Folder, **params: object) -> None:
    """Save a small set of model parameters as a single JSON document."""
    model_dir.spark.range(1, numPartitions=1).select(
        lit(json.dumps(params))
    ).write.text((model_dir / "parameters").path)


def load_parameters(model_dir: Folder) -> dict:
    """Load the parameters written by ``save_parameters``."""
    return json.loads(
        model_dir.spark.read.text((model_dir / "parameters").path).first()[0]
    )
