"""Predict the type of unregistered devices from registered devices with similar readings.

The model is an ensemble of random grids, from coarse to fine, each over a small subset of features. It stores the
majority type of every occupied cell and predicts by a weighted vote of the cells a device falls into. The method is
independent of the number of classes: a type with a single device still wins the finest cells around that device.
"""

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    lower,
    min_by,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    trim,
    xxhash64,
)

from dewline.functions.clock import DAY
from dewline.models.features import aggregate_features, estimate_humidity_slope
from dewline.models.fitting import load_parameters, assign_split, save_parameters
from dewline.operators.enrichment import enrich_summaries
from dewline.operators.joins import lookup_join
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset

_DAILY_FEATURES = (
    "temperature",
    "humidity",
    "temperature_jitter",
    "humidity_jitter",
    "temperature_variance",
    "sine",
)
_FEATURES = (*_DAILY_FEATURES, "moisture")
_GRIDS, _TRAITS_PER_GRID = 160, 3
# Cell widths of the coarsest and finest grids, in standard deviations.
_WIDEST, _NARROWEST = 2.0, 0.02


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Aggregate features per device and day."""
    return materialize(aggregate_features(readings, DAY))


def with_known_types(df: DataFrame, device_types: DataFrame) -> DataFrame:
    """Add the registered type as ``known_type`` and the device's train/test split as ``role``."""
    enriched_df = enrich_summaries(df, device_types).withColumnRenamed(
        "type_name", "known_type"
    )
    return enriched_df.withColumn("role", assign_split(col("known_type")))


def train(
    daily_features: DataFrame, device_types: DataFrame, model_dir: Folder, seed: int = 0
) -> None:
    """Fit the grids and their cell votes on the 'train' split only, and save them.

    Type names that differ only in case or surrounding spaces are normalized to their most frequent spelling. A cell's
    vote is weighted by its majority share and by its grid's purity: how often devices in the same cell share a type.
    """
    slope = estimate_humidity_slope(daily_features)
    train_df = materialize(
        _with_type_names(
            with_known_types(
                _build_profiles(daily_features, slope), device_types
            ).where("role = 'train'")
        )
    )
    grids = _build_random_grids(
        [stddev or 1.0 for stddev in train_df.agg(*map(stddev_pop, _FEATURES)).first()],
        seed,
    )
    count = col("count")
    cell_stats = materialize(
        _assign_grid_cells(train_df, grids)
        .groupBy("grid", "cell", "name")
        .count()
        .groupBy("grid", "cell")
        .agg(
            _most_frequent("name").alias("name"),
            (F.max(count) / (F.sum(count) + 1)).alias("majority"),
            F.sum(count * (count - 1.0)).alias("alike_pairs"),
            (F.sum(count) * (F.sum(count) - 1.0)).alias("pairs"),
        )
    )
    grid_purities = cell_stats.groupBy("grid").agg(
        ((F.sum("alike_pairs") + 1) / (F.sum("pairs") + 2)).alias("purity")
    )
    cell_votes = lookup_join(cell_stats, grid_purities, ["grid"]).withColumn(
        "vote", (col("majority") * col("purity")) ** 2
    )
    cell_votes.select("cell", "name", "vote").write.parquet((model_dir / "cells").path)
    most_frequent_type = (
        train_df.groupBy("name").count().agg(_most_frequent("name")).first()[0]
    )
    save_parameters(
        model_dir, humidity_slope=slope, grids=grids, commonest=most_frequent_type
    )


def score(daily_features: DataFrame, model_dir: Folder) -> DataFrame:
    """Return each device's ``predicted_type``.

    Falls back to the most frequent type if no cell matches, or to null if the training set was empty.
    """
    params = load_parameters(model_dir)
    device_cells = _assign_grid_cells(
        _build_profiles(daily_features, params["humidity_slope"]), params["grids"]
    ).select("id", "cell")
    # Sum the votes as integers so that the result does not depend on summation order.
    return (
        lookup_join(
            device_cells,
            model_dir.spark.read.parquet((model_dir / "cells").path),
            ["cell"],
            "left",
        )
        .groupBy("id", coalesce("name", lit(params["commonest"])).alias("name"))
        .agg(F.sum(coalesce(ceil(col("vote") * 1e9), lit(0))).alias("count"))
        .groupBy("id")
        .agg(_most_frequent("name").alias("predicted_type"))
    )


def _build_profiles(daily_features: DataFrame, slope: float) -> DataFrame:
    """Compute each device's median daily features. Adjusting humidity for temperature removes the time-of-day effect."""
    device_medians = daily_features.groupBy("id").agg(
        *(percentile_approx(feature, 0.5).alias(feature) for feature in _DAILY_FEATURES)
    )
    return device_medians.withColumn(
        "moisture", col("humidity") - slope * col("temperature")
    )


def _with_type_names(train_df: DataFrame) -> DataFrame:
    train_df = train_df.withColumn("kind", lower(trim("known_type")))
    canonical_names = (
        train_df.groupBy("kind", "known_type")
        .count()
        .groupBy("kind")
        .agg(_most_frequent("known_type").alias("name"))
    )
    return lookup_join(train_df, materialize(canonical_names), ["kind"])


def _most_frequent(column_name: str) -> Column:
    return min_by(column_name, struct(-col("count"), column_name))


def _build_random_grids(stddevs: list[float], seed: int) -> list[list[dict]]:
    """Generate the axes of each grid. An axis consists of a feature index, a cell width and a random offset."""
    rng = random.Random(seed)
    widths = (
        _WIDEST * (_NARROWEST / _WIDEST) ** (grid_index / _GRIDS) ** 2
        for grid_index in range(_GRIDS)
    )
    return [
        [
            {
                "trait": feature_index,
                "width": width * max(stddevs[feature_index], 1e-6),
                "shift": rng.random(),
            }
            for feature_index in rng.sample(range(len(_FEATURES)), _TRAITS_PER_GRID)
        ]
        for width in widths
    ]


def _assign_grid_cells(profiles: DataFrame, grids: list[list[dict]]) -> DataFrame:
    """Explode to one row per device and ``grid``, with its hashed ``cell``. Null feature values get their own bin."""
    grid_array = from_json(
        lit(json.dumps(grids)),
        "array<array<struct<trait: int, width: double, shift: double>>>",
    )
    axes = [col("axes")[i] for i in range(_TRAITS_PER_GRID)]
    bin_indices = (
        floor(get(array(*_FEATURES), axis["trait"]) / axis["width"] + axis["shift"])
        for axis in axes
    )
    cell_hash = xxhash64(
        "grid", *(coalesce(bin_index, lit(-(2**62))) for bin_index in bin_indices)
    )
    return profiles.select(
        "*", posexplode(grid_array).alias("grid", "axes")
    ).withColumn("cell", cell_hash)


def device_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and registered type of every device. Every fifth id is held out for testing."""
    fleet = FleetDataset(spark, data_dir)
    model_dir = scratch_folder(spark, "device-type")
    daily_features = build_daily_features(fleet.readings())
    device_types = fleet.device_types()
    train(daily_features, device_types, model_dir)
    return with_known_types(score(daily_features, model_dir), device_types).select(
        "id", "role", "known_type", "predicted_type"
    )
