"""Score fault risk per device and day with a random forest trained on inspection results.

Stuck and noisy sensors are detected from deltas between consecutive readings. Drift and jumps are detected from
``moisture``: temperature-adjusted humidity, which is stable throughout the day as long as the thermometer is accurate.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    first,
    lag,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
)

from dewline.functions.clock import DAY, window_date
from dewline.models.features import aggregate_features, estimate_humidity_slope
from dewline.models.fitting import (
    feature_vector,
    sort_deterministically,
    load_parameters,
    assign_split,
    save_parameters,
)
from dewline.operators.enrichment import enrich_summaries
from dewline.operators.joins import lookup_join
from dewline.operators.metrics import DEVICE_DAY_KEYS
from dewline.schemas import DOUBLE, STRING, columns
from dewline.session import materialize, scratch_folder
from dewline.sources.folders import Folder
from dewline.sources.tables import FleetDataset, read_output_table, write_new_table

_BASELINE_FEATURES = ("temperature", "moisture", "temperature_jitter")
_BASELINE_SCHEMA = columns(
    type_name=STRING, **{f"typical_{name}": DOUBLE for name in _BASELINE_FEATURES}
)


def device_days(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Aggregate features per device and ``reading_date``, and add the device type."""
    daily_features = aggregate_features(readings, DAY).withColumn(
        "reading_date", window_date("window_end")
    )
    return materialize(enrich_summaries(daily_features, device_types))


def with_labels(df: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add ``label``, which is true if any inspection that day found a fault, and the train/test split as ``role``."""
    labels = inspections.groupBy("id", col("checked_on").alias("reading_date")).agg(
        F.max("faulty").alias("label")
    )
    return df.join(labels, DEVICE_DAY_KEYS, "left").withColumn(
        "role", assign_split(col("label"))
    )


def train(
    daily_features: DataFrame, inspections: DataFrame, model_dir: Folder, seed: int = 0
) -> None:
    """Save the baselines per device type, and a random forest fitted on the 'train' split only."""
    slope = estimate_humidity_slope(daily_features)
    baselines = write_new_table(
        daily_features.withColumn("moisture", _adjusted_humidity(slope))
        .where(col("type_name").isNotNull())
        .groupBy("type_name")
        .agg(
            *(
                percentile_approx(name, 0.5).alias(f"typical_{name}")
                for name in _BASELINE_FEATURES
            )
        ),
        (model_dir / "norms").path,
    )
    train_df = with_labels(
        _build_features(daily_features, baselines, slope), inspections
    ).where(col("role") == "train")
    train_df = materialize(
        sort_deterministically(
            train_df.withColumn("label", col("label").cast("double")), DEVICE_DAY_KEYS
        )
    )
    fault_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if 0 < fault_rate < 1:
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=3, maxBins=64, seed=seed
        )
        classifier.fit(train_df).save((model_dir / "forest").path)
    save_parameters(model_dir, humidity_slope=slope, fault_rate=fault_rate)


def score(daily_features: DataFrame, model_dir: Folder) -> DataFrame:
    """Return a ``fault_score`` from 0 to 1 per device and date. Include earlier days, as the window features need them."""
    params = load_parameters(model_dir)
    if not 0 < params["fault_rate"] < 1:
        return daily_features.select(
            *DEVICE_DAY_KEYS, lit(params["fault_rate"]).alias("fault_score")
        )
    features = _build_features(
        daily_features,
        read_output_table(
            model_dir.spark, (model_dir / "norms").path, _BASELINE_SCHEMA
        ),
        params["humidity_slope"],
    )
    predictions = RandomForestClassificationModel.load(
        (model_dir / "forest").path
    ).transform(features)
    return predictions.select(
        *DEVICE_DAY_KEYS, vector_to_array("probability")[1].alias("fault_score")
    )


def _adjusted_humidity(slope: float) -> Column:
    return col("humidity") - slope * col("temperature")


def _build_features(
    daily_features: DataFrame, baselines: DataFrame, slope: float
) -> DataFrame:
    device_window = Window.partitionBy("id").orderBy("reading_date")
    moisture = col("moisture")
    moisture_variance = (
        col("humidity_variance")
        - 2 * slope * col("covariance")
        + slope**2 * col("temperature_variance")
    )
    features = [
        "repeat_share",
        "temperature_jitter",
        "humidity_jitter",
        "largest_step",
        try_divide("temperature_jitter", "typical_temperature_jitter"),
        try_divide(sqrt(F.abs(moisture_variance)), "humidity_jitter"),
        F.abs(moisture - first(moisture, ignorenulls=True).over(device_window)),
        F.abs(moisture - lag(moisture).over(device_window)),
        F.abs(moisture - col("typical_moisture")),
        F.abs(
            col("temperature")
            - first("temperature", ignorenulls=True).over(device_window)
        ),
        F.abs(col("temperature") - col("typical_temperature")),
    ]
    joined_df = lookup_join(
        daily_features.withColumn("moisture", _adjusted_humidity(slope)),
        baselines,
        ["type_name"],
        "left",
    )
    return joined_df.select(
        *DEVICE_DAY_KEYS, feature_vector(features, missing=-1.0).alias("features")
    )


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fault risk per device and day to prioritize inspections. Every fifth id is held out for testing."""
    fleet = FleetDataset(spark, data_dir)
    model_dir = scratch_folder(spark, "fault-risk")
    daily_features = device_days(fleet.readings(), fleet.device_types())
    inspections = fleet.inspections()
    train(daily_features, inspections, model_dir)
    return with_labels(score(daily_features, model_dir), inspections).select(
        *DEVICE_DAY_KEYS, "role", "label", "fault_score"
    )
