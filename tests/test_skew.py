"""Test that skew-aware operators match Spark's built-in operators and distribute hot keys across partitions."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    median,
    percentile,
    spark_partition_id,
    struct,
    when,
)

from dewline.operators import trailing
from dewline.operators.joins import fits_broadcast, null_safe_join, lookup_join
from dewline.operators.ordered import (
    in_order,
    max_before,
    min_before,
    next_row,
    previous_row,
    sum_before,
    total,
)
from dewline.operators.quantiles import exact_quantiles
from dewline.operators.skew import measure_skew
from dewline.plans.series import rolling_metrics
from dewline.schemas import BIGINT, DOUBLE, STRING, columns
from tests.compare import assert_same_rows, collect_sorted_rows, to_arrow
from tests.fleets import create_df


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame: about a third of the rows each for 'hot', null, and many low-frequency keys."""
    rng = random.Random(3)
    keys = [rng.choice(["hot", None, f"key {rng.randrange(200)}"]) for _ in range(3000)]
    values = [rng.choice([None, 5.0, float(rng.randrange(1000))]) for _ in keys]
    return create_df(
        spark,
        zip(keys, range(len(keys)), values),
        columns(key=STRING, position=BIGINT, value=DOUBLE),
    )


def test_detects_hot_keys(rows, at_scale):
    skew = measure_skew(rows, ["key"])
    assert collect_sorted_rows(skew.hot(rows).select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert skew.hot(rows).count() + skew.ordinary(rows).count() == rows.count()


def test_small_table_has_no_hot_keys(rows):
    assert not measure_skew(rows, ["key"])


def test_uniformly_large_keys_are_hot_only_with_fixed_threshold(spark, at_scale):
    uniform_df = spark.range(40_000).select((col("id") % 40).alias("key"))
    assert not measure_skew(uniform_df, ["key"])
    assert len(measure_skew(uniform_df, ["key"], beyond_tasks=1).fingerprints) == 40


def test_hot_keys_are_split_across_partitions(rows, at_scale):
    sliced_df = in_order(
        rows, ["key"], ["position"], measure_skew(rows, ["key"])
    ).sliced
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                sliced_df.groupBy(spark_partition_id()).count()
            )
        )
        < 300
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_window_functions(rows, at_scale, keys):
    value = col("value")
    ordered_window = Window.partitionBy(*keys).orderBy("position")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "previous": (previous_row("value"), lag(struct(value)).over(ordered_window)),
        "next": (next_row("value"), lead(struct(value)).over(ordered_window)),
        "highest": (max_before(value), F.max(value).over(preceding_window)),
        "lowest": (min_before(value), F.min(value).over(preceding_window)),
        "so_far": (
            sum_before(value),
            coalesce(F.sum(value).over(preceding_window), lit(0)),
        ),
        "total": (total(value), F.sum(value).over(Window.partitionBy(*keys))),
    }
    scans, window_exprs = (
        {name: pair[i] for name, pair in pairs.items()} for i in (0, 1)
    )
    actual_df = (
        in_order(rows, keys, ["position"], measure_skew(rows, keys))
        .scan(**scans)
        .to_frame()
    )
    assert (
        actual_df.orderBy("position").collect()
        == rows.withColumns(window_exprs).orderBy("position").collect()
    )


def test_quantiles_match_spark_percentiles(rows, at_scale):
    weighted_df = rows.withColumn("weight", col("position") % 3 + 1)
    quantiles = {"lowest": 0.0, "median": 0.5, "p83": 0.83, "highest": 1.0}
    actual_df = exact_quantiles(
        weighted_df,
        ["key"],
        "value",
        quantiles,
        weight="weight",
        measures={"position": F.max},
    )
    expected_df = weighted_df.groupBy("key").agg(
        *(
            percentile("value", quantile, col("weight")).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max("position").alias("position"),
    )
    assert_same_rows(to_arrow(actual_df.drop("value_count")), to_arrow(expected_df))


def test_quantiles_support_row_filters(rows, at_scale):
    condition = col("position") % 4 == 0
    actual_df = exact_quantiles(
        rows, ["key"], "value", {"all": 0.5, "some": 0.5}, among={"some": condition}
    )
    expected_df = rows.groupBy("key").agg(
        median("value"), median(when(condition, col("value")))
    )
    assert collect_sorted_rows(actual_df.drop("value_count")) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_when_too_large_to_broadcast(
    rows, at_scale, how
):
    lookup_df = rows.where(col("position") < 300).groupBy("key").count()
    assert not fits_broadcast(lookup_df)
    assert collect_sorted_rows(
        lookup_join(rows, lookup_df, ["key"], how)
    ) == collect_sorted_rows(rows.join(lookup_df, "key", how))


def test_null_safe_join_matches_null_keys(rows):
    assert (
        null_safe_join(rows, rows.groupBy("key").count(), ["key"]).count()
        == rows.count()
    )


def test_hot_device_uses_banded_path_for_trailing_medians(spark, odd_fleet, at_scale):
    """Check that ``odd_fleet`` triggers the banded code path; otherwise the reference SQL test would not cover it."""
    with patch.object(
        trailing, "_busy_days", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        rolling_metrics(spark, odd_fleet)
