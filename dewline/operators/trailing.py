"""Trailing one-hour metrics per device and minute, with an exact median at any data volume.

Each reading falls in 60 trailing windows. Both code paths avoid copying it to every window, which would multiply the
shuffle size by 60.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    try_divide,
    unix_micros,
)

from dewline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_micros,
    add_micros,
    window_start,
)
from dewline.operators.metrics import with_window_end
from dewline.operators.ordered import in_order, sum_before, total
from dewline.operators.quantiles import exact_quantiles
from dewline.operators.skew import SkewProfile, measure_skew
from dewline.session import materialize

_BLOCK = ["id", "day"]
_BLOCK_MINUTE = [*_BLOCK, "window_end"]
_BANDS = 128
# Up to this many tasks' worth of readings, a day's humidity values take a few megabytes and sorting outperforms banding.
_BUSY_DAY_TASKS = 5


def compute_trailing_metrics(readings: DataFrame) -> DataFrame:
    """Compute ``reading_count``, mean/min/max temperature and ``median_humidity`` per ``id`` and ``window_end``."""
    # Each day is processed independently, with a copy of the preceding 59 minutes as lookback.
    day_starts = array(
        window_start("event_time", DAY),
        window_start(add_micros("event_time", HOUR - MINUTE), DAY),
    )
    bucketed_df = with_window_end(readings).withColumn(
        "day", explode(array_distinct(day_starts))
    )
    skew = measure_skew(bucketed_df, _BLOCK, beyond_tasks=_BUSY_DAY_TASKS)
    metrics_df = _aggregate_small_days(skew.ordinary(bucketed_df))
    if skew:
        metrics_df = metrics_df.unionByName(_busy_days(skew.hot(bucketed_df), skew))
    return metrics_df.where(
        elapsed_micros("day", "window_end").between(MINUTE, DAY)
    ).drop("day")


def _aggregate_small_days(rows: DataFrame) -> DataFrame:
    """Aggregate non-hot device-days in one shuffle, sorting each trailing hour's humidity values as an array."""
    minutes = _aggregate_minutes(
        rows.repartition(*_BLOCK), collect_list("humidity").alias("humidities")
    )
    sorted_humidities = sort_array(
        flatten(collect_list("humidities").over(_trailing_hour_window()))
    )
    lower, upper = (
        get("ascending", shiftright(size("ascending") - offset, 1)) for offset in (1, 0)
    )
    metrics_df = _aggregate_trailing_hours(
        minutes, sorted_humidities.alias("ascending")
    )
    return metrics_df.withColumn("median_humidity", (lower + upper) / 2).drop(
        "ascending"
    )


def _busy_days(rows: DataFrame, skew: SkewProfile) -> DataFrame:
    """Aggregate hot device-days, using counts per humidity band to expand only the bands that contain the median."""
    minutes = materialize(_aggregate_minutes(rows))
    histograms_df = materialize(_build_banded_histograms(rows, skew))
    bands_df = materialize(_find_median_bands(histograms_df, minutes))
    candidates_df = (
        histograms_df.withColumnRenamed("window_end", "minute_end")
        .join(
            bands_df.where("holds_middle").select(*_BLOCK_MINUTE, "band"),
            [*_BLOCK, "band"],
        )
        .where(elapsed_micros("minute_end", "window_end").between(0, HOUR - MINUTE))
    )
    # Represent each remaining band by its minimum value, weighted by its count. This preserves the middle ranks.
    weighted_df = candidates_df.unionByName(
        bands_df.where(~col("holds_middle")), allowMissingColumns=True
    )
    medians_df = exact_quantiles(
        weighted_df, _BLOCK_MINUTE, "humidity", {"median_humidity": 0.5}, weight="count"
    )
    return _aggregate_trailing_hours(minutes).join(
        medians_df.drop("value_count"), _BLOCK_MINUTE, "left"
    )


def _build_banded_histograms(rows: DataFrame, skew: SkewProfile) -> DataFrame:
    """Build per-minute humidity histograms and split each device-day's bins into equal-sized bands by humidity."""
    ordered_rows = in_order(
        rows.where(col("humidity").isNotNull()),
        _BLOCK,
        ["humidity", "window_end"],
        skew,
        merge_ties=lambda df: df.groupBy(*_BLOCK_MINUTE, "humidity").count(),
    )
    ranked_df = ordered_rows.scan(
        rank=sum_before(lit(1)), size=total(lit(1))
    ).to_frame()
    return ranked_df.withColumn("band", floor(col("rank") * _BANDS / col("size"))).drop(
        "rank", "size"
    )


def _find_median_bands(histograms_df: DataFrame, minutes: DataFrame) -> DataFrame:
    """Compute ``count`` and minimum ``humidity`` per trailing hour and band, flagging bands with a middle value."""
    agg_exprs = {"count": F.sum("count"), "humidity": F.min("humidity")}
    minute_bands_df = histograms_df.groupBy(*_BLOCK_MINUTE, "band").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    hour_window = Window.partitionBy(*_BLOCK_MINUTE)
    cumulative_count = F.sum("count").over(hour_window.orderBy("band"))
    half_count = F.sum("count").over(hour_window) / 2
    return (
        minutes.select(
            *_BLOCK_MINUTE, explode(sequence(lit(0), lit(_BANDS - 1))).alias("band")
        )
        .join(minute_bands_df, [*_BLOCK_MINUTE, "band"], "left")
        .withColumns(
            {
                name: expr.over(_trailing_hour_window("band"))
                for name, expr in agg_exprs.items()
            }
        )
        .where(col("count") > 0)
        .withColumn(
            "holds_middle",
            half_count.between(cumulative_count - col("count"), cumulative_count),
        )
    )


def _aggregate_minutes(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy(*_BLOCK_MINUTE).agg(
        count("*").alias("readings"),
        count("temperature").alias("temperatures"),
        F.sum("temperature").alias("sum"),
        F.min("temperature").alias("min"),
        F.max("temperature").alias("max"),
        *extra_aggs,
    )


def _aggregate_trailing_hours(minutes: DataFrame, *extra_cols: Column) -> DataFrame:
    hour_window = _trailing_hour_window()
    return minutes.select(
        *_BLOCK_MINUTE,
        F.sum("readings").over(hour_window).alias("reading_count"),
        try_divide(
            F.sum("sum").over(hour_window), F.sum("temperatures").over(hour_window)
        ).alias("avg_temperature"),
        F.min("min").over(hour_window).alias("min_temperature"),
        F.max("max").over(hour_window).alias("max_temperature"),
        *extra_cols,
    )


def _trailing_hour_window(*extra_keys: str) -> WindowSpec:
    window = Window.partitionBy(*_BLOCK, *extra_keys).orderBy(unix_micros("window_end"))
    return window.rangeBetween(MINUTE - HOUR, 0)
