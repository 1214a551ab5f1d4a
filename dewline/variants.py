"""The standard and nullable rule sets for publishing per-minute metrics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import StructType

from dewline.functions.clock import SECOND, format_hour_minute
from dewline.functions.numbers import round_half_even, round_half_up
from dewline.operators.cleaning import timed, zero_filled
from dewline.schemas import DOUBLE, STRING, columns

# How far a reading may lag behind the latest event time before it risks being dropped as late.
WATERMARK_DELAY = 5 * SECOND


@dataclass(frozen=True)
class Variant:
    """Parsing, cleaning, watermark, rounding and enrichment rules for per-minute metrics."""

    allow_fraction: bool
    clean: Callable[[DataFrame], DataFrame]
    allowed_disorder: int
    rounding: Callable[..., Column]
    registry_join: str
    label_column: str

    @property
    def published_schema(self) -> StructType:
        """The schema of a published message. It omits the device ID, so identical messages are expected."""
        return columns(
            **{self.label_column: STRING},
            type_name=STRING,
            avg_temperature=DOUBLE,
            median_humidity=DOUBLE
        )

    def rounded_mean(self, sum_col: str, count_col: str) -> Column:
        """Compute the rounded mean from sum and count columns, or 0 if there are no values."""
        return self.rounding(
            coalesce(try_divide(sum_col, count_col), lit(0.0)), col(count_col)
        )

    def rounded_median(self, median_col: str) -> Column:
        """Return the rounded median, or 0 if there are no values."""
        return self.rounding(coalesce(median_col, lit(0.0)))

    def rounded(self, metrics: DataFrame) -> DataFrame:
        """Round the ``avg_temperature`` and ``median_humidity`` columns of window metrics."""
        mean = self.rounding(
            coalesce("avg_temperature", lit(0.0)), col("temperature_count")
        )
        return metrics.withColumns(
            {
                "avg_temperature": mean,
                "median_humidity": self.rounded_median("median_humidity"),
            }
        )

    def labelled(self, metrics: DataFrame, device_types: DataFrame) -> DataFrame:
        """Round window metrics, add the window end as ``HH:mm``, and join the registry (one row per matching entry)."""
        labelled_df = self.rounded(metrics).withColumn(
            self.label_column, format_hour_minute("window_end")
        )
        return labelled_df.join(device_types, "id", self.registry_join)


# Missing fields default to 0, and unregistered devices are not published.
STANDARD = Variant(
    allow_fraction=False,
    clean=zero_filled,
    allowed_disorder=WATERMARK_DELAY,
    rounding=round_half_up,
    registry_join="inner",
    label_column="time",
)

# Nulls are ignored, the watermark delay is zero, and unregistered devices are published with a null type.
NULLABLE = Variant(
    allow_fraction=True,
    clean=timed,
    allowed_disorder=0,
    rounding=round_half_even,
    registry_join="left",
    label_column="window_time",
)

VARIANTS = {"standard": STANDARD, "nullable": NULLABLE}
