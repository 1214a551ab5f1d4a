"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` buffer all distinct values of a group in one task's memory. This module instead
ranks values with a sort, which can spill to disk and runs in parallel for hot groups, then selects quantiles by rank.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from dewline.operators.ordered import in_order, sum_before, total
from dewline.operators.skew import SkewProfile, fingerprint, measure_skew

MergeFunction = Callable[[str], Column]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    weight: str | None = None,
    among: Mapping[str, Column] | None = None,
    measures: Mapping[str, MergeFunction] | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return one row per group: ``keys``, ``value_count``, a quantile per ``probabilities`` entry, and ``measures``.

    The quantile for probability q is the value at zero-based position q * (n - 1), with linear interpolation. Nulls
    are ignored; a group with only nulls gets null.

    * ``weight`` names a frequency column: the number of values each row represents.
    * ``among`` maps quantile names to filter conditions, restricting those quantiles to the matching rows.
    * ``measures`` maps additional columns to an aggregate that can merge its own results, such as ``sum`` or ``max``.
    * ``skew`` is a precomputed profile, for cases where measuring ``df`` would repeat a shuffle.
    """
    measures = measures or {}
    measure_exprs = [merge_fn(name).alias(name) for name, merge_fn in measures.items()]
    row_weight = (
        when(col(value_col).isNull(), 0)
        .otherwise(col(weight) if weight else 1)
        .cast("bigint")
    )
    weights = {"_all": row_weight}
    weights |= {
        f"_{name}": when(condition, row_weight).otherwise(0)
        for name, condition in (among or {}).items()
    }

    ordered_rows = in_order(
        df.withColumns(weights).select(*keys, value_col, *weights, *measures),
        keys,
        [value_col],
        measure_skew(df, keys) if skew is None else skew,
        merge_ties=lambda hot_df: hot_df.groupBy(*keys, value_col).agg(
            *(F.sum(name).alias(name) for name in weights), *measure_exprs
        ),
        hot_ties_only=True,
    )
    ranked_rows = ordered_rows.scan(
        **{f"{name}_rank": sum_before(col(name)) for name in weights},
        **{f"{name}_count": total(col(name)) for name in weights},
    )
    quantile_exprs = [
        _quantile(
            col(value_col), probability, f"_{name}" if f"_{name}" in weights else "_all"
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked_rows.aggregate(
        F.max("_all_count").alias("value_count"), *quantile_exprs, *measure_exprs
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return one row per group with ``keys`` and the exact median of ``value_col`` as ``output_col``."""
    return exact_quantiles(df, keys, value_col, {output_col: 0.5}, skew=skew).drop(
        "value_count"
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's exact median of ``value_col`` to each row as ``output_col``.

    Each group is sorted in a single task, so there must be no hot keys.
    """
    window = Window.partitionBy(fingerprint(keys), *keys).orderBy(value_col)
    preceding_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    rank_exprs = {
        "_all_rank": count(value_col).over(preceding_window),
        "_all_count": count(value_col).over(full_window),
    }
    median = _quantile(
        col(value_col), 0.5, "_all", lambda column: F.max(column).over(full_window)
    )
    return df.withColumns(rank_exprs).withColumn(output_col, median).drop(*rank_exprs)


def _quantile(
    value: Column,
    probability: float,
    weight_prefix: str,
    max_fn: Callable[[Column], Column] = F.max,
) -> Column:
    rank = col(f"{weight_prefix}_rank")
    position = (col(f"{weight_prefix}_count") - 1) * probability
    lower = max_fn(when(rank <= floor(position), value))
    upper = max_fn(when(rank <= ceil(position), value))
    fraction = max_fn(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
