"""Skew-aware ordered window functions that stay parallel when one key holds much of the data.

A non-hot key is a single window partition. Hot keys are range-partitioned into consecutive slices. Each slice is its
own window partition and gets the values carried over from other slices from a table with one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from dewline.operators.joins import null_safe_join
from dewline.operators.skew import SkewProfile, fingerprint
from dewline.session import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated per slice and combined across slices.

    ``summary`` aggregates the values of a slice, given each row's sort key. ``over`` is applied both to the rows within
    a slice and to the summaries of a key's slices. ``combine`` merges these two results; the second is null for a key
    that fits in one slice.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str) -> Scan:
    """Build a scan that returns the previous row's ``columns`` as a struct, or null for a key's first row."""
    return Scan(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Build a scan that returns the next row's ``columns`` as a struct, or null for a key's last row."""
    return Scan(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        min_by,
        coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the running maximum, excluding the current row."""
    return _aggregate_scan(value, F.max, -1, greatest)


def min_before(value: Column) -> Scan:
    """Build a scan for the running minimum, excluding the current row."""
    return _aggregate_scan(value, F.min, -1, least)


def sum_before(value: Column) -> Scan:
    """Build a scan for the running sum, excluding the current row. A key's first row gets 0."""
    return Scan(
        value,
        lambda value, window: coalesce(
            F.sum(value).over(_cumulative_window(window, -1)), lit(0)
        ),
        lambda value, _: F.sum(value),
        lambda slice_sum, carried_sum: slice_sum + coalesce(carried_sum, lit(0)),
    )


def total(value: Column) -> Scan:
    """Build a scan for the sum over all rows of the key."""
    return _aggregate_scan(
        value,
        F.sum,
        Window.unboundedFollowing,
        lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows prepared by ``in_order`` for any number of scans."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None
    slices: int

    def scan(self, **scans: Scan) -> "OrderedRows":
        """Add one column per scan."""
        # Lead with a hash of all keys: it ties less often than the first key alone, which speeds up the sort.
        window = Window.partitionBy(fingerprint(self.keys), *self.keys).orderBy(
            *self.order
        )
        non_hot_df = self.ordinary.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        return replace(
            self,
            ordinary=non_hot_df,
            sliced=None if self.sliced is None else self._scan_slices(scans),
        )

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows for subsequent scans."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def to_frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def aggregate(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per key. Non-hot keys reuse the sort's partitioning; only hot keys are reshuffled.

        Grouping ``to_frame`` instead would let a single hot key force a reshuffle of all other keys into the session's
        few shuffle partitions.
        """
        if self.sliced is None or not self.keys:
            return self.to_frame().groupBy(*self.keys).agg(*agg_exprs)
        non_hot_df, hot_df = (
            df.groupBy(*self.keys).agg(*agg_exprs)
            for df in (self.ordinary, self.sliced)
        )
        return non_hot_df.unionByName(hot_df)

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        summaries_df = self.sliced.groupBy(*slice_keys).agg(
            *(
                scan.summary(scan.value, struct(*self.order)).alias(name)
                for name, scan in scans.items()
            )
        )
        carry_exprs = {
            f"_carried{name}": scan.over(col(name), cross_slice_window)
            for name, scan in scans.items()
        }
        # Only a slice's first and last keys can span multiple slices, so at most two rows per slice remain.
        carry_df = (
            summaries_df.withColumns(
                {
                    **carry_exprs,
                    "_pieces": count("*").over(
                        _cumulative_window(
                            cross_slice_window, Window.unboundedFollowing
                        )
                    ),
                }
            )
            .where(col("_pieces") > 1)
            .select(*slice_keys, *carry_exprs)
        )
        # Force one task per slice; Spark would otherwise coalesce slices based on their size in bytes.
        repartitioned_df = self.sliced.repartitionById(self.slices, _SLICE)
        partial_df = repartitioned_df.withColumns(
            {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
        )
        return (
            null_safe_join(partial_df, broadcast(carry_df), slice_keys, "left")
            .withColumns(
                {
                    name: scan.combine(col(name), col(f"_carried{name}"))
                    for name, scan in scans.items()
                }
            )
            .drop(*carry_exprs)
        )


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    skew: SkewProfile,
    merge_ties: Callable[[DataFrame], DataFrame] | None = None,
    hot_ties_only: bool = False,
) -> OrderedRows:
    """Prepare ``df`` for scans partitioned by ``keys`` and sorted ascending by ``order_cols``.

    ``skew`` must be measured on ``keys`` or a subset of them.

    Rows that tie on ``order_cols`` cannot be split across slices, so if ties can occur, ``merge_ties`` must aggregate
    them by ``keys`` and ``order_cols``. For hot keys it runs before the shuffle. For other keys it reuses the window's
    shuffle, or is skipped if ``hot_ties_only`` indicates that the result does not depend on it.
    """
    non_hot_df = skew.dealt(df, keys) if keys else skew.ordinary(df)
    sliced_df = None
    if merge_ties and not hot_ties_only:
        non_hot_df = merge_ties(non_hot_df)
    if skew:
        hot_df = merge_ties(skew.hot(df)) if merge_ties else skew.hot(df)
        # Range boundaries are sampled. Materialize the slices so that later passes and retries see the same ones.
        range_partitioned_df = hot_df.repartitionByRange(
            skew.slices, *keys, *order_cols
        )
        sliced_df = materialize(
            range_partitioned_df.withColumn(_SLICE, spark_partition_id())
        )
    return OrderedRows(
        tuple(keys), tuple(order_cols), non_hot_df, sliced_df, skew.slices
    )


def assign_run_ids(ordered_rows: OrderedRows, continues_run: Column) -> DataFrame:
    """Add ``run``, an ID shared by consecutive rows of a key while ``continues_run`` is true."""
    run_start_flag = (~coalesce(continues_run, lit(False))).cast("bigint")
    return (
        ordered_rows.scan(run=sum_before(run_start_flag))
        .to_frame()
        .withColumn("run", col("run") + run_start_flag)
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _aggregate_scan(
    value: Column,
    agg_fn: Callable[[Column], Column],
    frame_end: int,
    combine_fn: Callable[[Column, Column], Column],
) -> Scan:
    return Scan(
        value,
        over=lambda value, window: agg_fn(value).over(
            _cumulative_window(window, frame_end)
        ),
        summary=lambda value, _: agg_fn(value),
        combine=combine_fn,
    )
