"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, StringType

from dewline.operators.skew import SkewProfile, measure_skew

BROADCAST_BYTES_SETTING = "spark.dewline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check that it fits the broadcast threshold. Supports numbers, timestamps, strings and their arrays."""
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    string_sizes = [
        octet_length(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    array_sizes = [
        8 * array_size(name) + octet_length(col(name).cast("string"))
        for name in array_columns
    ]
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in string_sizes + array_sizes), fixed_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), broadcasting it if it fits and using ``skew_join`` otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return skew_join(df, lookup_df, measure_skew(df, join_keys), how)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, skew: SkewProfile, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for all other keys.

    ``lookup_df`` has one row per value of ``skew.keys``, so at most ``MAX_HOT_KEYS`` rows are broadcast.
    """
    join_keys = list(skew.keys)
    # Rows may be wide, so the row count can raise the partition count above the session setting but never lower it.
    needs_more_partitions = skew.tasks > int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    joined_df = (
        skew.dealt(df, join_keys) if needs_more_partitions else skew.ordinary(df)
    ).join(lookup_df, join_keys, how)
    if not skew:
        return joined_df
    return joined_df.unionByName(
        skew.hot(df).join(broadcast(skew.hot(lookup_df)), join_keys, how)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other, as they do in ``groupBy``."""
    right_key_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = reduce(
        and_,
        (
            col(key).eqNullSafe(col(right_key))
            for key, right_key in right_key_aliases.items()
        ),
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())
