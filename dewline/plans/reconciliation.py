"""Reconcile messages captured from the output topic against the expected output computed from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    json_object_keys,
    lit,
    sort_array,
    when,
)

from dewline.operators.skew import count_with_skew, repartition_evenly
from dewline.plans.minutes import compute_labelled_minutes
from dewline.variants import STANDARD, Variant

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def reconcile_published(
    messages: DataFrame,
    readings: DataFrame,
    device_types: DataFrame,
    rejects_path: str,
    variant: Variant = STANDARD,
) -> DataFrame:
    """Return the messages whose ``published_count`` differs from their ``expected_count``, with a ``status``.

    Messages have no device id or date, so both sides are grouped by all four message fields. The status is 'missing'
    if a message was published too few times, 'unexpected' if it was not expected at all, and otherwise 'repeated'.
    Rows whose ``payload`` does not match the published schema are written to a new table at ``rejects_path``.
    """
    fields = variant.published_schema.names
    message = from_json("payload", variant.published_schema, _STANDARD_JSON)
    is_valid = sort_array(json_object_keys("payload")).eqNullSafe(lit(sorted(fields)))
    for name in set(fields) - {"type_name"}:
        is_valid &= col("message")[name].isNotNull()
    # The explode generator blocks predicate pushdown, so each payload is parsed only once.
    parsed = messages.withColumn("message", explode(array(message)))
    parsed.where(~is_valid).drop("message").write.parquet(rejects_path)

    message_count, skew = count_with_skew(messages, ["payload"])
    valid_messages = parsed.where(is_valid).select("payload", "message.*")
    published = skew.ordinary(valid_messages).select(
        *fields, lit(1).alias("published_count")
    )
    if skew:
        published = published.union(skew.hot(valid_messages).groupBy(*fields).count())
    expected = compute_labelled_minutes(readings, device_types, variant).select(
        *fields, lit(0), lit(1)
    )
    combined = published.withColumn("expected_count", lit(0)).union(expected)
    expected_count = col("expected_count")
    published_count = col("published_count")
    # Nearly all messages are distinct, so this aggregation needs as many tasks as a sort. No hot keys remain: hot
    # payloads are pre-aggregated above, and each registry entry produces a given expected message at most once a day.
    return (
        repartition_evenly(combined, fields, message_count + readings.count())
        .groupBy(*fields)
        .agg(
            F.sum(expected_count).alias("expected_count"),
            F.sum(published_count).alias("published_count"),
        )
        .where(expected_count != published_count)
        .withColumn(
            "status",
            when(published_count < expected_count, "missing")
            .when(expected_count == 0, "unexpected")
            .otherwise("repeated"),
        )
    )
