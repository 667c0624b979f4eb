"""Periods of activity: times of one key, split wherever nothing happened for long enough.

Sorting every event of a key would put a busy key into one task.  Times are cut into buckets
as long as the gap instead.  No two times in a bucket are further apart than that, so a
bucket's first and last time say all there is to know about it.  Building buckets is a plain
aggregation that combines map-side, and buckets from separate batches can be merged in any
order.  Only the buckets, one per key and stretch of time in use, are then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscape.operators.structure import STRUCTURE_KEY, structure_rows

DAY_MS = 86_400_000


def time_bucket(at: str, gap: int) -> Column:
    """Number of the bucket of ``gap`` units that time ``at`` (a long) falls into, rounded down."""
    if gap < 1:
        raise ValueError("a gap lasts at least one unit of time")
    # In whole numbers and without leaving the range of a long, however far off the time is.
    return F.expr(f"`{at}` div {gap}L") - F.when(F.col(at) % F.lit(gap) < 0, 1).otherwise(0)


def busy_buckets(events: DataFrame, key: list[str], at: str, gap: int) -> DataFrame:
    """(key, bucket, first, last, spans) of the events of each key and bucket of time ``at``."""
    bucketed = events.select(*key, at, time_bucket(at, gap).alias("bucket"))
    return bucketed.groupBy(*key, "bucket").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("spans")
    )


def periods(buckets: DataFrame, key: list[str], gap: int) -> DataFrame:
    """(key, first, last, spans) of each period: a new one starts more than ``gap`` after the last event."""
    in_order = Window.partitionBy(*key).orderBy("bucket")
    ordered = buckets.withColumn("before", F.lag("last").over(in_order))
    # A difference that does not fit a long is null, and a gap like any other.
    joined = F.coalesce(F.try_subtract("first", "before") <= gap, F.lit(False))
    numbered = ordered.withColumn("starts", (~joined).cast("int")).withColumn("period", F.sum("starts").over(in_order))
    merged = numbered.groupBy(*key, "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("spans").alias("spans")
    )
    return merged.drop("period")


def silences(buckets: DataFrame, key: list[str], limit: int, now: Column) -> DataFrame:
    """(key, since, back) of each time that a key was not heard for ``limit`` or longer.

    ``back`` is null for a silence that lasts at the time ``now``.
    """
    in_order = Window.partitionBy(*key).orderBy("bucket")
    heard = buckets.select(*key, "bucket", F.col("last").alias("since"), F.lead("first").over(in_order).alias("back"))
    return heard.where(F.coalesce("back", now) - F.col("since") >= limit).select(*key, "since", "back")


def structure_validity(records: DataFrame, gap_ms: int = DAY_MS) -> DataFrame:
    """Periods in which each piece of structure was in use: from_ms, to_ms and spans.

    A period ends when no span follows for more than ``gap_ms``.  Late spans count at their own
    start time and can join two periods.
    """
    found = periods(busy_buckets(structure_rows(records), STRUCTURE_KEY, "timestamp", gap_ms), STRUCTURE_KEY, gap_ms)
    return found.select(*STRUCTURE_KEY, F.col("first").alias("from_ms"), F.col("last").alias("to_ms"), "spans")
