"""Throughput in count windows: for every n events of a group, the time from the first to the nth.

Events of a group are numbered in a fixed order; block b holds events b*n .. b*n+n-1,
and only full blocks are reported.  Numbering a whole group with one window would sort
every event of the group in a single task, and one topic partition or one landscape can
hold a large share of all events.  Instead each group is cut into ordered buckets: an
offset range of a partition (offsets are dense, so a range bounds its size), or a
minute and then a millisecond of a landscape's span time.  Small per-bucket count
tables give every bucket its starting index with running sums, and events are numbered
only within their finest bucket.  The numbering shuffle is keyed by (group, buckets),
so a hot group spreads over many tasks, and the final per-block aggregation combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1000
# Offsets per numbering bucket of a topic partition.
OFFSET_BUCKET = 1_000_000
# Milliseconds of span time per numbering bucket of a landscape.
TIME_BUCKET_MS = 60_000


def number_events(events: DataFrame, group: list[str], order: list[str], buckets: list[Column]) -> DataFrame:
    """``events`` plus ``event_index``: the 0-based rank of each event within its group.

    ``buckets`` are coarse-to-fine prefixes of ``order``: each must be non-decreasing in
    ``order`` within its parent bucket, so every event of an earlier bucket precedes
    every later one.  Each level gets its offset inside its parent from a running sum
    over one row per bucket, partitioned by the parent; events are then numbered only
    within their finest bucket.  No window ever spans a whole group, so a group that
    holds a large share of all events is spread over as many tasks as it has buckets.
    """
    cols = [f"__bucket{i}" for i in range(len(buckets))]
    staged = events.select("*", *[b.alias(c) for b, c in zip(buckets, cols)])
    finest = staged.groupBy(*group, *cols).agg(F.count(F.lit(1)).alias("__in_bucket"))
    starts = finest.select(*group, *cols)
    offsets = []
    for level in range(len(cols)):
        keys = [*group, *cols[: level + 1]]
        counts = finest.groupBy(*keys).agg(F.sum("__in_bucket").alias("__n"))
        running = (
            Window.partitionBy(*group, *cols[:level])
            .orderBy(cols[level])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        offset = f"__offset{level}"
        counts = counts.select(*keys, (F.sum("__n").over(running) - F.col("__n")).alias(offset))
        starts = starts.join(counts, keys)
        offsets.append(F.col(offset))
    start = offsets[0]
    for o in offsets[1:]:
        start = start + o
    starts = starts.select(*group, *cols, start.alias("__bucket_start"))
    joined = staged.join(starts, [*group, *cols])
    within = Window.partitionBy(*group, *cols).orderBy(*order)
    return joined.withColumn(
        "event_index", F.col("__bucket_start") + F.row_number().over(within) - F.lit(1)
    ).drop(*cols, "__bucket_start")


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def message_blocks(events: DataFrame, n: int = DEFAULT_BLOCK, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Full blocks of ``n`` converted messages per topic partition, in offset order.

    ``events`` has partition, offset and timestamp (message time).  elapsed_ms is the
    message-time difference between the block's last and first event, rounded down;
    it may be negative, as create times can run backwards.
    """
    if n < 1:
        raise ValueError("a block holds at least one event")
    numbered = number_events(
        events.select("partition", "offset", F.unix_micros(F.col("timestamp")).alias("__us")),
        ["partition"],
        ["offset"],
        [_floor_div(F.col("offset"), offset_bucket)],
    )
    blocks = (
        numbered.withColumn("block", _floor_div(F.col("event_index"), n))
        .groupBy("partition", "block")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min_by("__us", "offset").alias("__first_us"),
            F.max_by("__us", "offset").alias("__last_us"),
        )
        .where(F.col("events") == F.lit(n))
    )
    return blocks.select(
        "partition",
        "block",
        "events",
        "first_offset",
        "last_offset",
        _floor_div(F.col("__last_us") - F.col("__first_us"), 1000).alias("elapsed_ms"),
    )


def token_blocks(
    records: DataFrame, n: int = DEFAULT_BLOCK, time_bucket_ms: int = TIME_BUCKET_MS, offset_bucket: int = OFFSET_BUCKET
) -> DataFrame:
    """Full blocks of ``n`` records per landscape, ordered by record time, partition, offset.

    ``records`` has landscapeToken, timestamp (epoch ms), partition and offset.  The elapsed
    time is null where it does not fit a long.
    """
    if n < 1:
        raise ValueError("a block holds at least one event")
    numbered = number_events(
        records.select("landscapeToken", "timestamp", "partition", "offset"),
        ["landscapeToken"],
        ["timestamp", "partition", "offset"],
        # A landscape can send very many spans with one and the same start time.
        [
            _floor_div(F.col("timestamp"), time_bucket_ms),
            F.struct("timestamp", "partition", _floor_div(F.col("offset"), offset_bucket)),
        ],
    )
    blocks = (
        numbered.withColumn("block", _floor_div(F.col("event_index"), n))
        .groupBy("landscapeToken", "block")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
        .where(F.col("events") == F.lit(n))
    )
    return blocks.select(
        "landscapeToken",
        "block",
        "events",
        "first_ms",
        "last_ms",
        F.try_subtract("last_ms", "first_ms").alias("elapsed_ms"),
    )
