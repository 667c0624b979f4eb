"""Consumer-group offsets: current positions, lag and where a restart begins.

The commit history is a table of (group, topic, partition, offset, time) rows.  The
current position of a partition is its latest commit, even when that commit rewinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscape.schemas import SERVICE_GROUP


def current_committed_offsets(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition); ties on time go to the larger offset."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("__latest")
    )
    return latest.select(
        "group_id",
        "topic",
        "partition",
        F.col("__latest.committed_offset").alias("committed_offset"),
        F.col("__latest.commit_time").alias("commit_time"),
    )


def partition_extent(messages: DataFrame) -> DataFrame:
    """First offset and end offset (last plus one) of every topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + F.lit(1)).alias("end_offset"),
    )


def group_positions(commits: DataFrame, group: str = SERVICE_GROUP) -> DataFrame:
    """Current committed offset per (topic, partition) of one consumer group."""
    return (
        current_committed_offsets(commits.where(F.col("group_id") == F.lit(group)))
        .select("topic", "partition", "committed_offset")
    )


def start_offsets(messages: DataFrame, commits: DataFrame, group: str = SERVICE_GROUP) -> DataFrame:
    """Where a restart of ``group`` begins in each partition, with the partition extent.

    The committed offset when it lies within [first_offset, end_offset], else the
    partition's first offset.
    """
    extent = partition_extent(messages)
    joined = extent.join(group_positions(commits, group), ["topic", "partition"], "left")
    valid = F.col("committed_offset").between(F.col("first_offset"), F.col("end_offset"))
    return joined.withColumn(
        "start_offset",
        F.when(valid, F.col("committed_offset")).otherwise(F.col("first_offset")),
    )


def consumer_lag(messages: DataFrame, commits: DataFrame, group: str = SERVICE_GROUP) -> DataFrame:
    """Per topic partition: extent, the group's committed offset and its lag to the end."""
    starts = start_offsets(messages, commits, group)
    return starts.select(
        "topic",
        "partition",
        "first_offset",
        "end_offset",
        "committed_offset",
        (F.col("end_offset") - F.col("start_offset")).alias("lag"),
    )


def from_start_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset.

    A partition without a start offset, such as one created later, is read from its
    beginning.  The filter runs before any decoding.
    """
    bounds = starts.select("topic", "partition", "start_offset")
    return (
        messages.join(bounds, ["topic", "partition"], "left")
        .where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
        .drop("start_offset")
    )


# Offsets of a topic partition that are put in order by one task.
OFFSET_RANGE = 1_000_000


def commit_delay(
    messages: DataFrame, commits: DataFrame, group: str = SERVICE_GROUP, offset_range: int = OFFSET_RANGE
) -> DataFrame:
    """Per message: the earliest commit of ``group`` that covers it and the delay until then.

    A commit covers all smaller offsets of its partition, whatever was committed later.  Both
    columns are null for a message that no commit covers.

    Messages and commits are merged in falling order of their offsets; the earliest commit met
    so far is the answer.  A partition is cut into ranges of offsets that are merged on their
    own.  Each starts with one row for all commits above it, so a busy partition is spread over
    many tasks.
    """
    place = ["topic", "partition"]
    ranged = F.floor(F.col("offset") / offset_range).cast("long").alias("range")
    sent = messages.select(*place, "offset", F.col("timestamp").alias("sent"), ranged)
    # The last offset that a commit covers; a commit and a message there meet in one range.
    made = commits.where(F.col("group_id") == F.lit(group)).select(
        *place, (F.col("committed_offset") - 1).alias("offset"), "commit_time"
    )
    made = made.groupBy(*place, "offset").agg(F.min("commit_time").alias("commit_time")).select("*", ranged)

    ranges = sent.select(*place, "range").distinct().withColumn("commit_time", F.lit(None).cast("timestamp"))
    ranges = ranges.union(made.select(*place, "range", "commit_time"))
    ranges = ranges.groupBy(*place, "range").agg(F.min("commit_time").alias("commit_time"))
    above = Window.partitionBy(*place).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(*place, "range", F.min("commit_time").over(above).alias("commit_time")).dropna()

    last = F.lit(2**63 - 1).alias("offset")
    rows = sent.unionByName(made, allowMissingColumns=True)
    rows = rows.unionByName(carried.select("*", last), allowMissingColumns=True)
    falling = Window.partitionBy(*place, "range").orderBy(F.desc("offset"), F.col("sent").asc_nulls_first())
    so_far = falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = rows.withColumn("commit_time", F.min("commit_time").over(so_far)).where("sent IS NOT NULL")
    waited = F.unix_micros("commit_time") - F.unix_micros("sent")
    return merged.select(*place, "offset", "commit_time", F.floor(waited / 1000).cast("long").alias("delay_ms"))


# Reference SQL (DuckDB, views ``consumer_offsets`` and ``span_messages``).
COMMIT_DELAY_SQL = """
SELECT m.topic, m."partition", m."offset", min(c.commit_time) AS commit_time,
       floor((epoch_us(min(c.commit_time)) - epoch_us(m."timestamp")) / 1000)::BIGINT AS delay_ms
FROM span_messages m
LEFT JOIN consumer_offsets c ON c.group_id = 'landscape-reconstructor' AND c.topic = m.topic
  AND c."partition" = m."partition" AND c.committed_offset > m."offset"
GROUP BY m.topic, m."partition", m."offset", m."timestamp"
"""

CURRENT_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, "partition", committed_offset, commit_time
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_time DESC, committed_offset DESC) AS rn
      FROM consumer_offsets)
WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH ext AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM span_messages GROUP BY topic, "partition"
), cur AS (
  SELECT topic, "partition", committed_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM consumer_offsets WHERE group_id = 'landscape-reconstructor')
  WHERE rn = 1
)
SELECT e.topic, e."partition", first_offset, end_offset, committed_offset,
       end_offset - CASE WHEN committed_offset BETWEEN first_offset AND end_offset
                         THEN committed_offset ELSE first_offset END AS lag
FROM ext e LEFT JOIN cur c ON e.topic = c.topic AND e."partition" = c."partition"
"""
