"""Delivery quality of the span topic: redelivered messages and late spans.

Producers retry, so the topic holds byte-identical copies of messages at later offsets
of the same partition, and agents buffer, so a span may reach the topic long after it
started.  Both are plain aggregations that combine map-side; a group of copies or a
landscape that holds a large share of all rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscape.schemas import SPAN_COLUMNS

# Delay thresholds reported by :func:`arrival_delay`, in milliseconds.
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct (key, value) payloads and redelivered copies.

    A redelivered copy is a message whose key and value bytes equal those of a message
    at a smaller offset of the same partition; messages without a value are counted but
    never treated as copies.
    """
    # A digest moves instead of the payload; the key's length keeps key and value apart.
    key_size = F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string").cast("binary")
    nothing = F.lit(bytearray())
    content = F.concat(key_size, F.lit(bytearray(b":")), F.coalesce("key", nothing), F.coalesce("value", nothing))
    payload = F.sha2(content, 256).alias("payload")
    digests = messages.select("topic", "partition", F.col("value").isNotNull().alias("with_value"), payload)
    copies = digests.groupBy("topic", "partition", "with_value", "payload").agg(F.count(F.lit(1)).alias("n"))
    with_value = F.col("with_value")
    return copies.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum(F.when(with_value, F.lit(1)).otherwise(F.col("n"))).cast("long").alias("distinct_payloads"),
        F.sum(F.when(with_value, F.col("n") - F.lit(1)).otherwise(F.lit(0))).cast("long").alias("redelivered"),
    )


def arrival_delay(records: DataFrame) -> DataFrame:
    """Per landscape: how long after their start spans reached the topic.

    ``records`` holds landscapeToken, the record ``timestamp`` (span start, epoch ms)
    and ``message_time`` (the message's create time).  The delay is message time minus
    span start, in milliseconds; it can be negative when clocks disagree.
    A span whose delay does not fit a long is counted, but has no delay.
    """
    delay = F.try_subtract(F.unix_millis("message_time"), F.col("timestamp"))
    staged = records.select("landscapeToken", delay.alias("delay_ms"))
    return staged.groupBy("landscapeToken").agg(
        F.count(F.lit(1)).alias("spans"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.sum(F.when(F.col("delay_ms") > MINUTE_MS, 1).otherwise(0)).cast("long").alias("over_minute"),
        F.sum(F.when(F.col("delay_ms") > HOUR_MS, 1).otherwise(0)).cast("long").alias("over_hour"),
        F.sum(F.when(F.col("delay_ms") > DAY_MS, 1).otherwise(0)).cast("long").alias("over_day"),
    )


def reconcile_spans(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Spans that ``topic`` and ``archive`` hold unequally often, with the copies in each.

    Two spans are equal if all their fields are, exactly as stored; null equals only null.
    Both sides are counted in one aggregation, so repeated spans are combined before they move.
    """
    sides = [("topic_copies", topic), ("file_copies", archive)]
    rows = [
        spans.select(*SPAN_COLUMNS, *(F.lit(int(side == name)).alias(side) for side, _ in sides)) for name, spans in sides
    ]
    counted = rows[0].unionByName(rows[1]).groupBy(*SPAN_COLUMNS)
    counted = counted.agg(*(F.sum(side).cast("long").alias(side) for side, _ in sides))
    return counted.where("topic_copies != file_copies")


# Reference SQL (DuckDB, view ``span_messages``) for the redelivery report.
REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", sum(n)::BIGINT AS messages,
       sum(CASE WHEN value IS NULL THEN n ELSE 1 END)::BIGINT AS distinct_payloads,
       sum(CASE WHEN value IS NULL THEN 0 ELSE n - 1 END)::BIGINT AS redelivered
FROM (SELECT topic, "partition", "key", value, count(*) AS n
      FROM span_messages GROUP BY topic, "partition", "key", value)
GROUP BY topic, "partition"
"""
