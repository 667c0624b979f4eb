"""When applications are in use, followed over the streamed span topic.

An application is a name within a landscape; a restart on another host or in another process
does not change it.  Both reports keep running totals per application and stretch of time
(see :mod:`spanscape.operators.periods`) in tables that are current after every micro-batch.

Spark's own session windows would need a watermark, and a watermark drops spans or not
depending on how the topic was cut into batches.  Here whether a span is late depends on its
message alone, so the result is the same for any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spanscape.operators.periods import periods, silences, time_bucket
from spanscape.sources.registry import Registry
from spanscape.sources.topic import classify_messages, records_from_messages
from spanscape.streaming.sinks import batch_folder, read_batches
from spanscape.streaming.totals import COMPACT_EVERY, Totals

APPLICATION = ["landscapeToken", "appName"]
HOUR_MS = 3_600_000
IDLE_MS = 1_800_000
MERGE = {"first": F.min, "last": F.max, "spans": F.sum}
LATE = "late"
BUCKET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in APPLICATION]
    + [T.StructField(c, T.LongType()) for c in ("bucket", "first", "last", "spans")]
)
LATE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in APPLICATION]
    + [T.StructField("partition", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("offset", "first")]
    + [T.StructField(LATE, T.BooleanType())]
)


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _buckets(root: str, compact_every: int = COMPACT_EVERY) -> Totals:
    return Totals(f"{root}/buckets", BUCKET_SCHEMA, MERGE, compact_every)


# --- silent applications -------------------------------------------------------------


def start_heard(
    messages: DataFrame,
    registry: Registry,
    root: str,
    limit_ms: int = HOUR_MS,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the times at which each application was heard, from a stream of span messages.

    An application is heard at the message time of each of its records.  Rejected messages
    count for no application, but show how far the topic has come.
    """
    renamed = messages.withColumnRenamed("timestamp", "message_time")
    classified = classify_messages(renamed, registry, keep=["message_time"])
    known = F.col("reason").isNull()
    heard = classified.select(
        *(F.when(known, F.col(c)).alias(c) for c in APPLICATION), F.unix_micros("message_time").alias("at")
    )
    totals = _buckets(root, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", time_bucket("at", limit_ms * 1000)).groupBy(*APPLICATION, "bucket")
        totals.add(rows.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("spans")), batch_id)

    return _start(heard, process, f"{root}/checkpoint", available_now)


def silent_applications(spark: SparkSession, root: str, limit_ms: int = HOUR_MS) -> DataFrame:
    """Every silence of at least ``limit_ms`` so far: since when, and when the application was back.

    ``back_at`` is null while a silence lasts.  It is reported as soon as any message of the
    topic is that much newer than the application's last one.  ``limit_ms`` must be what the
    stream was started with.
    """
    buckets = _buckets(root).current(spark)
    now = buckets.agg(F.max("last")).scalar()
    found = silences(buckets.where("appName IS NOT NULL"), APPLICATION, limit_ms * 1000, now)
    return found.select(
        *APPLICATION, F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("back").alias("back_at")
    )


# --- sessions --------------------------------------------------------------------------


def start_usage(
    messages: DataFrame,
    registry: Registry,
    root: str,
    idle_ms: int = IDLE_MS,
    lateness_ms: int = HOUR_MS,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the times at which each application was in use, and late spans apart.

    A span is late if its message is more than ``lateness_ms`` newer than its start.
    """
    renamed = messages.withColumnRenamed("timestamp", "message_time")
    records = records_from_messages(renamed, registry, keep=["partition", "offset", "message_time"])
    # A delay that does not fit a long is that of a span from long ago, or from far in the future.
    delay = F.try_subtract(F.unix_millis("message_time"), F.col("timestamp"))
    used = records.select(
        "landscapeToken",
        F.col("application.name").alias("appName"),
        F.coalesce(delay > lateness_ms, F.col("timestamp") < 0).alias(LATE),
        "partition",
        "offset",
        F.col("timestamp").alias("at"),
    )
    totals = _buckets(root, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Late spans keep their place in the topic, so each is a group of its own; one pass writes both.
        place = [F.when(F.col(LATE), F.col(c)).alias(c) for c in ("partition", "offset")]
        rows = batch.select(*APPLICATION, "at", LATE, *place, time_bucket("at", idle_ms).alias("bucket"))
        rows = rows.groupBy(*APPLICATION, "bucket", LATE, "partition", "offset").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("spans")
        )
        rows.write.mode("overwrite").partitionBy(LATE).parquet(batch_folder(f"{root}/batches", batch_id))
        written = spark.read.schema(T.StructType([*BUCKET_SCHEMA, T.StructField(LATE, T.BooleanType())]))
        totals.add(written.parquet(batch_folder(f"{root}/batches", batch_id)).where(~F.col(LATE)), batch_id)

    spark = messages.sparkSession
    return _start(used, process, f"{root}/checkpoint", available_now)


def usage_sessions(spark: SparkSession, root: str, idle_ms: int = IDLE_MS) -> DataFrame:
    """Sessions of each application so far, the open ones included: first_ms, last_ms and spans.

    A session ends when no span starts for more than ``idle_ms``, which must be what the
    stream was started with.
    """
    found = periods(_buckets(root).current(spark), APPLICATION, idle_ms)
    return found.select(*APPLICATION, F.col("first").alias("first_ms"), F.col("last").alias("last_ms"), "spans")


def late_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans that came too late for any session, with their place in the topic and start time."""
    rows = read_batches(spark, f"{root}/batches", LATE_SCHEMA).where(F.col(LATE))
    return rows.select("partition", "offset", *APPLICATION, F.col("first").alias("timestamp"))
