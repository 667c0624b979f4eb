"""Landscape structure kept current while spans stream in.

``structure_updates`` is a streaming aggregation in update mode: the state store holds
one row per structure key with its running span count and first and last times, and
each micro-batch emits only the keys it changed.  Spark aggregates each batch map-side
before the shuffle, so a hot landscape costs one partial row per key and task.  The
changed rows are appended to batch folders.  At intervals the current table is written as a
whole; readers take the last such table and the changes since.  ``first_seen`` emits every structure key once, the first time it appears, with
the first and last batch time of every key kept in the checkpointed aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spanscape.operators.structure import STRUCTURE_KEY, structure_rows
from spanscape.streaming.sinks import BATCH_COLUMN, read_batches, write_batch
from spanscape.streaming.totals import COMPACT_EVERY, Totals

STRUCTURE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STRUCTURE_KEY]
    + [
        T.StructField("spans", T.LongType()),
        T.StructField("first_ms", T.LongType()),
        T.StructField("last_ms", T.LongType()),
    ]
)
KEY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STRUCTURE_KEY])


def start_structure_updates(
    records: DataFrame,
    changes_dir: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain per-key counts and times over a stream of records; append changed keys per batch."""
    spark = records.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes_dir, batch_id)
        if batch_id % compact_every == compact_every - 1:
            write_batch(current_structure(spark, changes_dir, before=batch_id), _compacted(changes_dir), batch_id)

    aggregated = (
        structure_rows(records)
        .groupBy(*STRUCTURE_KEY)
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
    )
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _compacted(changes_dir: str) -> str:
    return f"{changes_dir}_compacted"


def structure_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    """(batch_id, key, totals) of every key that a micro-batch changed, for consumers that follow along."""
    return read_batches(spark, changes_dir, STRUCTURE_SCHEMA, keep_batch_id=True).select(
        BATCH_COLUMN, *STRUCTURE_SCHEMA.fieldNames()
    )


def current_structure(spark: SparkSession, changes_dir: str, before: int | None = None) -> DataFrame:
    """The structure table as of the last completed batch: the latest change of every key.

    Starts from the last compacted table, or from the last one older than batch ``before``.
    """
    tables = read_batches(spark, _compacted(changes_dir), STRUCTURE_SCHEMA, keep_batch_id=True)
    if before is not None:
        tables = tables.where(F.col(BATCH_COLUMN) < F.lit(before))
    last = tables.agg(F.max(BATCH_COLUMN)).first()[0]
    changes = read_batches(spark, changes_dir, STRUCTURE_SCHEMA, keep_batch_id=True)
    if last is not None:
        since = changes.where(F.col(BATCH_COLUMN) > F.lit(last))
        changes = tables.where(F.col(BATCH_COLUMN) == F.lit(last)).unionByName(since)
    latest = changes.groupBy(*STRUCTURE_KEY).agg(
        F.max_by(F.struct("spans", "first_ms", "last_ms"), BATCH_COLUMN).alias("__latest")
    )
    return latest.select(*STRUCTURE_KEY, "__latest.spans", "__latest.first_ms", "__latest.last_ms")


def start_first_seen(records: DataFrame, keys_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each structure key once, in the micro-batch that first converts a record with it.

    A streaming aggregation keeps, per key, the earliest and latest micro-batch time in
    which it was seen (``current_timestamp()`` is the batch's own time in a stream, and
    is replayed unchanged with the batch).  A key changed in this batch is new exactly
    when both are this batch's time.  Unlike a streaming deduplication, the aggregation
    combines map-side, so a key that holds a large share of a batch costs one partial
    row per task rather than one shuffled row per record.
    """
    seen = (
        structure_rows(records)
        .withColumn("__batch_time", F.current_timestamp())
        .groupBy(*STRUCTURE_KEY)
        .agg(F.min("__batch_time").alias("__first_batch"), F.max("__batch_time").alias("__last_batch"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("__first_batch") == F.col("__last_batch")).select(*STRUCTURE_KEY)
        write_batch(new, keys_dir, batch_id)

    writer = seen.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_first_seen(spark: SparkSession, keys_dir: str) -> DataFrame:
    """Keys emitted so far, one row per key over all batches."""
    return read_batches(spark, keys_dir, KEY_SCHEMA)


ACTIVITY_KEY = ["landscapeToken", "minute", "ipAddress", "hostName", "appName", "appPid", "appLanguage"]
ACTIVITY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "minute" else T.StringType()) for c in ACTIVITY_KEY]
    + [T.StructField("spans", T.LongType())]
)
MINUTE_MS = 60_000


def _activity(changes_dir: str, compact_every: int = COMPACT_EVERY) -> Totals:
    return Totals(changes_dir, ACTIVITY_SCHEMA, {"spans": F.sum}, compact_every)


def start_activity(
    records: DataFrame,
    changes_dir: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Count each application's spans per minute over a stream of records.

    A span counts for the minute in which it started, however late it arrives: there is no
    watermark, so no minute is ever closed.
    """
    totals = _activity(changes_dir, compact_every)
    timestamp = F.col("timestamp")
    minute = F.floor(timestamp.cast("decimal(20,0)") / MINUTE_MS).cast("long")
    timed = structure_rows(records).withColumn("minute", minute).select(*ACTIVITY_KEY)

    def process(batch: DataFrame, batch_id: int) -> None:
        totals.add(batch.groupBy(*ACTIVITY_KEY).agg(F.count("*").alias("spans")), batch_id)

    writer = timed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_activity(spark: SparkSession, changes_dir: str) -> DataFrame:
    """(landscapeToken, minute, spans, applications) as of the last completed batch."""
    return _activity(changes_dir).current(spark).groupBy("landscapeToken", "minute").agg(
        F.sum("spans").alias("spans"), F.count("*").alias("applications")
    )
