"""The reconstruction service: span topic in, token-keyed landscape record messages out.

``start_reconstruction`` is the one entry point.  It subscribes to the span topic from
the earliest offset of every partition, resolves each message's writer schema in the
registry table, decodes, validates and converts it, keys the record by its landscape
token and appends framed Avro record messages to the output (a Kafka topic or a
folder).  Rejected messages are written beside them with partition, offset and reason; a
per-batch metrics table reports how many records each batch converted and how long it
took; optionally the consumer group's offsets are committed to a commits table after
each batch.  Everything a batch writes goes to folders named by checkpoint and batch id and
is replaced when Spark replays that batch, so restarts neither lose nor repeat rows, and a
service with a new checkpoint adds to the output and commits of an earlier one.

In strict mode the first rejected message fails the batch, and with it the query: the
service stops on its first bad message instead of quarantining it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spanscape.operators.offsets import from_start_offsets
from spanscape.plans.outputs import OUTCOME, QUARANTINE, RECORDS, write_split
from spanscape.schemas import RECORD_SCHEMA_ID
from spanscape.sources.messages import classified_records, publish_messages
from spanscape.sources.registry import UNKNOWN_SCHEMA, Registry
from spanscape.sources.topic import read_span_topic
from spanscape.streaming.sinks import RUN_COLUMN, batch_folder, current_run, read_batches, write_batch, write_batch_row

# What tells a message apart from all others.
MESSAGE_PLACE = ["topic", "partition", "offset"]
# Messages fall into this many slots by their place; every task gets the slots of those that wait for a schema.
PLACE_SLOTS = 1 << 20
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField(OUTCOME, T.StringType()),
    ]
)
REJECT_COUNT_SCHEMA = T.StructType([T.StructField("reason", T.StringType()), T.StructField("rejects", T.LongType())])
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("records", T.LongType()),
        T.StructField("rejects", T.LongType()),
        T.StructField("started_ms", T.LongType()),
        T.StructField("finished_ms", T.LongType()),
    ]
)
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ServiceLayout:
    """Folders of one service deployment, all under a shared root.

    A service that takes over without the checkpoint of the one before needs another name for
    its own; everything else it shares.
    """

    root: str
    checkpoint_name: str = "checkpoint"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def adopted(self) -> str:
        return f"{self.root}/adopted"

    @property
    def reject_counts(self) -> str:
        return f"{self.root}/reject_counts"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/{self.checkpoint_name}"


def _now_ms() -> int:
    return int(time.time() * 1000)


def start_reconstruction(
    spark: SparkSession,
    messages: DataFrame,
    registry: Registry | Callable[[], Registry],
    layout: ServiceLayout,
    *,
    output_schema_id: int = RECORD_SCHEMA_ID,
    strict: bool = False,
    output_topic: str | None = None,
    kafka_options: dict[str, str] | None = None,
    commit_group: str | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the service over the streaming DataFrame ``messages`` (message columns).

    Records go to ``output_topic`` through Kafka when it is given (with
    ``kafka_options`` such as ``kafka.bootstrap.servers``), and always to ``layout.outcomes``.
    A ``registry`` given as a function is called for each micro-batch, so schemas registered
    while the service runs are used without a restart.
    With ``commit_group`` the largest converted-or-rejected offset plus one of every
    partition is committed to ``layout.commits`` after each batch (strict mode stops
    on the first rejected message and commits through the stream checkpoint only).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        started, run = _now_ms(), current_run(batch)
        current = registry() if callable(registry) else registry
        # Records and rejects are written in one pass; everything else reads what was written.
        outcome = classified_records(batch, current, output_schema_id, strict)
        stats = Observation(f"outcome_{batch_id}_{uuid.uuid4().hex}")
        kept = F.col("reason").isNull()
        outcome = outcome.observe(stats, F.count_if(kept).alias("records"), F.count_if(~kept).alias("rejects"))
        folder = batch_folder(layout.outcomes, batch_id, run)
        write_split(outcome, "reason", folder)
        counts, written = stats.get, spark.read.schema(OUTCOME_SCHEMA).parquet(folder)
        if output_topic:
            records = written.where(F.col(OUTCOME) == F.lit(RECORDS))
            publish_messages(records, topic=output_topic, kafka_options=kafka_options)
        if commit_group and not strict:
            commits = written.groupBy("topic", "partition")
            commits = commits.agg((F.max("offset") + F.lit(1)).alias("committed_offset"))
            write_batch(
                commits.select(
                    F.lit(commit_group).alias("group_id"),
                    "topic",
                    "partition",
                    "committed_offset",
                    F.current_timestamp().alias("commit_time"),
                    F.lit(None).cast("string").alias("metadata"),
                ),
                layout.commits,
                batch_id,
                run,
            )
        row = {"records": counts["records"], "rejects": counts["rejects"], "started_ms": started, "finished_ms": _now_ms()}
        write_batch_row(spark, layout.metrics, batch_id, row, run)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", layout.checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_outcome(spark: SparkSession, layout: ServiceLayout, side: str, keep_run: bool = False) -> DataFrame:
    return read_batches(spark, layout.outcomes, OUTCOME_SCHEMA, keep_run=keep_run).where(F.col(OUTCOME) == F.lit(side))


def _read_adopted(spark: SparkSession, layout: ServiceLayout) -> DataFrame:
    return read_batches(spark, layout.adopted, OUTCOME_SCHEMA)


def read_output(spark: SparkSession, layout: ServiceLayout, keep_run: bool = False) -> DataFrame:
    """Record messages written so far: partition, offset, key, value.

    ``keep_run`` adds the id of the service run that wrote each, null for adopted messages.
    """
    adopted = _read_adopted(spark, layout).where(F.col(OUTCOME) == F.lit(RECORDS))
    found = _read_outcome(spark, layout, RECORDS, keep_run).unionByName(adopted, allowMissingColumns=keep_run)
    return found.select("partition", "offset", "key", "value", *[RUN_COLUMN] * keep_run)


def read_quarantine(spark: SparkSession, layout: ServiceLayout) -> DataFrame:
    """Rejected messages so far: partition, offset, reason."""
    adopted = _read_adopted(spark, layout)
    still = _read_outcome(spark, layout, QUARANTINE).join(adopted, MESSAGE_PLACE, "left_anti")
    columns = ["partition", "offset", "reason"]
    return still.select(columns).union(adopted.where(F.col(OUTCOME) == F.lit(QUARANTINE)).select(columns))


def possibly_at(messages: DataFrame, places: DataFrame) -> DataFrame:
    """``messages`` without most of those that are at none of ``places``, so that a join with these moves few."""
    place = F.xxhash64("topic", F.col("partition").cast("int"), F.col("offset").cast("long"))
    slot = F.pmod(place, F.lit(PLACE_SLOTS)).alias("_slot")
    slots = F.broadcast(places.select(slot).distinct())
    return messages.select("*", slot).join(slots, "_slot", "left_semi").drop("_slot")


def adopt_new_schemas(
    spark: SparkSession,
    retained: DataFrame,
    registry: Registry,
    layout: ServiceLayout,
    output_schema_id: int = RECORD_SCHEMA_ID,
) -> DataFrame:
    """Convert quarantined messages whose writer schema is registered by now.

    ``retained`` is the topic as a batch table.  The messages move from the quarantine to the
    output, or keep another reason there.  This can run beside the service, after each change
    of the registry, one run at a time; what one run adopted the next leaves alone.  Returns
    the record messages (key, value) of this run, for publishing to a topic.
    """
    waiting = _read_outcome(spark, layout, QUARANTINE).where(F.col("reason") == F.lit(UNKNOWN_SCHEMA))
    waiting = waiting.join(_read_adopted(spark, layout), MESSAGE_PLACE, "left_anti").select(MESSAGE_PLACE)
    found = possibly_at(retained, waiting).join(waiting, MESSAGE_PLACE, "left_semi")
    outcome = classified_records(found, registry, output_schema_id)
    resolved = outcome.where(F.col("reason").isNull() | (F.col("reason") != F.lit(UNKNOWN_SCHEMA)))
    adopted = read_batches(spark, layout.adopted, OUTCOME_SCHEMA, keep_batch_id=True)
    run = 1 + (adopted.agg(F.max("batch_id")).first()[0] or 0)
    write_split(resolved, "reason", batch_folder(layout.adopted, run))
    written = read_batches(spark, layout.adopted, OUTCOME_SCHEMA, keep_batch_id=True)
    return written.where((F.col("batch_id") == F.lit(run)) & (F.col(OUTCOME) == F.lit(RECORDS))).select("key", "value")


def start_quarantine_summary(spark: SparkSession, layout: ServiceLayout, available_now: bool = True) -> StreamingQuery:
    """Keep the number of rejected messages per reason current from what the service writes.

    The counts of all reasons are written after each batch.  A message that a restarted
    service rejects again counts once.
    """
    outcomes = spark.readStream.schema(OUTCOME_SCHEMA).parquet(layout.outcomes)
    rejects = outcomes.where(F.col(OUTCOME) == F.lit(QUARANTINE)).dropDuplicates(["topic", "partition", "offset"])
    writer = (
        rejects.groupBy("reason")
        .agg(F.count("*").alias("rejects"))
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, layout.reject_counts, batch_id))
        .option("checkpointLocation", f"{layout.reject_counts}_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine_summary(spark: SparkSession, layout: ServiceLayout) -> DataFrame:
    """(reason, rejects) as of the summary's last batch."""
    counts = read_batches(spark, layout.reject_counts, REJECT_COUNT_SCHEMA)
    return counts.groupBy("reason").agg(F.max("rejects").alias("rejects"))


def read_metrics(spark: SparkSession, layout: ServiceLayout) -> DataFrame:
    """One row per completed batch: records, rejects, started_ms, finished_ms, batch_id and run."""
    return read_batches(spark, layout.metrics, METRICS_SCHEMA, keep_batch_id=True, fmt="json", keep_run=True)


def read_commits(spark: SparkSession, layout: ServiceLayout) -> DataFrame:
    """Offsets the service committed, in the shape of a consumer-offsets table."""
    return read_batches(spark, layout.commits, COMMITS_SCHEMA)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_reconstruction_service(
    spark: SparkSession,
    *,
    span_topic: str,
    registry_table: str,
    root: str,
    record_topic: str | None = None,
    output_schema_id: int = RECORD_SCHEMA_ID,
    bootstrap_servers: str | None = None,
    messages_path: str | None = None,
    strict: bool = False,
    commit_group: str | None = None,
    starting_offsets: dict[int, int] | None = None,
    source_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the service from names: topics, registry table path and a folder root.

    The span topic is read from Kafka (``bootstrap_servers``) or from message files
    under ``messages_path``.  ``root`` holds the checkpoint, quarantine, metrics and
    (without ``record_topic``) the record messages.  ``starting_offsets`` maps topic
    partitions to the offset to resume from (see
    :func:`spanscape.operators.offsets.start_offsets`); unlisted partitions start at
    their earliest offset.  ``source_options`` go to the Kafka source
    (``maxOffsetsPerTrigger``, for example); ``max_files_per_trigger`` limits the batches of a
    message folder.
    """
    messages = read_span_topic(
        spark,
        path=messages_path,
        bootstrap_servers=bootstrap_servers,
        topic=span_topic,
        max_files_per_trigger=max_files_per_trigger,
        kafka_options=source_options,
    )
    if starting_offsets:
        rows = [(span_topic, partition, offset) for partition, offset in starting_offsets.items()]
        starts = spark.createDataFrame(rows, "topic string, partition int, start_offset long")
        messages = from_start_offsets(messages, starts)
    kafka = {"kafka.bootstrap.servers": bootstrap_servers} if bootstrap_servers else None
    return start_reconstruction(
        spark,
        messages,
        lambda: Registry.from_table(spark.read.parquet(registry_table)),
        ServiceLayout(root),
        output_schema_id=output_schema_id,
        strict=strict,
        output_topic=record_topic,
        kafka_options=kafka,
        commit_group=commit_group,
        available_now=available_now,
    )
