"""Streaming jobs over a folder of tables: each runs its stream to the end of the input
(``availableNow``) and returns what it wrote, read back as a batch DataFrame.

The same functions run continuously on a live topic by passing ``available_now=False``
to the underlying ``start_*`` functions; here they drive one catch-up run, the way a
backfill or a restart after downtime does.  Each run gets its own folder under the
session's ``spark.checkpoint.dir`` (see :mod:`spanscape.session`).
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanscape.operators.offsets import from_start_offsets, partition_extent, start_offsets
from spanscape.operators.structure import load_bursts
from spanscape.operators.throughput import DEFAULT_BLOCK
from spanscape.plans import tables
from spanscape.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, RECORD_SCHEMA_ID, SERVICE_GROUP, SPAN_SCHEMA
from spanscape.session import materialize, table_path, work_dir
from spanscape.sources.registry import Registry, frame_schema_id
from spanscape.sources.topic import converted_events, records_from_messages
from spanscape.streaming import files, service, structure, throughput, usage
from spanscape.streaming.sinks import read_batches


def _messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return files.read_message_files_stream(spark, table_path(data_dir, "span_messages"), max_files_per_trigger)


def _finish(query) -> None:
    service.run_to_end(query)


def read_span_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span topic read as a stream from its earliest offsets, landed unchanged."""
    root = work_dir(spark, "read_span_topic")
    stream = _messages_stream(spark, data_dir)
    _finish(files.capture_topic(stream, f"{root}/messages", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/messages", MESSAGE_SCHEMA)


def run_service(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    strict: bool = False,
    schema_id: int = RECORD_SCHEMA_ID,
    messages: DataFrame | None = None,
    commit_group: str | None = None,
    layout: service.ServiceLayout | None = None,
) -> service.ServiceLayout:
    """One catch-up run of the reconstruction service over the data folder's topic.

    It writes to ``layout``, by default a new folder.
    """
    layout = layout or service.ServiceLayout(work_dir(spark, name))
    stream = messages if messages is not None else _messages_stream(spark, data_dir)
    query = service.start_reconstruction(
        spark,
        stream,
        tables.registry(spark, data_dir),
        layout,
        output_schema_id=schema_id,
        strict=strict,
        commit_group=commit_group,
    )
    _finish(query)
    return layout


def reconstruct_stream_job(spark: SparkSession, data_dir: str, schema_id: int = RECORD_SCHEMA_ID) -> DataFrame:
    """Framed, token-keyed record messages the service publishes for the whole topic."""
    layout = run_service(spark, data_dir, "reconstruct_stream", schema_id=schema_id)
    return service.read_output(spark, layout).select("key", "value")


def reconstruct_stream_strict_job(spark: SparkSession, data_dir: str, schema_id: int = RECORD_SCHEMA_ID) -> DataFrame:
    """As :func:`reconstruct_stream_job`, but the first rejected message stops the run with an error."""
    layout = run_service(spark, data_dir, "reconstruct_stream_strict", strict=True, schema_id=schema_id)
    return service.read_output(spark, layout).select("key", "value")


def resume_from_committed_offsets_job(spark: SparkSession, data_dir: str, group: str = SERVICE_GROUP) -> DataFrame:
    """Restart the service from the group's committed offsets and convert what remains.

    The start offset of each partition is computed once from the commit history and the
    topic's extent, and written as a table that the stream joins.
    """
    msgs = tables.span_messages(spark, data_dir)
    starts = start_offsets(msgs, tables.consumer_offsets(spark, data_dir), group)
    bounds = materialize(starts.select("topic", "partition", "start_offset"), "start_offsets")
    remaining = from_start_offsets(_messages_stream(spark, data_dir), bounds)
    layout = run_service(spark, data_dir, "resume_from_committed_offsets", messages=remaining, commit_group=group)
    return service.read_output(spark, layout)


def observe_throughput_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records converted by each micro-batch of a service run."""
    layout = run_service(spark, data_dir, "observe_throughput")
    return service.read_metrics(spark, layout).select("batch_id", "records")


def processing_time_per_thousand_job(spark: SparkSession, data_dir: str, per: int = 1000) -> DataFrame:
    """Wall-clock milliseconds of a service run per successive 1,000 converted records."""
    layout = run_service(spark, data_dir, "processing_time_per_thousand")
    return throughput.processing_time_per_thousand(service.read_metrics(spark, layout), per)


def convert_span_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed span files streamed into a landscape record table; rejects quarantined."""
    root = work_dir(spark, "convert_span_files")
    stream = files.read_span_files_stream(spark, table_path(data_dir, "span_files"))
    _finish(files.convert_span_files(stream, f"{root}/records", f"{root}/quarantine", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/records", RECORD_SCHEMA)


def replay_span_files_job(spark: SparkSession, data_dir: str, schema_id: int = RECORD_SCHEMA_ID) -> DataFrame:
    """Typed span files streamed out as framed, token-keyed record messages."""
    root = work_dir(spark, "replay_span_files")
    stream = files.read_span_files_stream(spark, table_path(data_dir, "span_files"))
    _finish(files.replay_span_files(stream, f"{root}/messages", f"{root}/quarantine", f"{root}/checkpoint", schema_id))
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
    return read_batches(spark, f"{root}/messages", schema)


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("schema_id", T.IntegerType()),
        *SPAN_SCHEMA.fields,
    ]
)


def archive_span_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span topic streamed into typed span files with partition, offset and schema id."""
    root = work_dir(spark, "archive_span_topic")
    stream = _messages_stream(spark, data_dir)
    registry = tables.registry(spark, data_dir)
    _finish(files.archive_span_topic(stream, registry, f"{root}/spans", f"{root}/quarantine", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/spans", ARCHIVE_SCHEMA)


def _records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_from_messages(_messages_stream(spark, data_dir), tables.registry(spark, data_dir))


def landscape_structure_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landscape structure table maintained over the streamed topic."""
    root = work_dir(spark, "landscape_structure_stream")
    _finish(structure.start_structure_updates(_records_stream(spark, data_dir), f"{root}/changes", f"{root}/checkpoint"))
    return structure.current_structure(spark, f"{root}/changes")


def landscape_structure_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The structure keys that each micro-batch of the streamed topic changed, with their new totals."""
    root = work_dir(spark, "landscape_structure_changes")
    _finish(structure.start_structure_updates(_records_stream(spark, data_dir), f"{root}/changes", f"{root}/checkpoint"))
    return structure.structure_changes(spark, f"{root}/changes")


def landscape_activity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans and active applications of each landscape per minute, maintained over the streamed topic."""
    root = work_dir(spark, "landscape_activity_stream")
    _finish(structure.start_activity(_records_stream(spark, data_dir), f"{root}/changes", f"{root}/checkpoint"))
    return structure.current_activity(spark, f"{root}/changes")


def load_bursts_job(spark: SparkSession, data_dir: str, window: int = 360, factor: int = 5, min_spans: int = 3) -> DataFrame:
    """Minutes in which a landscape sent far more spans than in the hours before, from its streamed timeline."""
    return load_bursts(landscape_activity_stream_job(spark, data_dir), window, factor, min_spans)


def silent_applications_stream_job(spark: SparkSession, data_dir: str, limit_ms: int = usage.HOUR_MS) -> DataFrame:
    """Applications that sent no span for an hour or more, and when they came back."""
    root = work_dir(spark, "silent_applications_stream")
    _finish(usage.start_heard(_messages_stream(spark, data_dir), tables.registry(spark, data_dir), root, limit_ms))
    return usage.silent_applications(spark, root, limit_ms)


def usage_sessions_stream_job(
    spark: SparkSession, data_dir: str, idle_ms: int = usage.IDLE_MS, lateness_ms: int = usage.HOUR_MS
) -> DataFrame:
    """Sessions in which each application was in use, split where it was idle for over half an hour."""
    root = work_dir(spark, "usage_sessions_stream")
    registry = tables.registry(spark, data_dir)
    _finish(usage.start_usage(_messages_stream(spark, data_dir), registry, root, idle_ms, lateness_ms))
    return usage.usage_sessions(spark, root, idle_ms)


def resume_from_own_commits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of the service that share output and commits but no checkpoint.

    ``run`` tells which of them converted a message.  The first run sees the topic as it was
    when half of each partition had arrived.  The second one starts at the first run's commits
    and reads to the end.
    """
    name, group = "resume_from_own_commits", "replacement"
    topic = tables.span_messages(spark, data_dir)
    half = partition_extent(topic).withColumn("half", F.expr("first_offset + (end_offset - first_offset) div 2"))
    half = materialize(half.select("topic", "partition", "half"), name)
    arrived = _messages_stream(spark, data_dir).join(half, ["topic", "partition"]).where("offset < half").drop("half")
    layout = run_service(spark, data_dir, name, messages=arrived, commit_group=group)
    first = service.read_metrics(spark, layout).agg(F.max("run")).first()[0]
    starts = start_offsets(topic, service.read_commits(spark, layout), group)
    starts = materialize(starts.select("topic", "partition", "start_offset"), name)
    rest = from_start_offsets(_messages_stream(spark, data_dir), starts)
    layout = replace(layout, checkpoint_name="second_checkpoint")
    run_service(spark, data_dir, name, messages=rest, commit_group=group, layout=layout)
    found = service.read_output(spark, layout, keep_run=True)
    run = F.when(F.col("run") == F.lit(first), 1).otherwise(2).alias("run")
    return found.select(run, "partition", "offset", "key", "value")


def _land_in_batches(topic: DataFrame, path: str, batches: int = 4) -> int:
    """Write ``topic`` as files for about so many micro-batches; returns how many files one takes.

    Each task writes what it read, so no task gets more of a larger topic.
    """
    most = max(1, math.ceil(topic.count() / batches))
    topic.write.option("maxRecordsPerFile", most).parquet(path)
    landed = topic.sparkSession.read.schema(topic.schema).parquet(path).inputFiles()
    return max(1, math.ceil(len(landed) / batches))


def adopt_new_writer_schemas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record messages of a service that starts with the first schema versions and meets the rest later.

    The topic is landed as several files, so that it comes in several micro-batches.  The
    later schemas are registered after the first of them; what was quarantined until then is
    adopted at the end.
    """
    root = work_dir(spark, "adopt_new_writer_schemas")
    topic, table = tables.span_messages(spark, data_dir), tables.registry(spark, data_dir).table
    files_at_once = _land_in_batches(topic, f"{root}/topic")
    registries = iter([Registry(table.where("version = 1"))])
    layout = service.ServiceLayout(f"{root}/service")
    stream = files.read_message_files_stream(spark, f"{root}/topic", max_files_per_trigger=files_at_once)
    _finish(service.start_reconstruction(spark, stream, lambda: next(registries, Registry(table)), layout))
    service.adopt_new_schemas(spark, topic, Registry(table), layout)
    ids = topic.select("partition", "offset", frame_schema_id(F.col("value")).alias("schema_id"))
    found = service.read_output(spark, layout).join(ids, ["partition", "offset"])
    return found.select("partition", "offset", "schema_id", "key", "value")


def quarantine_summary_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason, counted from the quarantine of a service run."""
    layout = run_service(spark, data_dir, "quarantine_summary_stream")
    _finish(service.start_quarantine_summary(spark, layout))
    return service.read_quarantine_summary(spark, layout)


def first_seen_structure_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each structure key of the streamed topic, emitted once when first seen."""
    root = work_dir(spark, "first_seen_structure_stream")
    _finish(structure.start_first_seen(_records_stream(spark, data_dir), f"{root}/keys", f"{root}/checkpoint"))
    return structure.read_first_seen(spark, f"{root}/keys")


def throughput_blocks_stream_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_BLOCK) -> DataFrame:
    """Count-window throughput blocks maintained over the streamed topic."""
    root = work_dir(spark, "throughput_blocks_stream")
    events = converted_events(_messages_stream(spark, data_dir), tables.registry(spark, data_dir))
    _finish(throughput.start_message_blocks(events, f"{root}/blocks", f"{root}/checkpoint", n))
    return throughput.read_blocks(spark, f"{root}/blocks", n)
