"""File-based streams: typed span files to records, the topic to span files, and back.

Each stream declares its schema up front, checkpoints its progress, and writes every
output of a micro-batch to folders named by batch id (see :mod:`spanscape.streaming.sinks`),
so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanscape.operators.records import to_records, with_reject_reason
from spanscape.schemas import MESSAGE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA_ID, SPAN_SCHEMA
from spanscape.session import stream_path
from spanscape.sources.messages import encode_records
from spanscape.sources.registry import Registry
from spanscape.sources.topic import decode_messages
from spanscape.streaming.sinks import current_run, write_batch


def read_span_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed span files under ``path`` (a folder or one file) as a stream, schema declared."""
    reader = spark.readStream.schema(SPAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def read_message_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message files (Kafka's columns) under ``path`` as a stream, schema declared."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def start_batches(
    stream: DataFrame,
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``stream`` writing each DataFrame of ``outputs(batch)`` to its own folder.

    Each output reads the batch from its source again, so nothing is held in memory however
    large a batch is.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        for folder, df in outputs(batch).items():
            write_batch(df, folder, batch_id, current_run(batch))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _split(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = with_reject_reason(spans)
    records = to_records(tagged.where(F.col("reason").isNull()).drop("reason"))
    return records, tagged.where(F.col("reason").isNotNull())


def convert_span_files(stream: DataFrame, records_dir: str, quarantine_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Typed spans to landscape records, invalid spans to the quarantine with their reason."""

    def outputs(spans: DataFrame) -> dict[str, DataFrame]:
        records, rejects = _split(spans)
        return {records_dir: records.select(*RECORD_COLUMNS), quarantine_dir: rejects}

    return start_batches(stream, outputs, checkpoint, **kw)


def replay_span_files(
    stream: DataFrame,
    messages_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    schema_id: int = RECORD_SCHEMA_ID,
    **kw,
) -> StreamingQuery:
    """Typed spans to framed, token-keyed record messages; invalid spans to the quarantine."""

    def outputs(spans: DataFrame) -> dict[str, DataFrame]:
        records, rejects = _split(spans)
        return {messages_dir: encode_records(records, schema_id), quarantine_dir: rejects}

    return start_batches(stream, outputs, checkpoint, **kw)


def archive_span_topic(
    stream: DataFrame,
    registry: Registry,
    spans_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    **kw,
) -> StreamingQuery:
    """Span messages to typed span files with partition, offset and schema_id.

    Names and times are not validated; undecodable messages are quarantined with the
    decode reason (null_value, bad_frame, unknown_schema, bad_payload).
    """

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        decoded = decode_messages(batch, registry)
        spans = decoded.where(F.col("reason").isNull()).select(
            "partition", "offset", "schema_id", *[F.col(f"span.{c}").alias(c) for c in SPAN_SCHEMA.fieldNames()]
        )
        rejects = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
        return {spans_dir: spans, quarantine_dir: rejects}

    return start_batches(stream, outputs, checkpoint, **kw)


def capture_topic(stream: DataFrame, messages_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Land the span topic as message files, unchanged, headers included."""
    return start_batches(stream, lambda batch: {messages_dir: batch}, checkpoint, **kw)
