"""The span topic: reading it, decoding its messages and sorting out what cannot be used.

The topic is read either from Kafka or from files that carry Kafka's message columns
(``key, value, topic, partition, offset, timestamp, timestampType, headers``), in both
cases with the message schema declared up front.  Framing, validation and conversion
are native expressions; message bodies are decoded in Arrow batches on the executors
(see :mod:`spanscape.sources.avro_arrow`).  Nothing here shuffles, so the order within a
topic partition is kept from bytes to record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscape.operators.records import span_reject_reason, to_records
from spanscape.schemas import MESSAGE_SCHEMA, SPAN_AVRO, SPAN_COLUMNS
from spanscape.session import stream_path
from spanscape.sources.avro_arrow import decode_bodies
from spanscape.sources.registry import (
    BAD_PAYLOAD,
    KNOWN,
    Registry,
    frame_schema_id,
    frame_status,
)

SPAN_TOPIC = "span-structure"


def read_span_topic(
    spark: SparkSession,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = SPAN_TOPIC,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """The span topic as a (streaming) DataFrame with the fixed message schema.

    With ``bootstrap_servers`` it subscribes to ``topic`` from the earliest offset of
    every partition, headers included; otherwise it reads message files under
    ``path``.  No shuffle and no ``minPartitions`` option, so the order within a topic
    partition is kept.
    """
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
            .option("failOnDataLoss", "true")
        )
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select([f.name for f in MESSAGE_SCHEMA.fields])
    if path is None:
        raise ValueError("give a message folder or Kafka bootstrap servers")
    if streaming:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(path))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def decode_messages(messages: DataFrame, registry: Registry, keep: list[str] | None = None) -> DataFrame:
    """``keep`` message columns plus ``schema_id``, the decoded ``span`` struct and a ``reason``.

    ``reason`` is null for a message that becomes a record, else the first of
    null_value, bad_frame, unknown_schema or bad_payload (name and time checks come
    later, in :func:`classify_messages`).  ``keep`` defaults to partition and offset.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    kept = [c for c in keep if c not in ("schema_id", "value")]
    framed = messages.select(*kept, "value", frame_schema_id(F.col("value")).alias("schema_id"))
    joined = framed.join(registry.steps(SPAN_AVRO), "schema_id", "left").withColumn(
        "__status", frame_status(F.col("value"), F.col("known"))
    )
    decoded = decode_bodies(joined.select(*kept, "schema_id", "__status", "value", "steps"), SPAN_AVRO, out="span")
    return decoded.withColumn(
        "reason",
        F.when(F.col("__status") != F.lit(KNOWN), F.col("__status")).when(~F.col("span_ok"), F.lit(BAD_PAYLOAD)),
    ).drop("__status")


def _span_fields(decoded: DataFrame, keep: list[str]) -> DataFrame:
    return decoded.select(*keep, *[F.col(f"span.{c}").alias(c) for c in SPAN_COLUMNS])


def decode_spans(messages: DataFrame, registry: Registry) -> DataFrame:
    """Typed spans of every decodable message, with partition, offset and schema_id.

    Names and times are not validated here; redelivered copies give one row each.
    """
    decoded = decode_messages(messages, registry).where(F.col("reason").isNull())
    return _span_fields(decoded, ["partition", "offset", "schema_id"])


def classify_messages(messages: DataFrame, registry: Registry, keep: list[str] | None = None) -> DataFrame:
    """Decoded spans with the final ``reason`` (decode or conversion), one row per message.

    ``keep`` names message columns to carry along (default partition and offset).
    """
    keep = keep if keep is not None else ["partition", "offset"]
    decoded = decode_messages(messages, registry, keep)
    spans = _span_fields(decoded, keep + ["reason"])
    return spans.withColumn(
        "reason", F.coalesce(F.col("reason"), span_reject_reason())
    )


def message_rejects(messages: DataFrame, registry: Registry) -> DataFrame:
    """The quarantine of the topic: partition, offset and first failing reason."""
    return classify_messages(messages, registry).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason"
    )


def records_from_messages(messages: DataFrame, registry: Registry, keep: list[str] | None = None) -> DataFrame:
    """Landscape records of all convertible messages, tagged with ``keep`` columns."""
    keep = keep if keep is not None else ["partition", "offset"]
    classified = classify_messages(messages, registry, keep)
    return to_records(classified.where(F.col("reason").isNull()), keep)


def messages_with_outcome(messages: DataFrame, registry: Registry, keep: list[str] | None = None) -> DataFrame:
    """Every message once, as either a record (reason null) or a reject (reason set).

    Columns: ``keep``, the record columns (null for rejects) and ``reason``.  One pass
    over the input serves both the record output and the quarantine.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    classified = classify_messages(messages, registry, keep)
    records = to_records(classified, keep + ["reason"])
    ok = F.col("reason").isNull()
    return records.select(
        *keep,
        *[F.when(ok, F.col(c)).alias(c) for c in records.columns if c not in keep and c != "reason"],
        "reason",
    )


def converted_events(messages: DataFrame, registry: Registry) -> DataFrame:
    """partition, offset and message ``timestamp`` of every message that becomes a record."""
    renamed = messages.withColumnRenamed("timestamp", "message_time")
    classified = classify_messages(renamed, registry, keep=["partition", "offset", "message_time"])
    return classified.where(F.col("reason").isNull()).select(
        "partition", "offset", F.col("message_time").alias("timestamp")
    )
