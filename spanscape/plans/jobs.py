"""Batch jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

These are the ready-made entry points of the package.  Each reads only the tables it
needs, with declared schemas, and expresses its work as DataFrame plans.  Nothing is
collected to the driver except the schema registry (one row per schema version).  Jobs
that need an expensive input twice write it once under ``spark.checkpoint.dir`` and read
the written table, and jobs with a quarantine write records and rejects in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscape.functions.hashing import with_kafka_partition
from spanscape.functions.names import class_name, method_name, operation_parts, package_name
from spanscape.functions.time import span_millis
from spanscape.operators import layout, offsets, periods, quality, renames, structure, summaries, throughput
from spanscape.operators.records import (
    key_by_token,
    require_valid_spans,
    spans_to_records,
    validate_spans,
)
from spanscape.plans import outputs, tables
from spanscape.schemas import RECORD_COLUMNS, RECORD_SCHEMA_ID, SERVICE_GROUP, SPAN_SCHEMA_ID
from spanscape.sources import messages as wire
from spanscape.sources import registry as reg
from spanscape.session import materialize, work_dir
from spanscape.sources import samples, topic
from spanscape.sources.messages import classified_records

# Partition count of the record topic, for routing when none is given.
RECORD_TOPIC_PARTITIONS = 8
# The release that reports compare by default: 2026-12-04, 00:00 UTC.
RELEASE_MS = 1_796_342_400_000


# --- typed span files ------------------------------------------------------------


def spans_to_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landscape record per valid typed span, repeats kept."""
    return spans_to_records(tables.span_files(spark, data_dir))


def validate_spans_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed spans that cannot be converted, unchanged, with the first reason.

    The quarantine is written to ``out`` (a new folder under the checkpoint root by
    default) and returned as written.
    """
    rejects = validate_spans(tables.span_files(spark, data_dir))
    return outputs.write_table(rejects, out or work_dir(spark, "span_quarantine"))


def validate_spans_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span files unchanged, or a failed job naming the reason of an invalid span."""
    return require_valid_spans(tables.span_files(spark, data_dir))


def epoch_millis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each span's seconds and nanosecond adjustment with the exact epoch milliseconds."""
    spans = tables.span_files(spark, data_dir)
    return spans.select(
        "spanId",
        F.col("timestamp.seconds").alias("seconds"),
        F.col("timestamp.nanoAdjust").alias("nanoAdjust"),
        span_millis().alias("millis"),
    )


def _distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = tables.span_files(spark, data_dir)
    name = F.col("fullyQualifiedOperationName")
    return spans.where(name.isNotNull()).select(name.alias("name")).distinct()


def operation_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct operation name with its dot-separated parts."""
    return _distinct_names(spark, data_dir).select("name", operation_parts("name").alias("parts"))


def split_operation_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct operation name with package, class and method (null when too short)."""
    names = _distinct_names(spark, data_dir).withColumn("__parts", operation_parts("name"))
    return names.select(
        "name",
        package_name("__parts").alias("package"),
        class_name("__parts").alias("class"),
        method_name("__parts").alias("method"),
    )


def key_by_token_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted records keyed by the UTF-8 bytes of their landscape token."""
    return key_by_token(spans_to_records(tables.span_files(spark, data_dir)))


def encode_records_job(spark: SparkSession, data_dir: str, schema_id: int = RECORD_SCHEMA_ID) -> DataFrame:
    """Converted span-file records as (key, value) framed Avro record messages."""
    registry = tables.registry(spark, data_dir)
    writer = registry.writer_json(schema_id)
    return wire.encode_records(spans_to_records(tables.span_files(spark, data_dir)), schema_id, writer)


def encode_spans_job(spark: SparkSession, data_dir: str, schema_id: int = SPAN_SCHEMA_ID) -> DataFrame:
    """Complete typed spans as framed Avro span messages."""
    registry = tables.registry(spark, data_dir)
    return wire.encode_spans(tables.span_files(spark, data_dir), schema_id, registry.writer_json(schema_id))


# --- the span topic ----------------------------------------------------------------


def resolve_writer_schemas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: writer schema id, subject, version and frame status."""
    return reg.resolve_writer_schemas(tables.span_messages(spark, data_dir), tables.registry(spark, data_dir))


def decode_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spans of every decodable message, with partition, offset and schema id."""
    return topic.decode_spans(tables.span_messages(spark, data_dir), tables.registry(spark, data_dir))


def message_rejects_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Messages that cannot become records: partition, offset and first failing reason.

    The quarantine is written to ``out`` (a new folder under the checkpoint root by
    default) and returned as written.
    """
    rejects = topic.message_rejects(tables.span_messages(spark, data_dir), tables.registry(spark, data_dir))
    return outputs.write_table(rejects, out or work_dir(spark, "message_quarantine"))


def records_from_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landscape records of the topic, tagged with partition and offset of their message."""
    return topic.records_from_messages(tables.span_messages(spark, data_dir), tables.registry(spark, data_dir))


def busiest_token(records: DataFrame) -> DataFrame:
    """One-row frame with the token holding the most records (ties: smallest token)."""
    counts = records.groupBy("landscapeToken").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("landscapeToken")).limit(1).select("landscapeToken")


def landscape_records_for_token_job(spark: SparkSession, data_dir: str, token: str | None = None) -> DataFrame:
    """Records of one landscape token (exact match); by default the busiest landscape."""
    records = records_from_topic_job(spark, data_dir)
    if token is not None:
        return records.where(F.col("landscapeToken") == F.lit(token))
    # Finding the busiest landscape reads all records once more; write the decoded
    # records once instead of decoding twice.  The one-row token frame is broadcast,
    # so selecting its records needs no shuffle.
    records = materialize(records, "records_from_topic")
    chosen = records.join(F.broadcast(busiest_token(records)), "landscapeToken", "left_semi")
    return chosen.select(*records.columns)


def route_records_by_token_job(spark: SparkSession, data_dir: str, partitions: int = RECORD_TOPIC_PARTITIONS) -> DataFrame:
    """The record-topic partition a keyed producer picks for every converted record."""
    records = records_from_topic_job(spark, data_dir).select("partition", "offset", "landscapeToken")
    return with_kafka_partition(records, "landscapeToken", partitions)


def writer_schema_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC day and writer schema id (null for null values and bad frames)."""
    msgs = tables.span_messages(spark, data_dir)
    sid = F.when(F.col("value").isNotNull(), reg.frame_schema_id(F.col("value")))
    # Days since the epoch from the absolute instant, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("timestamp")) / F.lit(86_400_000_000)).cast("int"))
    return (
        msgs.select(day.alias("day"), sid.alias("schema_id"))
        .groupBy("day", "schema_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def reject_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per source table and reason: one small aggregation over both quarantines."""
    messages = topic.message_rejects(tables.span_messages(spark, data_dir), tables.registry(spark, data_dir))
    spans = validate_spans(tables.span_files(spark, data_dir))
    both = messages.select(F.lit("span_messages").alias("source"), "reason").unionByName(
        spans.select(F.lit("span_files").alias("source"), "reason")
    )
    return both.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def decode_record_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfilled record messages decoded again, as a downstream consumer reads them."""
    registry = tables.registry(spark, data_dir)
    backfill = reconstruct_backfill_job(spark, data_dir)
    return wire.decode_record_messages(backfill, registry)


def reconstruct_backfill_job(
    spark: SparkSession, data_dir: str, schema_id: int = RECORD_SCHEMA_ID, out: str | None = None
) -> DataFrame:
    """Convert the retained topic in one batch run into a folder of record messages.

    Each message is decoded and converted once: records (key, value) and rejected
    messages (partition, offset, reason) are written together to ``out``, split by
    outcome, and the record messages are returned as written.
    """
    registry = tables.registry(spark, data_dir)
    outcome = classified_records(tables.span_messages(spark, data_dir), registry, schema_id)
    target = out or work_dir(spark, "reconstruct_backfill")
    outputs.write_split(outcome, "reason", target)
    return outputs.read_side(spark, target, outputs.RECORDS, outcome, ["key", "value"])


# --- landscape structure -----------------------------------------------------------


def landscape_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct host, application, package, class and method per landscape."""
    return structure.landscape_structure(records_from_topic_job(spark, data_dir))


def landscape_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every landscape: distinct hosts, applications, packages, classes, methods."""
    return structure.landscape_summary(landscape_structure_job(spark, data_dir))


def approx_landscape_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct methods per landscape."""
    return structure.approx_landscape_size(records_from_topic_job(spark, data_dir))


def landscape_package_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application's package tree with the classes, methods and spans beneath every package."""
    return structure.package_tree(landscape_structure_job(spark, data_dir))


def compare_releases_job(spark: SparkSession, data_dir: str, release_ms: int = RELEASE_MS) -> DataFrame:
    """Methods added, removed or kept by a release (by default that of 2026-12-04, 00:00 UTC)."""
    return structure.compare_releases(records_from_topic_job(spark, data_dir), release_ms)


def structure_validity_job(spark: SparkSession, data_dir: str, gap_ms: int = periods.DAY_MS) -> DataFrame:
    """Periods in which each method was in use, split where it did not run for over a day."""
    return periods.structure_validity(records_from_topic_job(spark, data_dir), gap_ms)


def renamed_methods_job(
    spark: SparkSession, data_dir: str, release_ms: int = RELEASE_MS, threshold: float = 0.6
) -> DataFrame:
    """Methods that a release probably renamed or moved, with their new names."""
    # The join reads the comparison several times.
    changes = materialize(compare_releases_job(spark, data_dir, release_ms), "compare_releases")
    return renames.renamed_methods(changes, threshold)


def landscape_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many methods ran in each landscape each day, and how many of them the day before too."""
    return summaries.landscape_churn(records_from_topic_job(spark, data_dir))


def busiest_methods_job(
    spark: SparkSession, data_dir: str, k: int = 10, first_day: int | None = None, last_day: int | None = None
) -> DataFrame:
    """The methods that run most in each landscape, from a small summary of each day that is kept."""
    daily = materialize(summaries.daily_methods(records_from_topic_job(spark, data_dir)), "daily_methods")
    return summaries.busiest_methods(daily, k, first_day, last_day)


# --- throughput --------------------------------------------------------------------


def converted_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset and message time of every message the service converts."""
    return topic.converted_events(tables.span_messages(spark, data_dir), tables.registry(spark, data_dir))


def throughput_blocks_job(spark: SparkSession, data_dir: str, n: int = throughput.DEFAULT_BLOCK) -> DataFrame:
    """Full count windows of n converted messages per partition, with elapsed message time.

    Numbering reads the events twice (bucket counts, then the rows), so the decoded
    events (three numbers per message) are written once instead of decoded twice.
    """
    events = materialize(converted_events_job(spark, data_dir), "converted_events")
    return throughput.message_blocks(events, n)


def throughput_blocks_by_token_job(spark: SparkSession, data_dir: str, n: int = throughput.DEFAULT_BLOCK) -> DataFrame:
    """Full count windows of n records per landscape, with elapsed span time."""
    records = records_from_topic_job(spark, data_dir).select("landscapeToken", "timestamp", "partition", "offset")
    return throughput.token_blocks(materialize(records, "token_events"), n)


# --- consumer offsets --------------------------------------------------------------


def current_committed_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's latest committed offset per topic partition."""
    return offsets.current_committed_offsets(tables.consumer_offsets(spark, data_dir))


def consumer_lag_job(spark: SparkSession, data_dir: str, group: str = SERVICE_GROUP) -> DataFrame:
    """How far the service's consumer group is behind the end of each topic partition."""
    return offsets.consumer_lag(tables.span_messages(spark, data_dir), tables.consumer_offsets(spark, data_dir), group)


def commit_delay_job(spark: SparkSession, data_dir: str, group: str = SERVICE_GROUP) -> DataFrame:
    """How long each message of the topic waited until the group had committed it."""
    return offsets.commit_delay(tables.span_messages(spark, data_dir), tables.consumer_offsets(spark, data_dir), group)


# --- record samples ----------------------------------------------------------------


def load_record_samples_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed records parsed from the JSON samples, with sample_id and source.

    Parsed records and the quarantine of unparsable rows (sample_id, source, reason) are
    written together to ``out``, split by outcome; the records are returned as written.
    """
    parsed = samples.parse_record_samples(tables.record_samples(spark, data_dir))
    target = out or work_dir(spark, "record_samples")
    outputs.write_split(parsed, "reason", target)
    return outputs.read_side(spark, target, outputs.RECORDS, parsed, [c for c in parsed.columns if c != "reason"])


def republish_record_samples_job(
    spark: SparkSession, data_dir: str, schema_id: int = RECORD_SCHEMA_ID, out: str | None = None
) -> DataFrame:
    """The parsed samples as keyed, framed record messages, appended to a message folder."""
    registry = tables.registry(spark, data_dir)
    parsed = samples.load_record_samples(tables.record_samples(spark, data_dir)).select(*RECORD_COLUMNS)
    messages = wire.encode_records(parsed, schema_id, registry.writer_json(schema_id))
    target = out or work_dir(spark, "republished_samples")
    wire.publish_messages(messages, path=target)
    return spark.read.schema(messages.schema).parquet(target)


# --- grouped storage ---------------------------------------------------------------


def write_records_by_token_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the topic's records grouped by landscape token and read the whole folder back."""
    target = out or work_dir(spark, "write_records_by_token")
    records = records_from_topic_job(spark, data_dir)
    layout.write_records_by_token(records, target)
    return layout.read_records_by_token(spark, target, records.schema).select("partition", "offset", *RECORD_COLUMNS)


# --- delivery quality --------------------------------------------------------------


def redelivered_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, distinct payloads and byte-identical redeliveries."""
    return quality.redelivered_messages(tables.span_messages(spark, data_dir))


def _records_with_message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables.span_messages(spark, data_dir).withColumnRenamed("timestamp", "message_time")
    return topic.records_from_messages(msgs, tables.registry(spark, data_dir), keep=["message_time"])


def span_arrival_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landscape: delay from span start to message time, with counts of late spans."""
    return quality.arrival_delay(_records_with_message_time(spark, data_dir))


def arrival_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99% delay of each landscape and day, from a small summary of each day that is kept."""
    daily = materialize(summaries.daily_delays(_records_with_message_time(spark, data_dir)), "daily_delays")
    return summaries.delays_by_day(daily)


def reconcile_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans that the topic and the span files hold unequally often."""
    return quality.reconcile_spans(decode_spans_job(spark, data_dir), tables.span_files(spark, data_dir))
