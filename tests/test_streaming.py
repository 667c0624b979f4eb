"""Streaming services: any batching and any restart give the batch result, once."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import data_dir
from helpers import diff, spark_rows
from spanscape.sources.registry import Registry
from spanscape.operators.records import require_valid_spans, span_reject_reason
from spanscape.plans import jobs, services, tables
from spanscape.sources.topic import converted_events, records_from_messages
from spanscape.streaming import files, service, structure, throughput
from spanscape.streaming.sinks import read_batches
from spanscape.operators.throughput import message_blocks
from spanscape.schemas import RECORD_SCHEMA, SPAN_SCHEMA


def _split_messages(folder: str, out: str, parts: int) -> list[str]:
    """Write the topic as ``parts`` files, each an offset range of every partition."""
    table = pq.read_table(f"{folder}/span_messages.parquet").sort_by([("partition", "ascending"), ("offset", "ascending")])
    df = table.to_pandas()
    df["rank"] = df.groupby("partition").cumcount()
    df["part"] = (df["rank"] * parts // df.groupby("partition")["rank"].transform("size")).astype(int)
    os.makedirs(out, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = df[df["part"] == i].drop(columns=["rank", "part"])
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], inbox: str, upto: int) -> None:
    os.makedirs(inbox, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_reconstruct_stream_survives_restarts(spark, scratch):
    folder = data_dir("sf0.01")
    paths = _split_messages(folder, os.path.join(scratch, "all"), 5)
    inbox = os.path.join(scratch, "inbox")
    registry = tables.registry(spark, folder)
    layout = service.ServiceLayout(os.path.join(scratch, "service"))
    for upto in (2, 2, 5):  # a restart with nothing new, then the rest
        _stage(paths, inbox, upto)
        stream = files.read_message_files_stream(spark, inbox, max_files_per_trigger=1)
        service.run_to_end(service.start_reconstruction(spark, stream, registry, layout))
    got = spark_rows(service.read_output(spark, layout).select("key", "value"))
    want = spark_rows(jobs.reconstruct_backfill_job(spark, folder))
    assert got == want, diff(got, want)
    rejects = spark_rows(service.read_quarantine(spark, layout))
    assert rejects == spark_rows(jobs.message_rejects_job(spark, folder))
    metrics = service.read_metrics(spark, layout).collect()
    assert len({m.batch_id for m in metrics}) == len(metrics) >= 5
    assert sum(m.records for m in metrics) == sum(want.values())


def test_schemas_registered_between_batches_are_used(spark, scratch):
    folder = data_dir("sf0.01")
    paths = _split_messages(folder, os.path.join(scratch, "all"), 2)
    inbox, table = os.path.join(scratch, "inbox"), os.path.join(scratch, "registry")
    known = spark.read.parquet(f"{folder}/writer_schemas.parquet")
    known.where("schema_id <> 3").write.parquet(f"{table}/a")
    layout = service.ServiceLayout(os.path.join(scratch, "service"))
    _stage(paths, inbox, 1)
    stream = files.read_message_files_stream(spark, inbox, max_files_per_trigger=1)
    reads = []

    def registry():
        if reads:  # a producer registers its schema after the first batch
            known.where("schema_id = 3").write.mode("ignore").parquet(f"{table}/b")
        reads.append(1)
        return Registry.from_table(spark.read.option("recursiveFileLookup", "true").parquet(table))

    _stage(paths, inbox, 2)
    service.run_to_end(service.start_reconstruction(spark, stream, registry, layout))
    want = jobs.message_rejects_job(spark, folder)
    extra = service.read_quarantine(spark, layout).exceptAll(want)
    assert len(reads) == 2
    assert {r.reason for r in extra.collect()} <= {"unknown_schema"}
    second = spark.read.parquet(paths[1]).select("partition", "offset")
    assert extra.join(second, ["partition", "offset"]).count() == 0


def test_strict_stream_stops_on_the_first_bad_message(spark, scratch):
    folder = data_dir("sf0.01")
    stream = files.read_message_files_stream(spark, f"{folder}/span_messages.parquet")
    layout = service.ServiceLayout(os.path.join(scratch, "strict"))
    query = service.start_reconstruction(spark, stream, tables.registry(spark, folder), layout, strict=True)
    reasons = "null_value|bad_frame|unknown_schema|bad_payload|short_name|time_overflow"
    with pytest.raises(Exception, match=rf"rejected message \(({reasons})\) at partition \d+"):
        service.run_to_end(query)
    assert service.read_output(spark, layout).count() == 0


def test_strict_validation_fails_even_when_only_counting(spark):
    with pytest.raises(Exception, match="invalid span"):
        jobs.validate_spans_strict_job(spark, data_dir("sf0.01")).select("spanId").count()


def test_strict_validation_passes_clean_spans(spark):
    spans = tables.span_files(spark, data_dir("sf0.01"))
    valid = spans.where(span_reject_reason().isNull())
    assert require_valid_spans(valid).count() == valid.count()


def test_structure_and_blocks_streams_match_batch(spark, scratch):
    folder = data_dir("sf0.01")
    paths = _split_messages(folder, os.path.join(scratch, "all"), 4)
    inbox = os.path.join(scratch, "inbox")
    registry = tables.registry(spark, folder)
    root = os.path.join(scratch, "out")
    for upto in (1, 3, 4):
        _stage(paths, inbox, upto)
        msgs = files.read_message_files_stream(spark, inbox, max_files_per_trigger=1)
        records = records_from_messages(msgs, registry)
        service.run_to_end(structure.start_structure_updates(records, f"{root}/changes", f"{root}/cp1", compact_every=2))
        service.run_to_end(structure.start_first_seen(records, f"{root}/keys", f"{root}/cp2"))
        events = converted_events(msgs, registry)
        service.run_to_end(throughput.start_message_blocks(events, f"{root}/blocks", f"{root}/cp3", n=50))
    batch = jobs.landscape_structure_job(spark, folder)
    assert spark_rows(structure.current_structure(spark, f"{root}/changes")) == spark_rows(batch)
    assert len(os.listdir(f"{root}/changes_compacted")) >= 2
    keys = structure.read_first_seen(spark, f"{root}/keys")
    assert spark_rows(keys) == spark_rows(batch.drop("spans", "first_ms", "last_ms"))
    want_blocks = spark_rows(message_blocks(jobs.converted_events_job(spark, folder), 50))
    got_blocks = spark_rows(throughput.read_blocks(spark, f"{root}/blocks", 50))
    assert got_blocks == want_blocks, diff(got_blocks, want_blocks)


def test_convert_span_files_with_restart(spark, scratch):
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/span_files.parquet")
    inbox = os.path.join(scratch, "spans")
    os.makedirs(inbox)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    root = os.path.join(scratch, "conv")
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(inbox, f"f{i}.parquet"))
        stream = files.read_span_files_stream(spark, inbox, max_files_per_trigger=1)
        service.run_to_end(files.convert_span_files(stream, f"{root}/records", f"{root}/quarantine", f"{root}/cp"))
    got = spark_rows(read_batches(spark, f"{root}/records", RECORD_SCHEMA))
    want = spark_rows(jobs.spans_to_records_job(spark, folder))
    assert got == want, diff(got, want)
    schema = T.StructType([*SPAN_SCHEMA.fields, T.StructField("reason", T.StringType())])
    quarantined = read_batches(spark, f"{root}/quarantine", schema)
    assert spark_rows(quarantined) == spark_rows(jobs.validate_spans_job(spark, folder))


def test_stream_jobs_equal_their_batch_forms(spark):
    folder = data_dir("sf0.001")
    assert spark_rows(services.reconstruct_stream_job(spark, folder)) == spark_rows(jobs.reconstruct_backfill_job(spark, folder))
    assert spark_rows(services.read_span_topic_job(spark, folder)) == spark_rows(tables.span_messages(spark, folder))
    assert spark_rows(services.archive_span_topic_job(spark, folder)) == spark_rows(jobs.decode_spans_job(spark, folder))
    assert spark_rows(services.replay_span_files_job(spark, folder)) == spark_rows(jobs.encode_records_job(spark, folder))
    resumed = services.resume_from_committed_offsets_job(spark, folder)
    assert resumed.where(F.col("value").isNull()).count() == 0


def test_service_entry_point_from_names(spark, scratch):
    folder = data_dir("sf0.001")
    query = service.run_reconstruction_service(
        spark,
        span_topic="span-structure",
        registry_table=f"{folder}/writer_schemas.parquet",
        root=os.path.join(scratch, "svc"),
        messages_path=f"{folder}/span_messages.parquet",
        commit_group="landscape-reconstructor",
        available_now=True,
    )
    service.run_to_end(query)
    layout = service.ServiceLayout(os.path.join(scratch, "svc"))
    assert spark_rows(service.read_output(spark, layout).select("key", "value")) == spark_rows(
        jobs.reconstruct_backfill_job(spark, folder)
    )
    commits = service.read_commits(spark, layout)
    ends = tables.span_messages(spark, folder).groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    joined = commits.join(ends, "partition")
    assert joined.where(F.col("committed_offset") != F.col("end")).count() == 0
    assert commits.count() == ends.count()


def test_blocks_stream_rejects_out_of_order_partitions(spark, scratch):
    # Made-up events: the second file holds offsets below those already counted.
    inbox = os.path.join(scratch, "events")
    os.makedirs(inbox)
    base = dt.datetime(2026, 12, 1)
    rows = [(0, o, base + dt.timedelta(milliseconds=o)) for o in range(10, 20)]
    late = [(0, o, base + dt.timedelta(milliseconds=o)) for o in range(0, 5)]
    schema = "partition int, offset long, timestamp timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(inbox, "a"))
    root = os.path.join(scratch, "blocks")

    def run():
        events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(inbox, "*"))
        service.run_to_end(throughput.start_message_blocks(events, f"{root}/out", f"{root}/cp", n=3))

    run()
    assert throughput.read_blocks(spark, f"{root}/out", 3).count() == 3
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(inbox, "b"))
    with pytest.raises(Exception, match="arrived after"):
        run()


def test_a_new_checkpoint_adds_to_the_same_output(spark, scratch):
    """Batches are numbered from 0 again, but replace nothing that an earlier service wrote."""
    folder = data_dir("odd")
    registry, first = tables.registry(spark, folder), service.ServiceLayout(scratch)
    for layout in (first, service.ServiceLayout(scratch, "other_checkpoint")):
        stream = files.read_message_files_stream(spark, f"{folder}/span_messages.parquet")
        service.run_to_end(service.start_reconstruction(spark, stream, registry, layout, commit_group="g"))
    once = spark_rows(jobs.reconstruct_backfill_job(spark, folder))
    assert spark_rows(service.read_output(spark, first).select("key", "value")) == once + once
    partitions = tables.span_messages(spark, folder).select("partition").distinct().count()
    assert service.read_commits(spark, first).count() == 2 * partitions
    assert service.read_metrics(spark, first).select("run").distinct().count() == 2
