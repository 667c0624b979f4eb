"""Inputs at the edge of what the jobs promise: odd text, overflow, new partitions, no rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from spanscape.operators.layout import read_records_by_token, write_records_by_token
from spanscape.operators.offsets import from_start_offsets
from spanscape.operators.quality import arrival_delay, redelivered_messages
from spanscape.operators.structure import approx_landscape_size
from spanscape.operators.throughput import token_blocks
from spanscape.schemas import RECORD_SCHEMA
from spanscape.sources.samples import load_record_samples, sample_rejects


def test_partitions_without_a_start_offset_are_read_whole(spark):
    messages = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(5)], "topic string, partition int, offset long")
    starts = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, start_offset long")
    got = sorted((r.partition, r.offset) for r in from_start_offsets(messages, starts).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]


def test_a_sample_is_one_object_and_nothing_else(spark):
    record = {
        "landscapeToken": "t", "timestamp": "5", "hashCode": "h", "node": {"ipAddress": "i", "hostName": "n"},
        "application": {"name": "a", "pid": "1", "language": "java"}, "package$": "p", "class$": "c", "method": "m",
    }
    good = json.dumps(record)
    bad = [good + " trailing", good + good, good + "]", good + "}", good + ", 1", good + '], "x": [1', "", None]
    rows = [(0, "f", good), (1, "f", f"\n {good} ")] + [(i, "f", text) for i, text in enumerate(bad, 2)]
    table = spark.createDataFrame(rows, "sample_id long, source string, record_json string")
    assert {r.sample_id for r in load_record_samples(table).collect()} == {0, 1}
    assert {r.sample_id for r in sample_rejects(table).collect()} == set(range(2, len(rows)))


def records(spark, rows):
    """Made-up records of (token, timestamp, method)."""
    full = [(t, ms, ("i", "n"), ("a", "1", "java"), "p", "C", m, "h") for t, ms, m in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA)


def test_small_landscapes_are_estimated_within_a_tenth(spark):
    sizes = spark.range(30_000).select(
        F.col("id").cast("string").alias("landscapeToken"), F.explode(F.sequence(F.lit(0), F.col("id") % 9)).alias("i")
    )
    one = records(spark, [("x", 1, "m")]).drop("landscapeToken", "method")
    table = sizes.crossJoin(F.broadcast(one)).withColumn("method", F.concat(F.lit("m"), "i"))
    off = approx_landscape_size(table).filter(
        F.abs(F.col("methods_estimate") - F.col("landscapeToken").cast("long") % 9 - 1) > 0.1 * (F.col("landscapeToken").cast("long") % 9 + 1)
    )
    assert off.count() == 0


def test_times_far_from_each_other_do_not_fail(spark):
    table = records(spark, [("t", -(2**63), "a"), ("t", 2**63 - 1, "b")])
    late = arrival_delay(table.withColumn("message_time", F.lit(datetime(2026, 12, 1, tzinfo=timezone.utc)))).first()
    assert late.spans == 2
    placed = table.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    assert [r.elapsed_ms for r in token_blocks(placed, 2).collect()] == [None]


def test_copies_need_equal_keys_and_values(spark):
    rows = [(None, b"v"), (None, b"v"), (b"", b"v"), (b"a", b"bc"), (b"ab", b"c"), (b"k", None), (b"k", None)]
    table = spark.createDataFrame([("t", 0, *map(lambda x: None if x is None else bytearray(x), r)) for r in rows], "topic string, partition int, key binary, value binary")
    found = redelivered_messages(table).first()
    assert (found.messages, found.distinct_payloads, found.redelivered) == (7, 6, 1)


def test_no_records_by_token(spark, scratch):
    nothing = records(spark, [("t", 1, "m")]).limit(0)
    write_records_by_token(nothing, f"{scratch}/by_token")
    assert read_records_by_token(spark, f"{scratch}/by_token", nothing.schema).count() == 0
