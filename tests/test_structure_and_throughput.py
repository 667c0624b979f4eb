"""Landscape structure, summaries, sketches and count-window blocks against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from helpers import diff, plain, spark_rows
from spanscape.operators.throughput import message_blocks, token_blocks
from spanscape.plans import jobs, services, tables
from spanscape.schemas import RECORD_COLUMNS
from spanscape.streaming.throughput import processing_time_per_thousand
from spanscape.sources import topic


def _records(path):
    out = []
    for m, _, reason, span in brute.topic_outcomes(path):
        if reason is None:
            out.append((m, brute.to_record(span)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_structure_and_summary(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(list)
    for _, r in _records(path):
        key = (r[0], r[2][0], r[2][1], r[3][0], r[3][1], r[3][2], r[4], r[5], r[6])
        groups[key].append(r[1])
    want = Counter(k + (len(v), min(v), max(v)) for k, v in groups.items())
    got = spark_rows(jobs.landscape_structure_job(spark, path))
    assert got == want, diff(got, want)

    per_token = defaultdict(list)
    for k, v in groups.items():
        per_token[k[0]].append((k, v))
    want_summary = Counter()
    for token, items in per_token.items():
        keys = [k for k, _ in items]
        want_summary[(
            token,
            len({k[1:3] for k in keys}),
            len({k[1:6] for k in keys}),
            len({k[1:7] for k in keys}),
            len({k[1:8] for k in keys}),
            len(keys),
            sum(len(v) for _, v in items),
            min(min(v) for _, v in items),
            max(max(v) for _, v in items),
        )] += 1
    got_summary = spark_rows(jobs.landscape_summary_job(spark, path))
    assert got_summary == want_summary, diff(got_summary, want_summary)

    exact = {t: len(items) for t, items in per_token.items()}
    for token, estimate in spark_rows(jobs.approx_landscape_size_job(spark, path)):
        assert abs(estimate - exact[token]) <= 0.1 * exact[token]


def _blocks(groups, n, first_last):
    out = []
    for key, events in groups.items():
        for b in range(len(events) // n):
            chunk = events[b * n : (b + 1) * n]
            out.append((key, b, n, *first_last(chunk[0], chunk[-1])))
    return Counter(out)


@pytest.mark.parametrize("n", [1, 7, 100])
def test_message_blocks(spark, n):
    path = data_dir("sf0.01")
    groups = defaultdict(list)
    for m, _ in _records(path):
        groups[m["partition"]].append(m)
    for k in groups:
        groups[k].sort(key=lambda m: m["offset"])

    def micros(m):
        return int(m["timestamp"].timestamp() * 1_000_000)

    def first_last(a, b):
        return (a["offset"], b["offset"], (micros(b) - micros(a)) // 1000)

    want = _blocks(groups, n, first_last)
    events = topic.converted_events(tables.span_messages(spark, path), tables.registry(spark, path))
    got = spark_rows(message_blocks(events, n, offset_bucket=97))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("n", [1, 50])
def test_token_blocks(spark, n):
    path = data_dir("sf0.01")
    groups = defaultdict(list)
    for m, r in _records(path):
        groups[r[0]].append((r[1], m["partition"], m["offset"]))
    for k in groups:
        groups[k].sort()
    want = _blocks(groups, n, lambda a, b: (a[0], b[0], b[0] - a[0]))
    records = jobs.records_from_topic_job(spark, path)
    got = spark_rows(token_blocks(records, n, time_bucket_ms=3_600_000))
    assert got == want, diff(got, want)


def test_one_token_at_one_millisecond_uses_several_buckets(spark):
    """Made-up records that all start at the same time."""
    rows = [("t", 0, p, o) for p in (0, 1) for o in range(500)]
    records = spark.createDataFrame(rows, "landscapeToken string, timestamp long, partition int, offset long")
    got = sorted(tuple(r) for r in token_blocks(records, 70, offset_bucket=37).collect())
    assert got == [("t", b, 70, 0, 0, 0) for b in range(1000 // 70)]


def test_count_window_example(spark):
    # Three events per block, one partition, times 0, 10, 25, 100, 130, 190, 500 ms.
    base = dt.datetime(2026, 12, 1)
    rows = [(0, i, base + dt.timedelta(milliseconds=t)) for i, t in enumerate([0, 10, 25, 100, 130, 190, 500])]
    events = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    got = sorted(tuple(r) for r in message_blocks(events, 3).collect())
    assert got == [(0, 0, 3, 0, 2, 25), (0, 1, 3, 3, 5, 90)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redelivered_messages(spark, folder):
    path = data_dir(folder)
    per = defaultdict(lambda: [0, set(), 0])
    for m in brute.read(path, "span_messages"):
        slot = per[(m["topic"], m["partition"])]
        slot[0] += 1
        if m["value"] is None:
            slot[2] += 1
        else:
            slot[1].add((m["key"], m["value"]))
    want = Counter((t, p, n, len(payloads) + nulls, n - nulls - len(payloads)) for (t, p), (n, payloads, nulls) in per.items())
    got = spark_rows(jobs.redelivered_messages_job(spark, path))
    assert got == want, diff(got, want)


def test_span_arrival_delay(spark):
    path = data_dir("sf0.01")
    per = defaultdict(list)
    for m, _, reason, span in brute.topic_outcomes(path):
        if reason is None:
            rec = brute.to_record(span)
            micros = int(m["timestamp"].timestamp() * 1_000_000)
            per[rec[0]].append((micros - rec[1] * 1000) // 1000)
    want = Counter(
        (t, len(d), min(d), max(d), sum(x > 60_000 for x in d), sum(x > 3_600_000 for x in d), sum(x > 86_400_000 for x in d))
        for t, d in per.items()
    )
    got = spark_rows(jobs.span_arrival_delay_job(spark, path))
    assert got == want, diff(got, want)


def test_processing_time_interpolates_inside_batches(spark):
    # Made-up per-batch metrics: 1,500 records in 0-1,500 ms, then 1,500 in 2,000-3,500 ms.
    metrics = spark.createDataFrame(
        [(0, 1500, 0, 0, 1500), (1, 1500, 0, 2000, 3500), (2, 0, 3, 3600, 3700)],
        "batch_id long, records long, rejects long, started_ms long, finished_ms long",
    )
    got = sorted(tuple(r) for r in processing_time_per_thousand(metrics).collect())
    assert got == [(0, 1000, 999), (1, 1000, 1499), (2, 1000, 999)]


def test_busiest_landscape_records(spark):
    path = data_dir("sf0.01")
    counts = Counter()
    rows = []
    for m, r in _records(path):
        counts[r[0]] += 1
        rows.append((m, r))
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    want = Counter(plain((m["partition"], m["offset"], *r)) for m, r in rows if r[0] == top)
    got = spark_rows(jobs.landscape_records_for_token_job(spark, path).select("partition", "offset", *RECORD_COLUMNS))
    assert got == want, diff(got, want)
    assert jobs.landscape_records_for_token_job(spark, path, "no such token").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resume_converts_exactly_what_remains(spark, folder):
    path = data_dir(folder)
    commits = [c for c in brute.read(path, "consumer_offsets") if c["group_id"] == "landscape-reconstructor"]
    latest = {}
    for c in commits:
        key = (c["topic"], c["partition"])
        rank = (c["commit_time"], c["committed_offset"])
        if key not in latest or rank > latest[key]:
            latest[key] = rank
    extent = {}
    for m in brute.read(path, "span_messages"):
        lo, hi = extent.get((m["topic"], m["partition"]), (m["offset"], m["offset"]))
        extent[(m["topic"], m["partition"])] = (min(lo, m["offset"]), max(hi, m["offset"]))
    start = {}
    for key, (lo, hi) in extent.items():
        c = latest.get(key, (None, None))[1]
        start[key] = c if c is not None and lo <= c <= hi + 1 else lo
    want = Counter(
        (m["partition"], m["offset"])
        for m, _, reason, _ in brute.topic_outcomes(path)
        if reason is None and m["offset"] >= start[(m["topic"], m["partition"])]
    )
    resumed = services.resume_from_committed_offsets_job(spark, path)
    got = Counter((r.partition, r.offset) for r in resumed.select("partition", "offset").collect())
    assert got == want, diff(got, want)
