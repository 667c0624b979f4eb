"""When applications and methods are in use, compared with plain loops over the records."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from helpers import duckdb_rows, spark_rows
from spanscape.operators.offsets import COMMIT_DELAY_SQL, commit_delay
from spanscape.operators.periods import busy_buckets, periods
from spanscape.operators.structure import STRUCTURE_KEY, structure_rows
from spanscape.plans import jobs, services, tables
from spanscape.sources.topic import records_from_messages
from spanscape.streaming import files, service, usage

FOLDERS = ["sf0.01", "odd"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(column: str) -> str:
    return f"unix_micros({column}) AS {column}"


def records_with_times(spark, path):
    messages = tables.span_messages(spark, path).selectExpr("*", "unix_micros(timestamp) AS sent").drop("timestamp")
    found = records_from_messages(messages, tables.registry(spark, path), keep=["partition", "offset", "sent"])
    return found.selectExpr("partition", "offset", "sent", "landscapeToken", "application.name", "timestamp").collect()


def runs(times: list[int], gap: int) -> list[list[int]]:
    """Sorted times, split where the next one is more than ``gap`` later."""
    found: list[list[int]] = []
    for at in sorted(times):
        if found and at - found[-1][-1] <= gap:
            found[-1].append(at)
        else:
            found.append([at])
    return found


def wanted_silences(spark, path, limit_ms) -> Counter:
    heard = defaultdict(list)
    for r in records_with_times(spark, path):
        heard[r.landscapeToken, r.name].append(r.sent)
    now, limit = tables.span_messages(spark, path).selectExpr("max(unix_micros(timestamp))").first()[0], limit_ms * 1000
    want = Counter()
    for app, times in heard.items():
        split = runs(times, limit - 1)
        want.update((*app, a[-1], b[0]) for a, b in zip(split, split[1:]))
        if now - split[-1][-1] >= limit:
            want[*app, split[-1][-1], None] += 1
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_silent_applications_equal_python(spark, folder):
    path = data_dir(folder)
    found = services.silent_applications_stream_job(spark, path)
    found = found.selectExpr("landscapeToken", "appName", micros("silent_since"), micros("back_at"))
    want = wanted_silences(spark, path, usage.HOUR_MS)
    assert spark_rows(found) == want
    assert any(row[3] is None for row in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions_and_late_spans_equal_python(spark, folder, scratch):
    path = data_dir(folder)
    stream = files.read_message_files_stream(spark, f"{path}/span_messages.parquet")
    service.run_to_end(usage.start_usage(stream, tables.registry(spark, path), scratch))
    on_time, late = defaultdict(list), Counter()
    for r in records_with_times(spark, path):
        if r.sent // 1000 - r.timestamp > usage.HOUR_MS:
            late[r.partition, r.offset, r.landscapeToken, r.name, r.timestamp] += 1
        else:
            on_time[r.landscapeToken, r.name].append(r.timestamp)
    want = Counter((*app, s[0], s[-1], len(s)) for app, times in on_time.items() for s in runs(times, usage.IDLE_MS))
    assert spark_rows(usage.usage_sessions(spark, scratch)) == want
    assert spark_rows(usage.late_spans(spark, scratch)) == late and late


def test_usage_is_the_same_for_any_batching_and_restarts(spark, scratch):
    """Batches that come in backwards order, with a restart after each and compaction in between."""
    path = data_dir("sf0.01")
    registry, topic = tables.registry(spark, path), tables.span_messages(spark, path)
    days = [r[0] for r in topic.selectExpr("date(timestamp) d").distinct().orderBy("d", ascending=False).collect()]
    stream = files.read_message_files_stream(spark, f"{scratch}/topic/*")
    for day in days:
        topic.where(topic.timestamp.cast("date") == day).coalesce(1).write.parquet(f"{scratch}/topic/{day}")
        service.run_to_end(usage.start_usage(stream, registry, f"{scratch}/used", compact_every=3))
        service.run_to_end(usage.start_heard(stream, registry, f"{scratch}/heard", compact_every=3))
    assert spark_rows(usage.usage_sessions(spark, f"{scratch}/used")) == spark_rows(
        services.usage_sessions_stream_job(spark, path)
    )
    assert spark_rows(usage.silent_applications(spark, f"{scratch}/heard")) == spark_rows(
        services.silent_applications_stream_job(spark, path)
    )


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("gap_ms", [86_400_000, 600_000])
def test_structure_validity_equals_python(spark, folder, gap_ms):
    path, times = data_dir(folder), defaultdict(list)
    for r in structure_rows(jobs.records_from_topic_job(spark, path)).collect():
        times[tuple(r[c] for c in STRUCTURE_KEY)].append(r.timestamp)
    want = Counter((*key, p[0], p[-1], len(p)) for key, at in times.items() for p in runs(at, gap_ms))
    assert spark_rows(jobs.structure_validity_job(spark, path, gap_ms)) == want


def test_periods_at_the_edges_of_time(spark):
    far = 2**63 - 1
    times = [-far - 1, -far, -11, -1, 0, 9, 20, 31, far - 10, far]
    events = spark.createDataFrame([("a", at) for at in times] + [(None, 5)], "k string, at bigint")
    found = periods(busy_buckets(events, ["k"], "at", 10), ["k"], 10)
    want = Counter(("a", p[0], p[-1], len(p)) for p in runs(times, 10))
    assert spark_rows(found) == want + Counter([(None, 5, 5, 1)])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("offset_range", [1_000_000, 7])
def test_commit_delay_equals_sql(spark, folder, offset_range):
    path = data_dir(folder)
    found = commit_delay(
        tables.span_messages(spark, path), tables.consumer_offsets(spark, path), offset_range=offset_range
    )
    assert spark_rows(found) == duckdb_rows(COMMIT_DELAY_SQL, path)


def test_commits_beyond_the_topic_and_rewinds(spark):
    """A commit far above all offsets covers them; a later rewind takes nothing back."""
    at = [EPOCH + dt.timedelta(seconds=s) for s in range(10)]
    messages = spark.createDataFrame(
        [("t", 0, o, at[0]) for o in (1, 2, 3)] + [("t", 1, 1, at[5])], "topic string, partition int, offset long, timestamp timestamp"
    )
    commits = [("g", "t", 0, 3, at[4]), ("g", "t", 0, 10**9, at[6]), ("g", "t", 0, 2, at[9]), ("h", "t", 0, 4, at[1])]
    commits = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, commit_time timestamp")
    found = commit_delay(messages, commits, "g", 2).select("partition", "offset", "delay_ms")
    assert spark_rows(found) == Counter([(0, 1, 4000), (0, 2, 4000), (0, 3, 6000), (1, 1, None)])
