"""Reports on releases, load, delays and the archive, compared with exact counts in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from helpers import plain, spark_rows
from spanscape.operators import summaries
from spanscape.operators.renames import renamed_methods
from spanscape.operators.structure import load_bursts
from spanscape.plans import jobs, services
from spanscape.session import materialize

FOLDERS = ["sf0.01", "odd"]
DAY_MS = 86_400_000


def grams(name: str) -> set[str]:
    return {name[i : i + 3] for i in range(len(name) - 2)}


def renames(changes, threshold: float) -> Counter:
    sides = defaultdict(lambda: {"removed": set(), "added": set()})
    for r in changes:
        if r.change != "kept":
            sides[r.landscapeToken, r.appName][r.change].add(f"{r.package}.{r['class']}.{r.method}")
    want = Counter()
    for app, names in sides.items():
        score = {
            (a, b): len(x & y) / len(x | y)
            for a in names["removed"] for b in names["added"] if (x := grams(a)) | (y := grams(b))
        }
        for (a, b), s in score.items():
            best_a = min((-t, d) for (c, d), t in score.items() if c == a)[1]
            best_b = min((-t, c) for (c, d), t in score.items() if d == b)[1]
            if s >= threshold and (best_a, best_b) == (b, a):
                want[plain((*app, a, b, s))] += 1
    return want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("threshold", [0.6, 0.3])
def test_renamed_methods_equal_brute_force(spark, folder, threshold):
    path = data_dir(folder)
    want = renames(jobs.compare_releases_job(spark, path).collect(), threshold)
    assert spark_rows(jobs.renamed_methods_job(spark, path, threshold=threshold)) == want and want


def test_renames_of_short_equal_and_tied_names(spark):
    names = [("removed", "", "", "m"), ("removed", "p", "Cat", "run"), ("removed", "p", "Cat", "runs"), ("kept", "p", "Cat", "rung")]
    names += [("added", "", "", "n"), ("added", "p", "Cat", "runa"), ("added", "p", "Cat", "runb"), ("added", "é", "Cat", "run")]
    columns = ["landscapeToken", "appName", "change", "package", "class", "method"]
    changes = spark.createDataFrame([("t", "a", *row) for row in names], columns)
    for threshold in (0.2, 0.6, 1.0):
        assert spark_rows(renamed_methods(changes, threshold)) == renames(changes.collect(), threshold)
    assert renamed_methods(changes.limit(0)).count() == 0


def test_renames_send_no_trigrams_to_the_driver(spark):
    """A small file of names holds many trigrams, so its size must not lead to a broadcast."""
    path = data_dir("sf0.01")
    changes = materialize(jobs.compare_releases_job(spark, path), "test_changes")
    plan = renamed_methods(changes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def methods_by_day(spark, path) -> dict:
    used = defaultdict(Counter)
    for r in jobs.records_from_topic_job(spark, path).collect():
        used[r.landscapeToken, r.timestamp // DAY_MS][r.application.name, r.package, r["class"], r.method] += 1
    return used


@pytest.mark.parametrize("folder", FOLDERS)
def test_churn_is_close_to_exact_counts(spark, folder):
    used = methods_by_day(spark, data_dir(folder))
    found = {(r.landscapeToken, r.day): r for r in jobs.landscape_churn_job(spark, data_dir(folder)).collect()}
    assert found.keys() == used.keys()
    for (token, day), methods in used.items():
        before = used.get((token, day - 1), Counter()).keys()
        assert abs(found[token, day].methods - len(methods)) <= 0.05 * len(methods)
        exact = len(methods.keys() & before)
        assert abs(found[token, day].shared - exact) <= 0.05 * len(methods.keys() | before) * bool(before)


@pytest.mark.parametrize("days", [(None, None), (20_789, 20_790)])
def test_busiest_methods_are_close_to_exact_counts(spark, days):
    path, used = data_dir("sf0.01"), defaultdict(Counter)
    for (token, day), methods in methods_by_day(spark, path).items():
        if days[0] is None or days[0] <= day <= days[1]:
            used[token].update(methods)
    found = defaultdict(dict)
    for r in jobs.busiest_methods_job(spark, path, 10, *days).collect():
        found[r.landscapeToken][r.appName, r.package, r["class"], r.method] = r.spans
    assert found.keys() == used.keys()
    for token, methods in used.items():
        n, top = methods.total(), found[token]
        assert len(top) == min(10, len(methods))
        assert all(abs(spans - methods[name]) <= 0.001 * n for name, spans in top.items())
        rest = max((count for name, count in methods.items() if name not in top), default=0)
        assert rest - min(methods[name] for name in top) <= 0.002 * n


def within(delays: list[int], q: float, found: float) -> bool:
    n = len(delays)
    below, upto = sum(d < found for d in delays), sum(d <= found for d in delays)
    return found in delays and below <= (q + 0.005) * n and upto >= (q - 0.005) * n


def test_delay_quantiles_are_close_to_exact_ranks(spark):
    path = data_dir("sf0.01")
    records = jobs._records_with_message_time(spark, path)
    rows = records.selectExpr("landscapeToken", "unix_millis(message_time) AS sent", "timestamp").collect()
    by_day, by_token = defaultdict(list), defaultdict(list)
    for r in rows:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.sent // DAY_MS)
        by_day[r.landscapeToken, day].append(r.sent - r.timestamp)
        by_token[r.landscapeToken].append(r.sent - r.timestamp)
    found = {(r.landscapeToken, r.day): r for r in jobs.arrival_delay_quantiles_job(spark, path).collect()}
    daily = materialize(summaries.daily_delays(records), "test_delays")
    merged = {r.landscapeToken: r for r in summaries.delays_between(daily).collect()}
    for rows, exact in ((found, by_day), (merged, by_token)):
        assert rows.keys() == exact.keys()
        for key, delays in exact.items():
            assert rows[key].spans == len(delays)
            assert within(delays, 0.5, rows[key].median_ms) and within(delays, 0.99, rows[key].p99_ms)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_bursts_equal_python(spark, folder):
    activity = materialize(services.landscape_activity_stream_job(spark, data_dir(folder)), "test_activity")
    spans = defaultdict(dict)
    for r in activity.collect():
        spans[r.landscapeToken][r.minute] = r.spans
    for window, factor, least in ((360, 5, 3), (60, 2, 1)):
        want = Counter()
        for token, minutes in spans.items():
            for minute, n in minutes.items():
                before = sum(k for m, k in minutes.items() if minute - window <= m < minute)
                if n >= least and n * window > factor * before and minute - min(minutes) >= window:
                    want[token, minute, n, before] += 1
        assert spark_rows(load_bursts(activity, window, factor, least)) == want and want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciled_spans_equal_python(spark, folder):
    path = data_dir(folder)
    sides = [
        Counter(plain([span[f] for f in brute.SPAN_FIELDS]) for *_, span in brute.topic_outcomes(path) if span is not None),
        Counter(plain([span[f] for f in brute.SPAN_FIELDS]) for span in brute.read(path, "span_files")),
    ]
    want = Counter((*span, sides[0][span], sides[1][span]) for span in sides[0] | sides[1] if sides[0][span] != sides[1][span])
    assert spark_rows(jobs.reconcile_archive_job(spark, path)) == want
