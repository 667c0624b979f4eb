"""Decoding the span topic, checked against a plain-Python decoder of the same bytes."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import brute
from conftest import data_dir
from helpers import diff, plain, spark_rows
from spanscape.plans import jobs, tables
from spanscape.schemas import SPAN_AVRO
from spanscape.sources.avro import resolve_or_none

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_spans_matches_python_decoder(spark, folder):
    path = data_dir(folder)
    want = Counter(
        plain((m["partition"], m["offset"], sid, *[span[f] for f in brute.SPAN_FIELDS]))
        for m, sid, reason, span in brute.topic_outcomes(path)
        if span is not None
    )
    got = spark_rows(jobs.decode_spans_job(spark, path))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_rejects_and_records_partition_the_topic(spark, folder):
    path = data_dir(folder)
    outcomes = brute.topic_outcomes(path)
    want_rejects = Counter((m["partition"], m["offset"], reason) for m, _, reason, _ in outcomes if reason)
    got_rejects = spark_rows(jobs.message_rejects_job(spark, path))
    assert got_rejects == want_rejects, diff(got_rejects, want_rejects)
    want_records = Counter(
        plain((m["partition"], m["offset"], *brute.to_record(span)))
        for m, _, reason, span in outcomes
        if reason is None
    )
    got_records = spark_rows(jobs.records_from_topic_job(spark, path))
    assert got_records == want_records, diff(got_records, want_records)
    assert sum(got_records.values()) + sum(got_rejects.values()) == len(outcomes)


def test_backfill_decodes_back_to_the_records(spark):
    path = data_dir("sf0.01")
    decoded = spark_rows(jobs.decode_record_messages_job(spark, path))
    records = spark_rows(jobs.records_from_topic_job(spark, path).drop("partition", "offset"))
    assert decoded == records


def test_reject_counts_add_up_both_quarantines(spark):
    path = data_dir("odd")
    want = Counter()
    for _, _, reason, _ in brute.topic_outcomes(path):
        if reason:
            want[("span_messages", reason)] += 1
    for span in brute.read(path, "span_files"):
        reason = brute.span_reason(span)
        if reason:
            want[("span_files", reason)] += 1
    got = {(r.source, r.reason): r.rejects for r in jobs.reject_counts_job(spark, path).collect()}
    assert got == dict(want)


def test_schemas_are_resolved_without_the_package(tmp_path):
    """An executor that has PySpark but not this package can run the resolver."""
    task = cloudpickle.dumps(lambda text: resolve_or_none(text, SPAN_AVRO))
    (tmp_path / "task").write_bytes(task)
    code = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb'))(sys.argv[2]), 'spanscape' in sys.modules)"
    found = subprocess.run(
        [sys.executable, "-I", "-c", code, str(tmp_path / "task"), SPAN_AVRO], cwd=tmp_path, capture_output=True, text=True
    )
    assert found.stdout.strip() == f"{resolve_or_none(SPAN_AVRO, SPAN_AVRO)} False", found.stderr
