"""Record samples against Python's JSON parser, and the shape of the physical plans."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from helpers import diff, spark_rows
from spanscape.operators.layout import read_records_by_token, write_records_by_token
from spanscape.operators.records import spans_to_records
from spanscape.plans import jobs, tables
from spanscape.sources.samples import sample_rejects

STRINGS = ["landscapeToken", "hashCode", "method", "package$", "class$"]


def _parse(text: str):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    node, app = v.get("node"), v.get("application")
    if not isinstance(node, dict) or not isinstance(app, dict):
        return None
    if not all(isinstance(v.get(k), str) for k in STRINGS):
        return None
    if not all(isinstance(node.get(k), str) for k in ("ipAddress", "hostName")):
        return None
    if not all(isinstance(app.get(k), str) for k in ("name", "pid", "language")):
        return None
    ts = v.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, str)):
        return None
    if isinstance(ts, str):
        if not re.fullmatch(r"-?[0-9]+", ts):
            return None
        ts = int(ts)
    if not -(2**63) <= ts < 2**63:
        return None
    return (
        v["landscapeToken"], ts, (node["ipAddress"], node["hostName"]), (app["name"], app["pid"], app["language"]),
        v["package$"], v["class$"], v["method"], v["hashCode"],
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_match_python_json(spark, folder):
    path = data_dir(folder)
    rows = brute.read(path, "record_samples")
    want = Counter()
    bad = 0
    for r in rows:
        rec = _parse(r["record_json"])
        if rec is None:
            bad += 1
        else:
            want[(r["sample_id"], r["source"], *rec)] += 1
    got = spark_rows(jobs.load_record_samples_job(spark, path))
    assert got == want, diff(got, want)
    assert sample_rejects(tables.record_samples(spark, path)).count() == bad


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversion_is_one_fused_stage(spark):
    spans = tables.read_table(spark, data_dir("sf0.01"), "span_files")
    plan = _plan(spans_to_records(spans))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_filters_and_columns_reach_the_scan(spark):
    records = spans_to_records(tables.read_table(spark, data_dir("sf0.01"), "span_files"))
    df = records.where(F.col("node.hostName") == "x").select("landscapeToken")
    plan = _plan(df)
    assert "PushedFilters: [" in plan and "hostname" in plan.split("PushedFilters")[1][:200]
    topic = jobs.records_from_topic_job(spark, data_dir("sf0.01")).select("landscapeToken")
    scan = _plan(topic).split("ReadSchema: ")[1].split("\n")[0]
    assert scan == "struct<value:binary,partition:int,offset:bigint>"


def test_structure_combines_before_the_shuffle(spark):
    plan = _plan(jobs.landscape_structure_job(spark, data_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_token_groups_read_back_whole_and_one_at_a_time(spark, scratch):
    path = data_dir("odd")
    records = jobs.records_from_topic_job(spark, path)
    # Made-up tokens that differ only in case or white space, plus the empty token.
    extra = records.limit(3).withColumn(
        "landscapeToken", F.element_at(F.array(F.lit(""), F.lit(" Tok"), F.lit("tok")), F.col("partition") % 3 + 1)
    )
    data = records.unionByName(extra)
    out = f"{scratch}/by_token"
    write_records_by_token(data, out)
    assert spark_rows(read_records_by_token(spark, out, data.schema).select(*data.columns)) == spark_rows(data)
    for token in ["", " Tok", "tok", data.first().landscapeToken]:
        one = read_records_by_token(spark, out, data.schema, token)
        assert "PartitionFilters: [" in _plan(one) and "token_group" in _plan(one)
        assert spark_rows(one.select(*data.columns)) == spark_rows(data.where(F.col("landscapeToken") == token))
