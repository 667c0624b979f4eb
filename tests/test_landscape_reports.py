"""Reports and streams over the landscape structure, checked against the batch tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import spark_rows
from spanscape.operators.structure import STRUCTURE_KEY, package_tree
from spanscape.plans import jobs, services, tables
from spanscape.sources.registry import Registry
from spanscape.streaming import files, service

FOLDERS = ["sf0.01", "odd"]
APP = STRUCTURE_KEY[:6]


def test_paths_of_odd_packages(spark):
    rows = [("t", "i", "n", "a", "1", "java", p, c, m, 2) for p, c, m in (("a..b", "C", "m"), ("a..b", "C", "n"), ("", "D", "m"), (".x", "E", "m"))]
    found = package_tree(spark.createDataFrame(rows, [*STRUCTURE_KEY, "spans"])).collect()
    assert {r.path: (r.parent, r.classes, r.methods, r.spans) for r in found} == {
        "": (None, 3, 4, 8), "a": ("", 1, 2, 4), "a.": ("a", 1, 2, 4), "a..b": ("a.", 1, 2, 4), ".x": ("", 1, 1, 2),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_package_tree_equals_python(spark, folder):
    path = data_dir(folder)
    classes, methods, spans = defaultdict(set), Counter(), Counter()
    for r in jobs.landscape_structure_job(spark, path).collect():
        prefixes = {"", r.package, *(r.package[:i] for i, c in enumerate(r.package) if c == ".")}
        for prefix in prefixes:
            key = (*(r[c] for c in APP), prefix)
            classes[key].add((r.package, r["class"]))
            methods[key] += 1
            spans[key] += r.spans
    found = jobs.landscape_package_tree_job(spark, path).collect()
    got = {(*(r[c] for c in APP), r.path): (r.classes, r.methods, r.spans) for r in found}
    assert len(got) == len(found)
    assert got == {key: (len(classes[key]), methods[key], spans[key]) for key in methods}


@pytest.mark.parametrize("folder", FOLDERS)
def test_releases_and_activity_equal_python(spark, folder):
    path = data_dir(folder)
    records = jobs.records_from_topic_job(spark, path).collect()
    release, uses, minutes, apps = 1_796_342_400_000, defaultdict(lambda: [0, 0]), Counter(), defaultdict(set)
    for r in records:
        uses[(r.landscapeToken, r.application.name, r.package, r["class"], r.method)][r.timestamp >= release] += 1
        minutes[r.landscapeToken, r.timestamp // 60_000] += 1
        apps[r.landscapeToken, r.timestamp // 60_000].add((tuple(r.node), tuple(r.application)))
    change = {(False, True): "added", (True, False): "removed", (True, True): "kept"}
    want = Counter((*key, change[b > 0, a > 0], b, a) for key, (b, a) in uses.items())
    assert spark_rows(jobs.compare_releases_job(spark, path)) == want
    activity = services.landscape_activity_stream_job(spark, path).collect()
    assert {(r.landscapeToken, r.minute): (r.spans, r.applications) for r in activity} == {
        key: (n, len(apps[key])) for key, n in minutes.items()
    }
    assert len(activity) == len(minutes)


@pytest.mark.parametrize("folder", FOLDERS)
def test_streamed_reports_equal_batch(spark, folder):
    path = data_dir(folder)
    changes = services.landscape_structure_changes_job(spark, path)
    latest = {}
    for r in changes.orderBy("batch_id").collect():
        latest[tuple(r[c] for c in STRUCTURE_KEY)] = (r.spans, r.first_ms, r.last_ms)
    structure = jobs.landscape_structure_job(spark, path).collect()
    assert latest == {tuple(r[c] for c in STRUCTURE_KEY): (r.spans, r.first_ms, r.last_ms) for r in structure}
    rejects = jobs.message_rejects_job(spark, path).groupBy("reason").count()
    assert spark_rows(services.quarantine_summary_stream_job(spark, path)) == spark_rows(rejects)


def test_a_replacement_continues_at_the_first_runs_commits(spark):
    path = data_dir("sf0.01")
    found = services.resume_from_own_commits_job(spark, path)
    assert spark_rows(found.select("key", "value")) == spark_rows(jobs.reconstruct_backfill_job(spark, path))
    ends = defaultdict(dict)
    for r in found.groupBy("partition", "run").agg({"offset": "max"}).collect():
        ends[r.partition][r.run] = r["max(offset)"]
    starts = {(r.partition, r.run): r["min(offset)"] for r in found.groupBy("partition", "run").agg({"offset": "min"}).collect()}
    assert all(ends[p][1] < starts[p, 2] for p in ends if len(ends[p]) == 2)
    assert {run for by_run in ends.values() for run in by_run} == {1, 2}


@pytest.mark.parametrize("folder", FOLDERS)
def test_messages_of_new_schemas_are_adopted(spark, folder):
    path = data_dir(folder)
    found = services.adopt_new_writer_schemas_job(spark, path)
    assert spark_rows(found.select("key", "value")) == spark_rows(jobs.reconstruct_backfill_job(spark, path))
    known = jobs.resolve_writer_schemas_job(spark, path).select("partition", "offset", "schema_id")
    assert found.select("partition", "offset", "schema_id").exceptAll(known).count() == 0


def test_one_busy_partition_is_landed_as_several_files(spark, scratch):
    topic = spark.range(1000, numPartitions=2).selectExpr("0 AS partition", "id AS offset")
    assert services._land_in_batches(topic, f"{scratch}/topic") == 1
    rows = spark.read.parquet(f"{scratch}/topic").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in rows) == 1000 and max(r["count"] for r in rows) <= 250


def test_few_messages_are_left_to_join_with_few_places(spark):
    topic = spark.range(5000).selectExpr("'spans' AS topic", "id % 3 AS partition", "id AS offset", "id AS value")
    topic = topic.union(topic.where("offset < 10")).union(topic.limit(1).selectExpr("NULL", "0L", "7L", "-1L"))
    places = spark.createDataFrame([("spans", 1, 4), ("spans", 0, 4002), ("other", 1, 4)], "topic string, partition int, offset long")
    found = service.possibly_at(topic, places)
    at_places = found.join(places, service.MESSAGE_PLACE, "left_semi")
    assert sorted(r.value for r in at_places.collect()) == sorted(
        r.value for r in topic.join(places, service.MESSAGE_PLACE, "left_semi").collect()
    )
    assert at_places.count() == 3 and found.count() < 20
    assert service.possibly_at(topic, places.limit(0)).count() == 0


def test_repeated_messages_are_all_adopted(spark, scratch):
    path = data_dir("odd")
    topic, registry = tables.span_messages(spark, path), tables.registry(spark, path)
    topic.union(topic).write.parquet(f"{scratch}/twice")
    layout = service.ServiceLayout(f"{scratch}/service")
    stream = files.read_message_files_stream(spark, f"{scratch}/twice")
    old = Registry(registry.table.where("version = 1"))
    service.run_to_end(service.start_reconstruction(spark, stream, old, layout))
    service.adopt_new_schemas(spark, spark.read.parquet(f"{scratch}/twice"), registry, layout)
    once = jobs.reconstruct_backfill_job(spark, path).select("key", "value")
    assert spark_rows(service.read_output(spark, layout).select("key", "value")) == spark_rows(once.union(once))


def test_adopting_twice_changes_nothing(spark, scratch):
    path = data_dir("odd")
    topic, registry = tables.span_messages(spark, path), tables.registry(spark, path)
    layout = service.ServiceLayout(f"{scratch}/service")
    stream = files.read_message_files_stream(spark, f"{path}/span_messages.parquet")
    old = Registry(registry.table.where("version = 1"))
    service.run_to_end(service.start_reconstruction(spark, stream, old, layout))
    assert service.adopt_new_schemas(spark, topic, old, layout).count() == 0
    assert service.adopt_new_schemas(spark, topic, registry, layout).count() > 0
    assert service.adopt_new_schemas(spark, topic, registry, layout).count() == 0
    assert spark_rows(service.read_quarantine(spark, layout)) == spark_rows(jobs.message_rejects_job(spark, path))
