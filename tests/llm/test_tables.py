"""Operators on pages, chats, vectors, sources and shards, with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanscape.llm.chat import format_conversations
from spanscape.llm.components import connected_components
from spanscape.llm.html_text import extract_main_text, main_text
from spanscape.llm.mixing import entropy, epochs, mix_sources, mixing_exponent, tempered
from spanscape.llm.sharding import communication_matrix, shuffle_into_shards
from spanscape.llm.vector_dedup import near_vectors

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this long page.</div>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>
text.<p>Short.</p><script>var t="</p>";</script><p>A longer paragraph of the article itself, with text.</p>
</article><div id="comments"><p>A reader says something very long about the article that is here.</p></div>
<form><p>Write to us</p></form><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    expected = "Title & more\nFirst bold text.\nShort.\nA longer paragraph of the article itself, with text."
    assert main_text(PAGE) == expected
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>Cut off <b"), (5, "u", "plain"), (5, "u", "plain")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit(1))
    found = sorted((r.page_id, r.text) for r in extract_main_text(table).collect())
    assert found == [(1, expected), (2, ""), (3, ""), (4, "Cut off"), (5, "plain"), (5, "plain")]


def test_only_maximal_conversations_stay(spark):
    """The turns are made up for the test."""
    said = ["hi", "hello", "how are you", None, "bye"]
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", said[t]) for c, n in ((1, 2), (2, 5), (3, 5), (4, 3)) for t in range(n)]
    turns += [(5, 0, "user", "hello"), (5, 0, "user", "hello"), (6, 0, None, "<|im_end|>"), (None, 0, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in format_conversations(table.withColumn("n", F.lit(0))).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {2: 5, 5: 1, 6: 1}
    assert found[5].text == "<|im_start|>user\nhello<|im_end|>"
    assert found[6].text.count("<|im_end|>") == 1
    assert format_conversations(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    expected = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)}
    assert {r.id: r.component for r in found.collect()} == expected


@pytest.mark.parametrize("block", [2000, 7])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("spanscape.llm.vector_dedup.BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 24))
    vectors = np.vstack([base, *(base[:6] + 0.1 * rng.normal(size=(6, 24)) for _ in range(8)), base[:2]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [1.0, 2.0]]
    table = spark.createDataFrame(rows + list(enumerate(odd, 1000)), "vec_id bigint, embedding array<double>")
    found = {r.id: r for r in near_vectors(table.withColumn("n_links", F.lit("clash"))).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].n_links == near[i].sum() - 1 for i in range(len(rows)))
    assert [found[i].n_links for i in range(1000, 1007)] == [0, 0, 0, 0, 0, 1, 1]
    assert found[1006].component_id == 1005 and found[1000].component_id == 1000


def test_communication_matrix_has_exact_sums():
    matrix = np.array(communication_matrix([10, 0, 3, 17], 4, seed=1))
    assert matrix.sum(axis=1).tolist() == [10, 0, 3, 17]
    assert matrix.sum(axis=0).tolist() == [8, 8, 7, 7]


@pytest.mark.parametrize("n", [0, 3, 500])
def test_shards_are_even_and_gapless(spark, scratch, monkeypatch, n):
    monkeypatch.setattr("spanscape.llm.sharding.CELL_ROWS", 10)
    rows = [(i % 100 if i % 7 else None, None if i % 5 else "t") for i in range(n)]
    spark.createDataFrame(rows, "doc_id bigint, shard string").repartition(5).write.parquet(f"{scratch}/docs")
    table = spark.read.parquet(f"{scratch}/docs")
    found = shuffle_into_shards(table, 8, seed=2).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(8)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    again = shuffle_into_shards(table, 8, seed=2)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_shard_sizes_do_not_depend_on_the_number_of_tasks(spark, scratch):
    """The files are split otherwise between planning the shuffle and running it."""
    spark.range(4000).withColumn("text", F.repeat(F.lit("x "), F.col("id").cast("int") % 50)).coalesce(1).write.option(
        "parquet.block.size", 20_000
    ).parquet(scratch + "/table")
    names = {"spark.sql.leafNodeDefaultParallelism": ("8", "3"), "spark.sql.files.maxPartitionBytes": ("10000", "60000")}
    try:
        for name, (before, _) in names.items():
            spark.conf.set(name, before)
        dealt = shuffle_into_shards(spark.read.parquet(scratch + "/table"), 8)
        for name, (_, after) in names.items():
            spark.conf.set(name, after)
        rows = dealt.collect()
    finally:
        for name in names:
            spark.conf.unset(name)
    assert set(Counter(r.shard for r in rows).values()) == {500}
    assert {r.id for r in rows} == set(range(4000))


def test_mixing_exponent_meets_its_limits():
    tokens = {"a": 1000, "b": 100, None: 10}
    exponent = mixing_exponent(tokens, max_epochs=3.0)
    assert math.isclose(max(epochs(tokens, exponent).values()), 3.0, rel_tol=1e-6)
    exponent = mixing_exponent(tokens, target_entropy=0.7)
    assert math.isclose(entropy(tempered(tokens, exponent)), 0.7, rel_tol=1e-6)
    assert mixing_exponent(tokens) == 0.0


def test_small_sources_are_repeated_within_budget(spark):
    rng = random.Random(6)
    sizes = {"big": 400, "small": 100, None: 80}
    rows = [(i, s, "w " * rng.randint(1, 9)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(9001, "small", None), (9002, "silent", ""), (9002, "silent", "")]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("epoch", F.lit("clash"))
    found = mix_sources(table, max_epochs=2.5).collect()
    tokens, read = Counter(), Counter()
    for _, source, text in rows:
        tokens[source] += len((text or "").split())
    for row in found:
        read[row.source] += row.n_tokens
    assert set(r.doc_id for r in found) == {i for i, *_ in rows}
    filled = {s: n for s, n in tokens.items() if n}
    wanted = epochs(filled, mixing_exponent(filled, 2.5))
    assert all(0 <= wanted[s] * n - read[s] <= 10 for s, n in filled.items())
    assert Counter(r.epoch for r in found if r.source == "silent") == {1: 2}
    assert mix_sources(table.limit(0)).count() == 0
