"""Exact search over the impact-ordered index against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from spanscape.llm import impact_search
from spanscape.llm.impact_search import ImpactIndex, top_by_impact


def brute_force(rows: list, every: int, k: int) -> set[tuple]:
    def sound(v):
        return v and all(x is not None and math.isfinite(x) for x in v)

    scaled = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if sound(v)]
    found = set()
    for own, query in scaled:
        if own % every == 0:
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in scaled if i != own and len(v) == len(query)]
            found |= {(own, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_index_finds_the_best_rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 32, (3000, 16)).astype(np.int64)
    vectors[1000:1400] = vectors[7]
    ids = rng.permutation(3000)
    index = ImpactIndex(ids, vectors)
    for i in (0, 7, 1200, 2999):
        found, scores = index.best(vectors[i], ids[i], 5)
        all_scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -all_scores)) if j != i][:5]
        assert found.tolist() == ids[order].tolist()
        assert scores.tolist() == all_scores[order].tolist()


def test_segments_say_how_many_rows_have_each_level():
    gains = np.array([[0, 4], [3, 4], [1, 4], [3, 0]])
    index = ImpactIndex(np.arange(4), gains)
    levels, rows, ends = index.rising
    assert levels.tolist() == [[0, 3, 1, 3], [4, 4, 4, 0]]
    assert rows.tolist() == [[1, 3, 2, 0], [0, 1, 2, 3]]
    assert ends.tolist() == [[4, 3, 2, 2, 0, 0], [4, 3, 3, 3, 3, 0]]


def test_index_finds_the_best_rows_in_uneven_dimensions():
    """Some dimensions are constant, mostly empty or far wider than others, so segments are read in all ways."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 32, (2000, 12)).astype(np.int64)
    vectors[:, 0] = 5
    vectors[:, 1:4] *= rng.random((2000, 3)) < 0.05
    vectors[:, 4] *= 300
    vectors[:, 5] = np.where(rng.random(2000) < 0.5, 1, -1)
    vectors[50:90] = 0
    ids = rng.permutation(2000) // 2
    index = ImpactIndex(ids, vectors)
    for query in (*vectors[:60:3], *np.eye(12, dtype=np.int64), -vectors[1], vectors[2] * (vectors[2] > 0)):
        found, scores = index.best(query, ids[0], 5)
        exact = vectors @ query
        order = [j for j in np.lexsort((ids, -exact)) if ids[j] != ids[0]][:5]
        assert scores.tolist() == exact[order].tolist()
        assert found.tolist() == ids[order].tolist()


def test_top_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK", 150)
    monkeypatch.setattr(impact_search, "QUERIES", 20)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.1, 8).tolist()) for i in range(500)]
    rows += [(i, rows[20][1]) for i in range(500, 560)]
    rows += [(600, None), (610, []), (620, [0.1, None]), (630, [math.nan] * 8), (640, [math.inf] * 8), (650, [0.5, 0.5]), (651, [0.1, -0.5])]
    rows += [(660, [0.0] * 8), (670, [1e200] * 3), (671, [1.0, 2.0, 3.0]), (672, [-1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("x"))
    found = {tuple(r) for r in top_by_impact(table, F.col("vec_id") % 10 == 0, k=4).collect()}
    wanted = brute_force([row for row in rows if row[0] != 670], 10, 4)
    assert {row for row in found if row[0] != 670} == wanted
    # Scores beyond a long stop at its limits.
    assert sorted(row for row in found if row[0] == 670) == [(670, 1, 671, 2**63 - 1), (670, 2, 672, 2**63 - 1)]
    assert top_by_impact(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_rows_are_answered_once(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [0.5]), (1, [0.5]), (None, [1.0])], "vec_id bigint, embedding array<float>")
    found = sorted(tuple(r) for r in top_by_impact(table, F.col("vec_id") == 0).collect())
    assert found == [(0, 1, 1, 256 * 128), (0, 2, 1, 256 * 128)]
