"""Exact top-k search by inner product over an impact-ordered index.

1. Components are scaled to integers.  The rows are dealt to blocks, and each block of rows
   gets an index: for each dimension, its rows by what they can add to a score.  Rows whose
   additions are about alike form a segment with one quantised impact.
2. A query reads the segments of all dimensions by descending impact and adds them up, one
   range of impacts at a time.  What is still unread bounds what any row can yet gain.
3. It stops only when this bound proves that few rows can be among the best, or when all is
   read.  These rows are scored exactly, so the result is exact as well.
4. The best rows of each block compete for the final ranks.

Dense vectors have a posting in every dimension and gain a little from each, so most
segments have to be read before the bound proves anything.  The index therefore also holds
each dimension in the order of its rows: many segments are added up faster that way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscape.llm.rows import map_rows

BLOCK, QUERIES = 20_000, 1000
LEVELS = 128
# The impacts at which a query pauses to see what it can prove, as shares of the largest.
PAUSES = (0.5, 0.2, 0.1, 0.05, 0.02, 0.01, 0.0)
# If a larger share of a dimension's rows is due at a pause, all its segments are read.
LARGE_SHARE = 0.25
# Rows that may be left to score one by one.
FEW = 200
# Up to here, the products of 64 components add up without overflow.
SAFE = 1 << 28


class ImpactIndex:
    """The segments of one block of vectors (integers, all of one length)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        self.width = np.maximum(1, (self.high - self.low) // LEVELS)
        # What a row adds grows with its component, or falls if the query's is negative.
        self.rising = self.segments(vectors - self.low)
        self.falling = self.segments(self.high - vectors)

    def segments(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each dimension: levels by row, rows by descending level, and how many rows have each level or more."""
        levels = np.ascontiguousarray((gains // self.width).T)
        rows = np.argsort(-levels, axis=1, kind="stable")
        steps = np.arange(levels.max() + 2)
        lower = [np.searchsorted(np.sort(column), steps) for column in levels]
        return levels, rows, len(self.ids) - np.array(lower)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best rows but those with the id ``own``, best first."""
        others = self.ids != own
        possible = np.flatnonzero(others) if len(self.ids) <= FEW else self.possible(query, others, k)
        scores = self.vectors[possible] @ query
        order = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[order]], scores[order]

    def possible(self, query: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
        """Rows of which no other row can be one of the ``k`` best."""
        weights = np.abs(query)
        # A score is this base plus what each dimension adds, which is never negative.
        base = int(np.where(query > 0, query * self.low, query * self.high).sum())
        blurred, most = weights * (self.width - 1), weights * (self.high - self.low)
        gained = np.where(others, 0, np.iinfo(np.int64).min // 2)
        read = np.zeros(len(query), np.int64)
        step = np.maximum(1, weights * self.width)
        needed = None
        for pause in PAUSES:
            impact = int(most.max() * pause)
            least = -((blurred - impact) // step)
            for d in np.flatnonzero((most > 0) & (read < len(gained))):
                levels, rows, ends = (part[d] for part in (self.rising if query[d] > 0 else self.falling))
                end = ends[min(max(least[d], 0), len(ends) - 1)]
                if end - read[d] > LARGE_SHARE * len(gained):
                    known = rows[: read[d]]
                    gained += levels * step[d]
                    np.subtract.at(gained, known, levels[known] * step[d])
                    read[d] = len(gained)
                elif end > read[d]:
                    new = rows[read[d] : end]
                    np.add.at(gained, new, levels[new] * step[d])
                    read[d] = end
            leaders = np.argpartition(-gained, k - 1)[:k] if k < len(gained) else np.arange(len(gained))
            leaders = leaders[others[leaders]]
            if len(leaders) < k:
                return np.flatnonzero(others)
            worst = int((self.vectors[leaders] @ query).min()) - base
            needed = worst if needed is None else max(needed, worst)
            unread = np.where(read < len(gained), np.minimum(most, impact), 0)
            open_gain = int(np.maximum(blurred, unread).sum())
            found = np.flatnonzero(gained + open_gain >= needed)
            if len(found) <= FEW:
                break
        return found


def exact_scores(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[list, list]:
    """As ``ImpactIndex.best`` for components too large for it; scores stop at the limits of a long."""
    scores = np.clip(vectors.astype(object) @ query.astype(object), -(2**63), 2**63 - 1)
    best = sorted((-score, i) for score, i in zip(scores, ids.tolist(), strict=True) if i != own)[:k]
    return [i for _, i in best], [-score for score, _ in best]


def top_by_impact(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): for each row that ``is_query`` picks, its ``k`` best others.

    A component x counts as floor(``scale`` * x), and a score is the inner product of these
    integers.  Equal scores are ranked by the smaller id.  ``is_query`` is a condition on the
    id.  Rows that share a query's id are not compared with it.  Vectors that are null,
    empty or hold null or non-finite components take no part, and only vectors of one length
    are compared.  Repeated queries are answered once.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), vector.alias("vector"), is_query.alias("query"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.filter(F.size("vector") > 0).filter(~bad)
    sound = sound.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    n, asked = sound.agg(F.count("*"), F.count_if("query")).first()
    blocks, sheets = -(-n // BLOCK) or 1, -(-asked // QUERIES) or 1

    def cells(side: DataFrame, block: Column, sheet: Column, is_query: bool) -> DataFrame:
        spread = side.select("id", "vector", block.alias("block"), sheet.alias("sheet"))
        for column in ("block", "sheet"):
            spread = spread.withColumn(column, F.explode(column))
        return spread.select(F.struct(F.size("vector"), "block", "sheet").alias("cell"), F.lit(not is_query).alias("row"), "id", "vector")

    own = F.xxhash64("id", "vector")
    every = [F.sequence(F.lit(0), F.lit(count - 1)) for count in (blocks, sheets)]
    asking = cells(sound.filter("query").distinct(), every[0], F.array(F.pmod(own, F.lit(sheets)).cast("int")), True)
    found = cells(sound, F.array(F.pmod(own, F.lit(blocks)).cast("int")), every[1], False)

    def search(values: Iterable[tuple]) -> Iterator[tuple]:
        cell, sides = None, ([], [])
        for key, is_row, *row in values:
            if key != cell:
                yield from answers(*sides)
                cell, sides = key, ([], [])
            sides[is_row].append(row)
        yield from answers(*sides)

    def answers(queries: list, rows: list) -> Iterator[tuple]:
        if not queries or not rows:
            return
        ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
        asked = np.array([v for _, v in queries])
        small = max(abs(int(x)) for part in (vectors, asked) for x in (part.min(), part.max())) < SAFE
        index = ImpactIndex(ids, vectors) if small else None
        for (own, _), query in zip(queries, asked, strict=True):
            best = index.best(query, own, k) if index else exact_scores(query, own, ids, vectors, k)
            key = crc32(query.tobytes())
            for i, score in zip(*best, strict=True):
                yield own, key, int(i), int(score)

    order = asking.union(found).repartition("cell").sortWithinPartitions("cell", "row")
    best = map_rows(order, search, "query_id bigint, key bigint, id bigint, score bigint")
    ranked = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
