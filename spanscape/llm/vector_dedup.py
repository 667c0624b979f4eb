"""Links near-duplicate vectors found by cross-polytope hashing.

1. Equal vectors form one class, so copies are compared once.
2. Each vector is turned by random rotations made of sign flips and fast Hadamard
   transforms.  The axis it then lies closest to, with its sign, is one hash value;
   ``HASHES`` of them make the key of one of ``TABLES`` tables.  Multiprobe adds the keys
   with a close runner-up axis in place of the closest.
3. Vectors that share a key are compared by exact cosine in double precision.  A bucket too
   large for one task is cut into blocks, and each pair of blocks is compared.

A pair can share several keys and is counted only at its smallest.  At cosine 0.95 and 64
dimensions, more than 999 of 1,000 pairs share a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscape.llm.components import connected_components
from spanscape.llm.rows import map_rows
from spanscape.session import materialize

TABLES, HASHES, PROBES = 10, 3, 3
BLOCK = 2000
STRIP = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        half *= 2
    return x


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """(rows, TABLES * PROBES) keys; the number of the table is in the upper bits."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng(11)
    rows = np.arange(len(vectors))
    out = []
    for table in range(TABLES):
        codes, others, gaps = [], [], []
        for _ in range(HASHES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
            nearest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            far = np.abs(np.take_along_axis(turned, nearest, 1))
            nearest = np.where((far[:, :1] < far[:, 1:]), nearest[:, ::-1], nearest)
            signed = nearest * 2 + (np.take_along_axis(turned, nearest, 1) < 0)
            codes.append(signed[:, 0])
            others.append(signed[:, 1])
            gaps.append(np.abs(far[:, 0] - far[:, 1]))
        codes, others = np.stack(codes, 1), np.stack(others, 1)
        closest = np.argsort(np.stack(gaps, 1), axis=1)
        for probe in range(PROBES):
            key = codes.copy()
            if probe:
                turn = closest[:, probe - 1]
                key[rows, turn] = others[rows, turn]
            value = np.full(len(key), table, np.int64)
            for column in key.T:
                value = value * (2 * size) + column
            out.append(value)
    return np.stack(out, 1)


def keys_of(vectors: DataFrame) -> DataFrame:
    """(id, keys) for (id, vector) rows."""

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        batch: list[tuple] = []
        for row in values:
            if batch and (len(batch) == 1000 or len(row[1]) != len(batch[0][1])):
                yield from keyed(batch)
                batch = []
            batch.append(row)
        if batch:
            yield from keyed(batch)

    def keyed(batch: list[tuple]) -> Iterator[tuple]:
        yield from zip((i for i, _ in batch), bucket_keys(np.array([v for _, v in batch], float)), strict=True)

    return map_rows(vectors.select("id", "vector"), rows, "id bigint, keys array<bigint>")


def cell_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links, label) per vector with links counted in a cell.

    ``members`` has (cell, key, side, id, copies, keys, vector).  Rows of side 0 and 1 are
    compared with each other, rows of side 2 among themselves.  ``label`` is the smallest id
    that the cell's links lead to.
    """

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        cell, group = None, []
        for row in values:
            if row[0] != cell:
                yield from links(group)
                cell, group = row[0], []
            group.append(row[1:])
        yield from links(group)

    def links(group: list[tuple]) -> Iterator[tuple]:
        if len(group) < 2 or len({len(row[5]) for row in group}) > 1:
            # Vectors of different lengths have no cosine; compare each length alone.
            for length in {len(row[5]) for row in group} if len(group) > 1 else ():
                yield from links([row for row in group if len(row[5]) == length])
            return
        key, side, ids, copies, keys, vectors = (np.array(column) for column in zip(*group, strict=True))
        vectors = vectors.astype(float)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        keys = keys.reshape(len(keys), TABLES, PROBES)
        count = np.zeros(len(ids), np.int64)
        left, right = [], []
        for start in range(0, len(ids), STRIP):
            near = vectors[start : start + STRIP] @ vectors.T >= cosine
            i, j = np.nonzero(near)
            i += start
            fits = (i < j) & ((side[i] == 2) | (side[i] != side[j]))
            i, j = i[fits], j[fits]
            for part in range(0, len(i), 20_000):
                a, b = i[part : part + 20_000], j[part : part + 20_000]
                shared = keys[a][:, :, :, None] == keys[b][:, :, None, :]
                first = np.where(shared, keys[a][:, :, :, None], np.iinfo(np.int64).max).min(axis=(1, 2, 3))
                here = first == key[0]
                a, b = a[here], b[here]
                np.add.at(count, a, copies[b])
                np.add.at(count, b, copies[a])
                left.append(a)
                right.append(b)
        if count.any():
            label = lowest_labels(ids, np.concatenate(left), np.concatenate(right))
            for i in np.flatnonzero(count):
                yield int(ids[i]), int(count[i]), int(label[i])

    order = members.repartition("cell").sortWithinPartitions("cell")
    order = order.select("cell", "key", "side", "id", "copies", "keys", "vector")
    return map_rows(order, rows, "id bigint, n_links bigint, label bigint")


def lowest_labels(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest id reachable over the links a-b."""
    label = ids.copy()
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        if (label == before).all():
            return label


def near_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """(id, n_links, component_id) of each row of ``table``.

    ``n_links`` counts the other vectors with at least this cosine, copies included.
    ``component_id`` is the smallest id reachable over links, the row's own included.
    Vectors that are null, empty or zero, or have null or non-finite components, have no
    links, nor do rows with a null id.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.filter("id IS NOT NULL AND size(vector) > 0").filter(~bad & F.exists("vector", lambda x: x != 0))
    classes = materialize(
        sound.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "near_vectors"
    )
    named = classes.withColumnRenamed("first", "id")
    keys = materialize(keys_of(named), "near_vectors")
    exploded = keys.select("id", F.explode("keys").alias("key")).distinct()
    buckets = exploded.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    cells = exploded.join(buckets, "key").select("key", "id", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least("own", other).alias("low"),
            F.greatest("own", other).alias("high"),
            F.when(F.col("own") == other, 2).otherwise((F.col("own") > other).cast("int")).alias("side"),
        ),
    )
    cells = cells.withColumn("own", own).select("key", "id", F.explode(pairs).alias("pair"))
    members = cells.join(keys, "id").join(named, "id").select(
        F.struct("key", "pair.low", "pair.high").alias("cell"), "key", "pair.side", "id", "copies", "keys", "vector"
    )
    found = materialize(cell_links(members, cosine), "near_vectors")
    copies = sound.join(classes, "vector").select("id", "first", "copies")
    labels = connected_components(
        found.select("id", "label").union(copies.filter("copies > 1").select("id", "first"))
    ).withColumnRenamed("id", "node")
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("n"))
    linked = copies.join(counts, "first", "left").select(
        F.col("id").alias("node"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = linked.groupBy("node").agg(F.max("n_links").alias("n_links"))
    return (
        rows.select("id")
        .join(linked.withColumnRenamed("node", "id"), "id", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
