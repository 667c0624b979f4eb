"""Documents whose word-shingle sets are similar, found with signature trees.

1. Each text becomes the set of its word shingles; texts with equal sets form one class.
2. Min-hash keys gather the classes that can be similar at all into clusters: classes
   that share a key are joined, directly or through others.
3. Each cluster becomes a signature tree.  A leaf holds a set's token bitmap and size; an
   inner node holds the OR of its children's bitmaps and their range of sizes.  The tree
   is traversed against itself: a pair of nodes is left out as soon as the largest overlap
   that any two sets below them can have is too small.  Pairs of leaves are compared by
   their whole sets.  Pairs already joined through others are skipped, so a large group of
   near copies costs about as many comparisons as it has members.
4. A cluster too large for one task is cut into blocks that share its first member, then
   blocks are compared with each other where a block's sets are not yet all joined.

A pair at the threshold itself fails to share a key with a probability of five in a
million, and more similar pairs far less often.  Everything else is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscape.llm.components import connected_components
from spanscape.llm.rows import ROW, map_rows, possibly_among, with_row_keys
from spanscape.llm.shingles import min_hash_keys, shingle_set
from spanscape.session import materialize

BANDS, BAND_ROWS = 32, 4
BITS = 4096
FAN_OUT = 8
# Shingles in one block of a cluster: 8 MB of hashes.
BLOCK_SHINGLES = 1_000_000


class Node:
    """A set (leaf) or a group of nodes, with what bounds the overlap of any set below it."""

    __slots__ = ("bits", "children", "first", "joined", "largest", "smallest", "spare")

    def __init__(self, bits: int, smallest: int, largest: int, spare: int, first: int, children: list[Node]):
        self.bits, self.smallest, self.largest, self.spare = bits, smallest, largest, spare
        self.first, self.children, self.joined = first, children, not children


def leaf(index: int, hashes: np.ndarray) -> Node:
    mask = np.zeros(BITS, bool)
    mask[(hashes >> np.uint64(52)).astype(np.int64)] = True
    bits = int.from_bytes(np.packbits(mask).tobytes(), "big")
    return Node(bits, len(hashes), len(hashes), len(hashes) - bits.bit_count(), index, [])


def parent(children: list[Node]) -> Node:
    bits = 0
    for child in children:
        bits |= child.bits
    return Node(
        bits,
        min(c.smallest for c in children),
        max(c.largest for c in children),
        max(c.spare for c in children),
        children[0].first,
        children,
    )


class SignatureTree:
    """Finds which of some sets are linked, directly or through each other."""

    def __init__(self, sets: list[np.ndarray], groups: list[int], percent: int):
        """``groups``: sets with the same number are known to be linked already."""
        self.sets, self.percent = sets, percent
        self.links: list[tuple[int, int]] = []
        first: dict[int, int] = {}
        self.up = [first.setdefault(group, i) for i, group in enumerate(groups)]
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        nodes = [leaf(i, sets[i]) for i in order]
        while len(nodes) > 1:
            nodes = [parent(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        for root in nodes:
            self.within(root)

    def top(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def within(self, node: Node) -> None:
        """Compare all sets below ``node`` with each other."""
        for child in node.children:
            self.within(child)
        for i, a in enumerate(node.children):
            for b in node.children[:i]:
                self.between(a, b)
        if node.children:
            tops = {self.top(c.first) for c in node.children}
            node.joined = len(tops) == 1 and all(c.joined for c in node.children)

    def between(self, a: Node, b: Node) -> None:
        """Compare each set below ``a`` with each below ``b``."""
        if a.joined and b.joined and self.top(a.first) == self.top(b.first) or not self.possible(a, b):
            return
        if not a.children and not b.children:
            x, y = self.sets[a.first], self.sets[b.first]
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= self.percent * (len(x) + len(y) - both):
                self.links.append((a.first, b.first))
                self.up[self.top(a.first)] = self.top(b.first)
        elif a.children and (not b.children or a.largest >= b.largest):
            for child in a.children:
                self.between(child, b)
        else:
            for child in b.children:
                self.between(a, child)

    def possible(self, a: Node, b: Node) -> bool:
        """Whether sets below ``a`` and ``b`` can overlap enough.

        Tokens that two sets share have their bits in both bitmaps.  A set has ``spare``
        tokens more than bits at most, so it shares at most the common bits plus those.
        """
        if 100 * a.largest < self.percent * b.smallest or 100 * b.largest < self.percent * a.smallest:
            return False
        most = (a.bits & b.bits).bit_count() + min(a.spare, b.spare)
        return (100 + self.percent) * most >= self.percent * (a.smallest + b.smallest)


def signatures(docs: DataFrame, id_column: str, text_column: str, k: int) -> DataFrame:
    """(id, n_shingles, set_hash, set_sum, keys) of each row."""

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text in texts:
            hashes = shingle_set(text, k)
            if not len(hashes):
                yield doc, 0, None, None, None
                continue
            xor, total = np.bitwise_xor.reduce(hashes), np.add.reduce(hashes)
            keys = min_hash_keys(hashes, BANDS, BAND_ROWS)
            yield doc, len(hashes), int(xor.view(np.int64)), int(total.view(np.int64)), keys

    return map_rows(
        docs.select(id_column, text_column),
        rows,
        "id bigint, n_shingles bigint, set_hash bigint, set_sum bigint, keys array<bigint>",
    )


def tree_links(members: DataFrame, percent: int, k: int) -> DataFrame:
    """(a, b): links that join the similar sets of each cell.

    ``members`` has (cell, id, known, text): one signature tree is built for each cell,
    and rows of a cell with the same ``known`` are taken as linked already.
    """

    def cells(rows: Iterable[tuple]) -> Iterator[tuple]:
        cell, ids, known, sets = None, [], [], []
        for key, doc, group, text in rows:
            if key != cell:
                yield from links(ids, known, sets)
                cell, ids, known, sets = key, [], [], []
            ids.append(doc)
            known.append(group)
            sets.append(shingle_set(text, k))
        yield from links(ids, known, sets)

    def links(ids: list[int], known: list[int], sets: list[np.ndarray]) -> Iterator[tuple]:
        for i, j in SignatureTree(sets, known, percent).links:
            yield ids[i], ids[j]

    sorted_cells = members.repartition("cell").sortWithinPartitions("cell")
    return map_rows(sorted_cells.select("cell", "id", "known", "text"), cells, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75, k: int = 5
) -> DataFrame:
    """(id, n_shingles, component_id) of each row of ``docs``.

    Two documents are linked when their sets of distinct ``k``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  ``component_id`` is the smallest id reachable
    over links, the row's own included.  Rows without words (null or blank text) have no
    shingles and no links.  Rows that share an id count as linked.  A row with a null id
    keeps a null component.
    """
    signed = materialize(signatures(docs, id_column, text_column, k), "near_duplicates")
    filled = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = filled.groupBy("set_hash", "set_sum").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n"), F.count("*").alias("copies")
    )
    copies = (
        filled.select("id", "set_hash", "set_sum")
        .join(classes.filter("copies > 1").withColumnRenamed("id", "first"), ["set_hash", "set_sum"])
        .filter("id != first")
        .select("id", "first", "set_hash", "set_sum")
    )
    copies = materialize(copies, "near_duplicates")
    clusters = materialize(_clusters(filled, classes, copies), "near_duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = possibly_among(texts, clusters)
    members = clusters.join(texts, "id")
    first = materialize(tree_links(_blocks(members), percent, k), "near_duplicates")
    large = clusters.filter("blocks > 1")
    links = first.union(copies.select("id", "first"))
    if not large.isEmpty():
        links = links.union(tree_links(_block_pairs(large, connected_components(first), texts), percent, k))
    labels = connected_components(links)
    return signed.join(labels, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _clusters(filled: DataFrame, classes: DataFrame, copies: DataFrame) -> DataFrame:
    """(id, cluster, block, blocks) of each class that shares a min-hash key with another.

    Most keys belong to one class alone, and most others to two, which their least and greatest
    id name.  Only the keys of more classes are looked up again, from a written table, so that
    Spark can see whether it is small enough to leave the signatures in place.
    """
    keyed = filled.join(copies.select("id", "set_hash", "set_sum"), ["id", "set_hash", "set_sum"], "left_anti")
    keyed = keyed.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    shared = materialize(shared.filter("first < last"), "near_duplicates")
    many = materialize(shared.filter("n > 2").select("key", "first"), "near_duplicates")
    others = keyed.join(many, "key").select("id", "first").filter("id > first")
    clusters = connected_components(shared.select(F.col("last").alias("id"), "first").union(others).distinct())
    sized = clusters.join(classes.select("id", "n"), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return sized.join(blocks, "component").select(
        "id",
        F.col("component").alias("cluster"),
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
        "blocks",
    )


def _blocks(members: DataFrame) -> DataFrame:
    """One cell per block of a cluster; the cluster's first member is in all of them."""
    everywhere = F.col("id") == F.col("cluster")
    blocks = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    return members.select("cluster", "id", F.explode(blocks).alias("block"), "text").select(
        F.struct("cluster", "block").alias("cell"), "id", F.col("id").alias("known"), "text"
    )


def _block_pairs(large: DataFrame, joined: DataFrame, texts: DataFrame) -> DataFrame:
    """Cells that compare what the blocks of a large cluster have left apart.

    Most sets of a large cluster are linked with its largest group by now.  The rest are
    dealt to blocks of their own, and each of these meets each block of the cluster.
    """
    labelled = large.join(joined, "id", "left").withColumn("known", F.coalesce("component", "id"))
    sizes = labelled.groupBy("cluster", "known").agg(F.count("*").alias("size"))
    main = sizes.groupBy("cluster").agg(F.max_by("known", "size").alias("main"), F.count("*").alias("groups"))
    labelled = labelled.join(main.filter("groups > 1"), "cluster")
    rest = labelled.filter("known != main")
    rest_blocks = rest.groupBy("cluster").agg(F.ceil(F.count("*") / 1000).cast("int").alias("rests"))
    with_rests = labelled.join(rest_blocks, "cluster")
    each = F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("rest")
    against = with_rests.select("cluster", "block", each, "id", "known")
    own = F.pmod(F.xxhash64("id", F.lit(1)), "rests").cast("int").alias("rest")
    probes = (
        with_rests.filter("known != main")
        .select("cluster", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "known")
        .select("cluster", "block", "rest", "id", "known")
    )
    # Written first, so that Spark sees how small the cells are and leaves the other texts in place.
    cells = materialize(against.union(probes).distinct(), "near_duplicates").join(texts, "id")
    return cells.select(F.struct("cluster", "block", "rest").alias("cell"), "id", "known", "text")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by keys of their own: copies go even if they share an id or have none,
    and different texts stay.  A row without an id is kept only if its whole group has none.
    """
    keyed = with_row_keys(docs, "near_duplicates")
    found = near_duplicates(keyed, ROW, text_column, percent).select(F.col("id").alias(ROW), "component_id")
    found = materialize(found.join(keyed.select(ROW, F.col(id_column).alias("id")), ROW), "near_duplicates")
    first = F.min(F.struct(F.col("id").isNull(), "id", ROW)).getField(ROW)
    kept = found.groupBy("component_id").agg(first.alias(ROW))
    dropped = materialize(found.select(ROW).join(kept, ROW, "left_anti"), "near_duplicates")
    return keyed.join(dropped, ROW, "left_anti").drop(ROW)
