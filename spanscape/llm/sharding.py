"""A uniform shuffle of a table into shards of exactly planned sizes.

1. Draw how many rows each piece of the input sends to each shard.  A piece is a range of a
   file's rows.  This matrix follows the multivariate hypergeometric law, so its sums are
   exact: every piece sends all it has, and shard sizes differ by one row at most.
2. Permute each piece locally and cut it at the counts drawn.
3. Exchange the rows, and permute again inside each shard.

Every step works on bounded parts: a piece, or one of the cells that a shard's second
permutation is cut into.  Wide columns move once, in the exchange.

Rows are told apart by their file and their place in it, so repeated rows are dealt like any
others, and neither the number of cores nor a lost executor changes where a row goes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscape.llm.rows import ROW, with_row_keys
from spanscape.session import materialize

CELL_ROWS = 10_000
# Rows of a piece: 2**17 at most.
PIECE_BITS = 17


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """``rows`` dealt to shards as evenly as possible, larger shards first."""
    return np.full(shards, rows // shards) + (np.arange(shards) < rows % shards)


def communication_matrix(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each piece sends to each shard, drawn with exact sums."""
    rng = np.random.default_rng(seed)
    left = shard_sizes(sum(counts), shards)
    matrix = []
    for count in counts:
        row = rng.multivariate_hypergeometric(left, count, method="marginals") if count else np.zeros_like(left)
        left = left - row
        matrix.append(row.tolist())
    return matrix


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``table`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Columns of ``table`` named ``shard`` or ``slot`` are replaced.  An empty table stays
    empty.  The driver holds one small row per piece.
    """
    if replaced := {"shard", "slot"} & {*table.columns}:
        table = table.drop(*replaced)
    placed = with_row_keys(table, "sharding").withColumn("_part", F.shiftright(ROW, PIECE_BITS))
    placed = placed.withColumn("_first", F.xxhash64("_row", F.lit(seed))).withColumn(
        "_second", F.xxhash64("_row", F.lit(seed + 1))
    )
    places = placed.select("_part", "_first", "_row")
    counts = sorted((r._part, r["count"]) for r in places.groupBy("_part").count().collect())
    rows = sum(count for _, count in counts)
    matrix = communication_matrix([count for _, count in counts], shards, seed)
    ends = [(part, np.cumsum(row)[:-1].tolist()) for (part, _), row in zip(counts, matrix, strict=True)]
    ends = table.sparkSession.createDataFrame(ends, "_part bigint, ends array<bigint>")

    # The row at which each shard's share of a piece ends, as a (hash, row) pair.
    order = Window.partitionBy("_part").orderBy("_first", "_row")
    ranked = places.withColumn("rank", F.row_number().over(order)).join(ends, "_part")
    cuts = (
        ranked.filter(F.array_contains("ends", F.col("rank").cast("bigint")))
        .groupBy("_part")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "_first", "_row"))).alias("cuts"))
    )
    # A share can be empty: one cut can end several shares, and a null one ends before all rows.
    cuts = ends.join(cuts, "_part", "left").select(
        "_part",
        F.transform("ends", lambda end: F.get(F.filter("cuts", lambda cut: cut["rank"] == end), F.lit(0))).alias("cuts"),
    )
    # Written first, so that Spark sees how small the cuts are and leaves the rows in place.
    cuts = materialize(cuts, "sharding")
    last = F.struct("_first", "_row")
    before = F.filter("cuts", lambda cut: cut.isNull() | (F.struct(cut["_first"], cut["_row"]) < last))
    dealt = placed.join(cuts, "_part").withColumn("shard", F.size(before))

    cells = max(1, rows // shards // CELL_ROWS)
    dealt = dealt.withColumn("_cell", F.pmod("_second", F.lit(cells)).cast("int"))
    in_order = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("shard", "_cell").count()
    offsets = sizes.select("shard", "_cell", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("_offset"))
    offsets = materialize(offsets, "sharding")
    within = Window.partitionBy("shard", "_cell").orderBy("_second", "_row")
    dealt = dealt.withColumn("_rank", F.row_number().over(within)).join(offsets, ["shard", "_cell"])
    slot = (F.col("_offset") + F.col("_rank") - 1).cast("bigint").alias("slot")
    return dealt.select(*(F.col(f"`{c}`") for c in table.columns), "shard", slot)
