"""Mixes sources in tempered proportions and repeats small ones for whole or part epochs.

A source's share of all tokens is raised to an exponent between 0 (all sources alike) and
1 (as they are), then normalised.  The exponent is found by bisection: the smallest for
which no source is repeated more often than allowed, or the one that gives a wanted
entropy.  The total budget is the smallest with which no source loses a document.

A source's budget is spent in blocks.  Each block is a permutation of the whole source; the
last one stops when the budget is used up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscape.session import materialize

# Pieces of a permutation whose tokens are summed before one of them is cut exactly.
CELLS = 4096


def tempered(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Each source's weight: its tokens to the power ``exponent``, summing to 1."""
    top = max(tokens.values())
    raised = {source: (count / top) ** exponent for source, count in tokens.items()}
    total = sum(raised.values())
    return {source: value / total for source, value in raised.items()}


def epochs(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """How often each source is read if the one read least is read once."""
    rates = {source: weight / tokens[source] for source, weight in tempered(tokens, exponent).items()}
    least = min(rates.values())
    return {source: rate / least for source, rate in rates.items()}


def entropy(weights: dict[str | None, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] from which ``holds`` is true; 1 if there is none."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixing_exponent(
    tokens: dict[str | None, int], max_epochs: float | None = None, target_entropy: float | None = None
) -> float:
    """The exponent that meets both limits given: the flattest mix they allow."""

    def holds(exponent: float) -> bool:
        few = max_epochs is None or max(epochs(tokens, exponent).values()) <= max_epochs
        return few and (target_entropy is None or entropy(tempered(tokens, exponent)) <= target_entropy)

    return bisect(holds)


def mix_sources(
    docs: DataFrame,
    max_epochs: float | None = 2.0,
    target_entropy: float | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """``docs`` with each row as often as its source's budget asks for, once at least.

    Adds ``n_tokens`` (words parted by white space), ``epoch`` (from 1) and ``mix_order``:
    rows of a source and epoch sorted by it are that epoch's permutation.  Columns of those
    names are replaced.  A null source is a source of its own.  Null and empty texts have no
    tokens and cost no budget.  Sources without any token are read once.  The driver holds
    one row per source.
    """
    docs = docs.drop("n_tokens", "epoch", "mix_order")
    words = F.size(F.array_remove(F.split(F.coalesce(text_column, F.lit("")), r"\s+"), ""))
    counted = docs.withColumn("n_tokens", words.cast("bigint"))
    slim = counted.select(F.col(source_column).alias("_source"), F.col(id_column).alias("_id"), "n_tokens")
    totals = {r._source: r.n for r in slim.groupBy("_source").agg(F.sum("n_tokens").alias("n")).collect()}
    filled = {source: n for source, n in totals.items() if n}
    times = epochs(filled, mixing_exponent(filled, max_epochs, target_entropy)) if filled else {}
    # Rounding must not cost a source a whole epoch.
    plan = [(s, int(times.get(s, 1) + 1e-9), int((times.get(s, 1) + 1e-9) % 1 * n)) for s, n in totals.items()]
    # Written first, so that Spark sees how small the plan is and leaves the documents in place.
    plan = materialize(docs.sparkSession.createDataFrame(plan, "_source string, _whole int, _rest bigint"), "mixing")
    cuts = _last_blocks(slim, plan, seed)
    plan = materialize(plan.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left"), "mixing")

    joined = counted.join(plan, F.col(source_column).eqNullSafe(F.col("_source")))
    last = F.coalesce(_order(F.col(id_column), F.col("_whole") + 1, seed) <= F.col("_cut"), F.lit(False))
    each = F.explode(F.sequence(F.lit(1), F.col("_whole") + last.cast("int"))).alias("epoch")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, "n_tokens", each).withColumn(
        "mix_order", _order(F.col(id_column), F.col("epoch"), seed)
    )


def _order(doc: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(doc, epoch, F.lit(seed))


def _last_blocks(slim: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """(_cut_source, _cut): the order value at which each source's last block stops.

    Tokens are summed over cells of the permutation first, so only the one cell in which the
    budget ends is sorted.
    """
    part = plan.filter("_rest > 0").withColumnRenamed("_source", "_cut_source")
    rows = slim.join(part, F.col("_source").eqNullSafe(F.col("_cut_source"))).select(
        "_cut_source", "_rest", "n_tokens", _order(F.col("_id"), F.col("_whole") + 1, seed).alias("at")
    )
    rows = rows.withColumn("cell", F.shiftright("at", 64 - int(math.log2(CELLS))))
    before = Window.partitionBy("_cut_source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("_cut_source", "_rest", "cell").agg(F.sum("n_tokens").alias("n"))
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = cells.filter("before <= _rest AND before + n > _rest").select(
        F.col("_cut_source").alias("s"), F.col("cell").alias("c"), "before"
    )
    inside = rows.join(ends, F.col("_cut_source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
    so_far = Window.partitionBy("_cut_source").orderBy("at")
    inside = inside.withColumn("used", F.col("before") + F.sum("n_tokens").over(so_far))
    # With no row inside the budget, the block stops just before the cell's first row.
    stop = F.coalesce(F.max(F.when(F.col("used") <= F.col("_rest"), F.col("at"))), F.min("at") - 1)
    return inside.groupBy("_cut_source").agg(stop.alias("_cut"))
