"""Tables of running totals that a stream adds to.

Each micro-batch is aggregated on its own and its totals are written to the batch's folder.
Totals merge in any order (counts add up, first and last times take the least and greatest),
so the table is the merged content of all folders.  It is right for any batching, for
messages that arrive late or out of order, and after a restart: a batch that is replayed
replaces its folder.  At intervals the whole table is written once, so readers merge only
that table and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanscape.streaming.sinks import BATCH_COLUMN, batch_folder, read_batches

# Micro-batches between two tables written as a whole.
COMPACT_EVERY = 50


@dataclass(frozen=True)
class Totals:
    """Running totals under ``root``: ``schema`` without the columns in ``merge`` is the key."""

    root: str
    schema: T.StructType
    merge: dict[str, Callable[[str], Column]]
    compact_every: int = COMPACT_EVERY

    @property
    def whole(self) -> str:
        return f"{self.root}_whole"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write the totals of one micro-batch, replacing an earlier attempt."""
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(batch_folder(self.root, batch_id))
        self.compact(batch.sparkSession, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the table as a whole if it is time to, as of the batch ``batch_id``."""
        if batch_id % self.compact_every == self.compact_every - 1:
            table = self.current(spark, before=batch_id)
            table.write.mode("overwrite").parquet(batch_folder(self.whole, batch_id))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table as of the last batch; ``before`` leaves out whole tables from that batch on."""
        tables = read_batches(spark, self.whole, self.schema, keep_batch_id=True)
        if before is not None:
            tables = tables.where(F.col(BATCH_COLUMN) < F.lit(before))
        last = tables.agg(F.max(BATCH_COLUMN)).first()[0]
        rows = read_batches(spark, self.root, self.schema, keep_batch_id=True)
        if last is not None:
            since = rows.where(F.col(BATCH_COLUMN) > F.lit(last))
            rows = tables.where(F.col(BATCH_COLUMN) == F.lit(last)).unionByName(since)
        key = [c for c in self.schema.fieldNames() if c not in self.merge]
        return rows.groupBy(*key).agg(*(how(c).alias(c) for c, how in self.merge.items()))
