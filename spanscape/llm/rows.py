"""Helpers to run a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanscape.session import materialize

# Rows of one Arrow batch sent back to Spark; keeps long texts from piling up in a worker.
BATCH_ROWS = 2000
ROW = "_row"
# Bits of a row's key that hold its place in the file.
INDEX_BITS = 36
# File names of more bytes are not sent to every task.
BROADCAST_BYTES = 50_000_000
# A filter has this many bits for each id that it holds, and at most 64 MB.
BITS_PER_ID = 16
MOST_FILTER_BITS = 1 << 29
BITMAP_BITS = 32_768


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a key of its own for each row in column ``ROW``, as ids can be null or repeated.

    The key is the number of the row's file and its place there, so it is the same each time
    the row is read, however tasks split the files.  Rows that don't come straight from files
    are written first, under ``name``.
    """
    if not df._jdf.queryExecution().analyzed().children().isEmpty() or not df.inputFiles():
        df = materialize(df, name)
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    names = sorted(row[0] for row in placed.select("_file").distinct().collect())
    numbers = df.sparkSession.createDataFrame(list(enumerate(names)), "_number bigint, _file string")
    if sum(map(len, names)) <= BROADCAST_BYTES:
        numbers = F.broadcast(numbers)
    key = F.shiftleft("_number", INDEX_BITS) + F.col("_index")
    return placed.join(numbers, "_file").withColumn(ROW, key).drop("_file", "_index", "_number")


def possibly_among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``id`` is not in ``ids``; none that is in it goes.

    A join with ``ids`` that shuffles then has few rows of ``df`` to move.  Each id sets one bit of
    a bitmap that every task gets.  Beyond some 30 million ids the bitmap stops growing and
    lets more rows pass.
    """
    bits = min(MOST_FILTER_BITS, max(BITMAP_BITS, BITS_PER_ID * ids.count()))
    place = F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(bits))
    placed = ids.select(place.alias("_place")).select(
        F.expr(f"_place div {BITMAP_BITS}").alias("_part"), (F.col("_place") % BITMAP_BITS).alias("_bit")
    )
    # Dealt by part first, as a bitmap takes more room than the ids that one task has for it.
    bitmaps = placed.repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    found = df.withColumn("_place", place).withColumn("_part", F.expr(f"_place div {BITMAP_BITS}"))
    byte = f"conv(hex(substring(_bitmap, cast(_place % {BITMAP_BITS} div 8 as int) + 1, 1)), 16, 10)"
    return (
        found.join(F.broadcast(bitmaps), "_part")
        .filter(F.expr(f"getbit(cast({byte} as bigint), cast(_place % 8 as int)) = 1"))
        .select(*df.columns)
    )


def map_rows(
    df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """``rows`` applied to each partition's tuples; it yields tuples of ``schema``.

    Values arrive as plain Python objects, so a null is None in a column of any type.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for row in rows(tuples(batches)):
            out.append(row)
            if len(out) == BATCH_ROWS:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
        )

    return df.mapInArrow(run, schema)
