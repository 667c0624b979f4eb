"""Count-window throughput blocks over a stream, and per-batch service metrics.

Blocks of a topic partition can span micro-batches and restarts.  Each batch is numbered with
the same bucketed operator as a batch job, so no task gets a whole partition.  What is carried
from batch to batch is one small row per partition: its open block.  Topic partitions must
arrive in offset order across micro-batches, as Kafka delivers them; an offset that arrives
after a larger one already counted stops the query instead of producing wrong blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spanscape.operators.throughput import DEFAULT_BLOCK, OFFSET_BUCKET, number_events
from spanscape.streaming.sinks import BATCH_COLUMN, batch_folder, read_batches, write_batch

# A part of a block, or a whole one if it holds n events.  An open block may still be empty.
PIECE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("block", "events", "first_offset", "last_offset", "first_us", "last_us")),
    ]
)
# Blocks of a row of service metrics that are listed at once.
BLOCKS_AT_ONCE = 10_000


def _pieces(events: DataFrame, before: DataFrame, n: int) -> DataFrame:
    """The blocks that a batch's events fall into, joined with the open blocks ``before`` it."""
    numbered = number_events(events, ["partition"], ["offset"], [F.floor(F.col("offset") / OFFSET_BUCKET).cast("long")])
    counted = before.select(
        "partition", (F.col("block") * n + F.col("events")).alias("total"), F.col("last_offset").alias("counted_to")
    )
    late = F.concat(
        F.lit("partition "), F.col("partition"), F.lit(": offset "), F.col("offset"),
        F.lit(" arrived after offset "), F.col("counted_to"),
    )
    index = F.coalesce("total", F.lit(0)) + F.col("event_index")
    index = F.when(F.col("offset") <= F.col("counted_to"), F.raise_error(late).cast("long")).otherwise(index)
    placed = numbered.join(counted, "partition", "left").withColumn("block", F.floor(index / n).cast("long"))
    new = placed.groupBy("partition", "block").agg(
        F.count("*").alias("events"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min_by("us", "offset").alias("first_us"),
        F.max_by("us", "offset").alias("last_us"),
    )
    return new.unionByName(before).groupBy("partition", "block").agg(
        F.sum("events").alias("events"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_us", "first_offset").alias("first_us"),
        F.max_by("last_us", "last_offset").alias("last_us"),
    )


def _open_blocks(pieces: DataFrame, n: int) -> DataFrame:
    """Each partition's last piece, or an empty next block if that piece is full."""
    last = pieces.groupBy("partition").agg(F.max_by(F.struct(*PIECE_SCHEMA.fieldNames()[1:]), "block").alias("p"))
    full = F.col("p.events") == n
    return last.select(
        "partition",
        F.when(full, F.col("p.block") + 1).otherwise(F.col("p.block")).alias("block"),
        F.when(full, F.lit(0)).otherwise(F.col("p.events")).alias("events"),
        F.when(~full, F.col("p.first_offset")).alias("first_offset"),
        F.col("p.last_offset").alias("last_offset"),
        F.when(~full, F.col("p.first_us")).alias("first_us"),
        F.col("p.last_us").alias("last_us"),
    )


def start_message_blocks(
    events: DataFrame,
    blocks_dir: str,
    checkpoint: str,
    n: int = DEFAULT_BLOCK,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each full block of ``n`` events per partition once, when its nth event arrives.

    ``events`` is a stream with partition, offset and timestamp of converted messages.
    """
    if n < 1:
        raise ValueError("a block holds at least one event")
    spark = events.sparkSession
    opened, scratch = f"{blocks_dir}_open", f"{blocks_dir}_events"

    def process(batch: DataFrame, batch_id: int) -> None:
        # Numbering reads the events twice, so what it needs of them is written first.
        write_batch(batch, scratch, 0)
        slim = spark.read.schema(batch.schema).parquet(batch_folder(scratch, 0))
        before = read_batches(spark, opened, PIECE_SCHEMA, keep_batch_id=True)
        before = before.where(F.col(BATCH_COLUMN) == F.lit(batch_id - 1)).drop(BATCH_COLUMN)
        write_batch(_pieces(slim, before, n), f"{blocks_dir}/pieces", batch_id)
        pieces = spark.read.schema(PIECE_SCHEMA).parquet(batch_folder(f"{blocks_dir}/pieces", batch_id))
        write_batch(_open_blocks(pieces, n), opened, batch_id)

    slim = events.select("partition", "offset", F.unix_micros(F.col("timestamp")).alias("us"))
    writer = slim.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_blocks(spark: SparkSession, blocks_dir: str, n: int = DEFAULT_BLOCK) -> DataFrame:
    """The full blocks of ``n`` events emitted so far."""
    pieces = read_batches(spark, f"{blocks_dir}/pieces", PIECE_SCHEMA).where(F.col("events") == F.lit(n))
    elapsed = F.floor((F.col("last_us") - F.col("first_us")) / 1000).cast("long").alias("elapsed_ms")
    return pieces.select("partition", "block", "events", "first_offset", "last_offset", elapsed)


def processing_time_per_thousand(metrics: DataFrame, per: int = 1000) -> DataFrame:
    """Wall-clock milliseconds the service took for each successive ``per`` converted records.

    ``metrics`` has one row per micro-batch (batch_id, records, started_ms,
    finished_ms).  Records are assumed to be converted at an even pace within a batch,
    so the wall-clock time of the k-th record is interpolated inside its batch; block i
    runs from record i*per to record i*per+per-1.  The metrics table has one row per
    batch, so the running sum over it is cheap.
    """
    running = Window.orderBy("started_ms", "batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    batches = metrics.where(F.col("records") > 0).select(
        "batch_id",
        "records",
        "started_ms",
        "finished_ms",
        (F.sum("records").over(running) - F.col("records")).alias("before"),
    )
    last_block = F.floor((F.col("before") + F.col("records")) / F.lit(per)).cast("long")
    first_block = F.floor(F.col("before") / F.lit(per)).cast("long")
    # In two steps, so that no row holds an array as long as its batch.
    starts = F.explode(F.sequence(first_block, last_block, F.lit(BLOCKS_AT_ONCE).cast("long"))).alias("start")
    ranges = batches.select("*", last_block.alias("last"), starts)
    ends = F.least("last", F.col("start") + (BLOCKS_AT_ONCE - 1))
    marks = ranges.select("*", F.explode(F.sequence("start", ends)).alias("block"))

    def at(index: Column) -> Column:
        frac = (index - F.col("before")) / F.col("records")
        return F.col("started_ms") + frac * (F.col("finished_ms") - F.col("started_ms"))

    start_idx = F.col("block") * per
    end_idx = F.col("block") * per + (per - 1)

    def in_batch(idx: Column) -> Column:
        return (idx >= F.col("before")) & (idx < F.col("before") + F.col("records"))

    per_block = marks.groupBy("block").agg(
        F.min(F.when(in_batch(start_idx), at(start_idx + 1))).alias("start_ms"),
        F.max(F.when(in_batch(end_idx), at(end_idx + 1))).alias("end_ms"),
    )
    return per_block.where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()).select(
        "block",
        F.lit(per).cast("long").alias("events"),
        F.round(F.col("end_ms") - F.col("start_ms")).cast("long").alias("elapsed_ms"),
    )
