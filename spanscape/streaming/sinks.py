"""Per-micro-batch folders: an idempotent, restart-safe sink for ``foreachBatch``.

Batch ``b`` of a query writes its rows to ``<root>/batch_id=<b>`` with overwrite.  A
batch that is replayed after a failure (Spark replays the planned offsets of an
unfinished batch) replaces its own folder, so the union of folders never loses or
repeats rows, and several outputs of one batch stay consistent.  Readers see the
folders as one table partitioned by ``batch_id``.

Batches are numbered from 0 again by a stream with a new checkpoint.  Outputs that such a
stream adds to have one more level, ``<root>/run=<r>/batch_id=<b>``, where ``r`` names the
checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spanscape.session import path_exists

BATCH_COLUMN = "batch_id"
RUN_COLUMN = "run"


def current_run(batch: DataFrame) -> str:
    """Id of the stream that ``batch`` belongs to, which it keeps as long as its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_folder(root: str, batch_id: int, run: str | None = None) -> str:
    of_run = f"/{RUN_COLUMN}={run}" if run else ""
    return f"{root.rstrip('/')}{of_run}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, run: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id, run))


def write_batch_row(spark: SparkSession, root: str, batch_id: int, row: dict, run: str | None = None) -> None:
    """Write one small JSON row for a micro-batch straight to the file system.

    Per-batch bookkeeping (a handful of numbers) does not need a Spark job; the file is
    replaced when the batch is replayed, like :func:`write_batch` folders.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{batch_folder(root, batch_id, run)}/part-00000.json")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray((json.dumps(row) + "\n").encode("utf-8")))
    finally:
        out.close()


def read_batches(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    keep_batch_id: bool = False,
    fmt: str = "parquet",
    keep_run: bool = False,
) -> DataFrame:
    """All batch folders under ``root`` as one table with ``schema`` (empty when none yet).

    ``run`` is null in outputs of a single run.
    """
    places = [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(RUN_COLUMN, T.StringType())]
    full = T.StructType([*schema.fields, *places])
    if not path_exists(spark, root):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).format(fmt).load(root)
    kept = [BATCH_COLUMN] * keep_batch_id + [RUN_COLUMN] * keep_run
    return df.select(*schema.fieldNames(), *kept)
