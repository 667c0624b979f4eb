"""Where jobs keep their state and intermediate tables.

Streaming checkpoints, per-batch output folders and any table written to cut lineage
live under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; only a local-mode session without it (a test or a
laptop run) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="spanscape-")
    spark.conf.set(CHECKPOINT_DIR, root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/spanscape/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(data_dir: str, name: str) -> str:
    """The parquet table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream can watch: ``path`` itself as a one-match glob.

    A file stream needs a directory or a glob; writing the last character as a
    character class turns a single file (or folder) into a glob that matches exactly it.
    A path that is already a glob is returned unchanged.
    """
    path = path.rstrip("/")
    if any(c in path for c in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and return the table read back.

    Used where a plan would otherwise compute an expensive input twice (for example a
    decode feeding both a count table and the rows it numbers).  The written table cuts
    the lineage, so a lost executor re-reads files instead of re-running the decode.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
