"""Landscape records stored grouped by token, so one landscape is read without the rest.

Records are written partitioned by a folder named after the SHA-256 of the token's UTF-8
bytes.  This keeps every token distinct (case, white space, the empty token), and never meets
the special handling Spark gives to empty or escaped partition values.  Before the
write, rows are rebalanced by that folder; adaptive execution splits a landscape that
holds a large share of all records over several tasks and packs the long tail of small
ones together, so files stay few and no task gets a whole hot landscape.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TOKEN_FOLDER = "token_group"


def token_folder(token: Column) -> Column:
    """Folder name of a landscape token."""
    return F.concat(F.lit("t"), F.sha2(token.cast("binary"), 256))


def token_folder_name(token: str) -> str:
    """:func:`token_folder` of a Python string, to address one landscape's folder."""
    return "t" + hashlib.sha256(token.encode("utf-8")).hexdigest()


def write_records_by_token(records: DataFrame, path: str) -> None:
    """Write ``records`` under ``path`` with one folder per landscape token."""
    grouped = records.withColumn(TOKEN_FOLDER, token_folder(F.col("landscapeToken")))
    grouped.hint("rebalance", TOKEN_FOLDER).write.mode("overwrite").partitionBy(TOKEN_FOLDER).parquet(path)


def read_records_by_token(
    spark: SparkSession, path: str, schema: StructType, token: str | None = None
) -> DataFrame:
    """Records of ``schema`` as :func:`write_records_by_token` wrote them; with ``token``, one landscape's.

    The token filter is on the folder column, so partition pruning reads that
    landscape's files alone.
    """
    df = spark.read.schema(StructType([*schema.fields, StructField(TOKEN_FOLDER, StringType())])).parquet(path)
    if token is not None:
        df = df.where(F.col(TOKEN_FOLDER) == F.lit(token_folder_name(token))).where(
            F.col("landscapeToken") == F.lit(token)
        )
    return df.drop(TOKEN_FOLDER)

