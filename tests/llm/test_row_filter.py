"""The filter that leaves out rows before a join moves them."""

from __future__ import annotations

from pyspark.sql import functions as F

from spanscape.llm.rows import possibly_among


def test_no_wanted_row_goes_and_few_others_stay(spark):
    rows = spark.range(-20_000, 20_000).withColumn("text", F.col("id").cast("string"))
    wanted = rows.filter("id % 10 = 0").select("id")
    left = possibly_among(rows, wanted)
    assert left.columns == ["id", "text"]
    assert left.join(wanted, "id").count() == 4_000
    assert left.count() < 4_000 + 36_000 * 0.1


def test_null_ids_empty_tables_and_narrower_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (1, "c")], "id int, text string")
    assert possibly_among(rows, spark.range(1, 2)).filter("id = 1").count() == 2
    assert possibly_among(rows, spark.range(0)).count() == 0
    assert possibly_among(rows.limit(0), spark.range(5)).count() == 0
