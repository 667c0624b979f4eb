"""Turns raw documents into shuffled training shards, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and returns a
DataFrame, which is written as Parquet and read again as the next stage's ``docs``.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscape.llm.decontamination import clean_documents
from spanscape.llm.jobs import SHARDS, read
from spanscape.llm.language_id import fit_languages, identify_languages
from spanscape.llm.mixing import mix_sources
from spanscape.llm.near_duplicates import one_of_each
from spanscape.llm.rows import ROW, with_row_keys
from spanscape.llm.sharding import shuffle_into_shards
from spanscape.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are written in."""
    keyed = with_row_keys(docs, "pipeline")
    rejected = identify_languages(keyed, fit_languages(keyed, ROW), ROW).filter("rejected")
    rejected = materialize(rejected.select(F.col("id").alias(ROW)), "pipeline")
    return keyed.join(rejected, ROW, "left_anti").drop(ROW)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return clean_documents(docs, read(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to flatten the mix."""
    return mix_sources(docs).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
