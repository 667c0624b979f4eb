"""The input tables of a deployment, read from a folder with declared schemas.

A data folder holds one parquet table per name: ``span_messages`` (the span topic as
Kafka's message columns), ``span_files`` (typed spans landed by an exporter),
``writer_schemas`` (the schema registry), ``consumer_offsets`` (committed read
positions) and ``record_samples`` (hand-written records as JSON text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanscape.schemas import (
    CONSUMER_OFFSETS_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SAMPLE_SCHEMA,
    REGISTRY_SCHEMA,
    SPAN_SCHEMA,
)
from spanscape.session import table_path
from spanscape.sources.registry import Registry

SCHEMAS = {
    "span_messages": MESSAGE_SCHEMA,
    "span_files": SPAN_SCHEMA,
    "writer_schemas": REGISTRY_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
    "record_samples": RECORD_SAMPLE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def span_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "span_messages")


def span_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "span_files")


def consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_offsets")


def record_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_samples")


def registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry.from_table(read_table(spark, data_dir, "writer_schemas"))
