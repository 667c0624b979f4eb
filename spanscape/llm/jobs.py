"""The corpus operators as jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscape.llm.chat import format_conversations
from spanscape.llm.decontamination import contamination
from spanscape.llm.html_text import extract_main_text
from spanscape.llm.impact_search import top_by_impact
from spanscape.llm.language_id import fit_languages, identify_languages
from spanscape.llm.line_dedup import drop_repeated_passages
from spanscape.llm.mixing import mix_sources
from spanscape.llm.near_duplicates import near_duplicates
from spanscape.llm.sharding import shuffle_into_shards
from spanscape.llm.token_alignment import align_tokens
from spanscape.llm.toxicity import fit_toxicity, score_toxicity
from spanscape.llm.vector_dedup import near_vectors
from spanscape.session import table_path

SHARDS = 8


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; learned from three of four folds."""
    docs = read(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~in_fold("doc_id", 4, 2)))
    found = identify_languages(docs, model)
    return found.select(
        F.col("id").alias("doc_id"), in_fold("id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return near_duplicates(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; labels are learned from two of three folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.filter(~in_fold("doc_id", 3, 1)))
    scored = score_toxicity(docs, model)
    return scored.select(
        F.col("id").alias("doc_id"),
        in_fold("id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    found = extract_main_text(read(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and in how many items."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds."""
    return drop_repeated_passages(read(spark, data_dir, "documents"))


def conversations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation that no longer one repeats, as training text."""
    return format_conversations(read(spark, data_dir, "conversations"))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of each embedding, and whether it is the one to keep."""
    found = near_vectors(read(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
    return found.withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place in it after a uniform shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = shuffle_into_shards(docs, SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents each source contributes to a tempered mix, epoch by epoch."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def top_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth embedding, by integer inner product."""
    found = top_by_impact(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer's tokens correspond in each document.

    The vocabularies lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read(spark, data_dir, "documents"), *files).withColumnRenamed("id", "doc_id")
