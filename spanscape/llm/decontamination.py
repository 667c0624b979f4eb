"""Finds benchmark passages in training documents by winnowed fingerprints.

Both sides are cut into words.  A *window* is a run of ``WINDOW`` words of a benchmark item;
an item of fewer words is one window as a whole.  A document word is *hit* if it lies
inside any occurrence of a window.

1. Of each text's hashes of k words in a row, winnowing keeps the smallest in every run of
   w neighbours.  Two texts that share k + w - 1 words in a row then always keep a common
   fingerprint.  k and w are chosen so that this length is the window's.
2. Documents and benchmark are joined on their fingerprints.  That leaves few documents.
3. In these, every window is compared, which extends the common fingerprints to all hit
   words.

Only DataFrame functions are used.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscape.llm.rows import ROW, with_row_keys
from spanscape.session import materialize

WINDOW = 10
# Words are runs of ASCII digits and letters and of all characters beyond ASCII.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), WORD_GAP), "")


def over_runs(array: Column, n: int, function: Callable[..., Column]) -> Column:
    """``function`` of the elements of each run of ``n`` neighbours; empty if there are fewer.

    Elements are fetched one by one, as slicing inside a lambda copies the whole array.
    """
    return F.when(
        F.size(array) >= n,
        F.transform(
            F.sequence(F.lit(0), F.size(array) - n), lambda i: function(*(F.get(array, i + j) for j in range(n)))
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def winnowed(texts: DataFrame, length: int) -> DataFrame:
    """(id, mark): fingerprints that two texts sharing ``length`` words in a row both have."""
    k = (length + 1) // 2
    w = length - k + 1
    hashed = texts.select("id", over_runs(F.col("words"), k, F.xxhash64).alias("hashes"))
    least = F.least if w > 1 else lambda only: only
    return hashed.select("id", F.explode(F.array_distinct(over_runs(F.col("hashes"), w, least))).alias("mark"))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """(id, position, run): the hash of each run of ``length`` words."""
    return texts.select("id", F.posexplode(over_runs(F.col("words"), length, F.xxhash64)).alias("position", "run"))


def contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(id, position, length, item): each occurrence of a benchmark window in a document.

    ``position`` counts the document's words from 0.  Rows with a null id, in either table,
    are left out.  Rows that share an id are searched as separate texts, and their
    occurrences are reported under that id.
    """
    texts = docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words")).filter("id IS NOT NULL")
    items = benchmark.select(
        F.col(item_column).alias("item"), words(F.col(item_text_column)).alias("words")
    ).filter("item IS NOT NULL AND size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    found = None
    for length in sorted(row.length for row in items.select("length").distinct().collect()):
        of_length = items.filter(F.col("length") == length)
        marks = winnowed(of_length.withColumnRenamed("item", "id"), length).select("mark").distinct()
        suspects = winnowed(texts, length).join(marks, "mark", "left_semi").select("id").distinct()
        runs = texts.join(materialize(suspects, "decontamination"), "id", "left_semi")
        windows = _runs(of_length.withColumnRenamed("item", "id"), length)
        windows = windows.select(F.col("id").alias("item"), "run").distinct()
        hits = _runs(runs, length).join(windows, "run")
        hits = hits.select("id", "position", F.lit(length).alias("length"), "item")
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "id bigint, position int, length int, item bigint")
    return found


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **columns: str
) -> DataFrame:
    """(id, n_words, n_hit, items) per row of ``docs``; ``items`` are the benchmark items found.

    ``items`` is a sorted array of item ids as strings, empty for a clean document.
    """
    hits = materialize(contaminated_words(docs, benchmark, id_column, text_column, **columns), "decontamination")
    places = hits.groupBy("id", "position").agg(F.max("length").alias("length"))
    covered = F.explode(F.sequence("position", F.col("position") + F.col("length") - 1)).alias("position")
    n_hit = places.select("id", covered).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    items = hits.select("id", F.col("item").cast("string").alias("item")).distinct()
    items = items.groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    counted = docs.select(F.col(id_column).alias("id"), F.size(words(F.col(text_column))).cast("bigint").alias("n_words"))
    return counted.join(n_hit.join(items, "id"), "id", "left").select(
        "id",
        F.greatest(F.coalesce("n_words", F.lit(0)), F.lit(0)).alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def clean_documents(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_text_column: str = "text"
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window, whatever the ids on either side."""
    keyed = with_row_keys(docs, "decontamination")
    # Which item a window is from doesn't matter here.
    items = benchmark.select(F.lit(0).alias("item_id"), F.col(item_text_column).alias("text"))
    found = contaminated_words(keyed, items, ROW, text_column).select(F.col("id").alias(ROW)).distinct()
    return keyed.join(materialize(found, "decontamination"), ROW, "left_anti").drop(ROW)
