"""Removes passages of three or more lines that an earlier document already holds.

Passages are often copied into the middle of a paragraph, so a text's own lines don't tell
them.  Each text is therefore wrapped anew into short *lines* of about seven words.  A line
starts with each of the text's own lines and wherever a pair of words has the smallest hash
among its neighbours.  Breaks thus depend on the words around them alone, and copies of a
passage are wrapped alike wherever they stand.

Every three consecutive lines form a window.  The windows are hashed and counted over all
documents.  Where one occurs more than once, its first occurrence (smallest document id,
then position) stays, and all lines that later occurrences cover are removed.  Windows
overlap, so a longer repeated passage goes as a whole, but for a few words at its ends.

A-Z are compared lower-cased, and white space only parts words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from spanscape.llm.rows import map_rows
from spanscape.llm.shingles import located_words, run_hashes
from spanscape.session import materialize

LINES = 3
# A break's pair of words has a smaller hash than this many pairs on either side.
REACH = 3
CUT = StructType([StructField("text", StringType()), StructField("n_removed", IntegerType())])


def line_starts(data: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers of the words that begin a line."""
    own = np.cumsum(data == ord("\n"))[starts]
    begins = np.concatenate([[True], own[1:] != own[:-1]])
    pairs = run_hashes(words, np.arange(len(words) - 1), np.arange(2, len(words) + 1))
    if len(pairs) > 2 * REACH:
        around = np.lib.stride_tricks.sliding_window_view(pairs, 2 * REACH + 1)
        others = np.delete(around, REACH, axis=1).min(axis=1)
        middle = np.arange(REACH, len(pairs) - REACH)
        within = own[middle - REACH] == own[middle + REACH + 1]
        begins[middle] |= within & (pairs[middle] < others)
    return np.flatnonzero(begins)


def windows_of(words: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The hash of every ``LINES`` consecutive lines."""
    ends = np.append(lines[1:], len(words))
    return run_hashes(words, lines[: 1 - LINES], ends[LINES - 1 :]).view(np.int64)


def without_windows(text: str, hashes: np.ndarray, places: np.ndarray) -> tuple[str, int]:
    """The text without the windows of these hashes at these lines, and how many lines went."""
    data, words, starts, ends = located_words(text)
    lines = line_starts(data, words, starts) if len(words) else starts
    if len(lines) < LINES:
        return text, 0
    found = windows_of(words, lines)
    inside = places < len(found)
    places = places[inside][found[places[inside]] == hashes[inside]]
    covered = np.zeros(len(lines) + 2, bool)
    for i in range(LINES):
        covered[places + i + 1] = True
    edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    raw, firsts = text.encode("utf-8", "replace"), np.append(lines, len(words))
    kept, at = [], 0
    for first, last in firsts[edges]:
        before = raw[ends[first - 1] : starts[first]] if first else b""
        after = raw[ends[last - 1] : starts[last]] if last < len(words) else b""
        kept.append(raw[at : ends[first - 1]] if first else b"")
        if first and last < len(words):
            kept.append(before if b"\n" in before else after)
        at = starts[last] if last < len(words) else len(raw)
    return (b"".join(kept) + raw[at:]).decode("utf-8"), int(covered.sum())


@F.pandas_udf(CUT)
def cut_windows(texts: pd.Series, hashes: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = [
        (None, 0) if text is None else without_windows(text, np.asarray(h, np.int64), np.asarray(p, np.int64))
        for text, h, p in zip(texts, hashes, places, strict=True)
    ]
    return pd.DataFrame(rows, columns=["text", "n_removed"])


def line_windows(texts: DataFrame) -> DataFrame:
    """(id, hash, line) of each window of (id, text) rows; ``line`` is that of its first line."""

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text in values:
            data, words, starts, _ = located_words(text)
            lines = line_starts(data, words, starts) if len(words) else starts
            if len(lines) >= LINES:
                yield from ((doc, h, i) for i, h in enumerate(windows_of(words, lines).tolist()))

    return map_rows(texts, rows, "id bigint, hash bigint, line int")


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_removed``, the lines cut.

    What stays keeps its words, order and white space.  Null and empty texts, and texts of
    fewer than three lines, stay as they are, as do rows with a null id.  Rows that share an
    id and a text are treated alike.  A column named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    texts = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    windows = materialize(line_windows(texts), "line_dedup")
    repeated = windows.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
    # Written first, so that Spark sees how few windows are repeated.
    repeated = materialize(repeated.filter("n > 1").select("hash", "first"), "line_dedup")
    later = windows.join(repeated, "hash").filter(F.struct("id", "line") != F.col("first"))
    cuts = later.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("hash", "line")).alias("_cuts"))
    joined = docs.join(cuts, F.col(id_column) == F.col("_id"), "left")
    found = F.col("_cuts").isNotNull()
    cut = cut_windows(F.when(found, F.col(text_column)), F.col("_cuts.hash"), F.col("_cuts.line"))
    joined = joined.withColumn("_cut", cut)
    text = F.when(found, F.col("_cut.text")).otherwise(F.col(text_column))
    columns = [text.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.col("_cut.n_removed").alias("n_removed"))
