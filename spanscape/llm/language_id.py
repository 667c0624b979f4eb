"""Language identification by the nearest centroid of letter trigrams.

A text becomes a TF-IDF vector of its letter trigrams, hashed to ``BUCKETS`` numbers and
scaled to length 1.  Each language's vectors are clustered, as one language holds several
kinds of text.  A text gets the language of the centroid with the largest
cosine.  It is *rejected*, as in none of the learned languages, if even that centroid is
clearly farther away than nearly all learned texts of its length are from theirs.  Short texts
lie far from any centroid without being foreign, so beginnings of learned texts tell how far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscape.llm.rows import map_rows

BUCKETS = 4096
CENTROIDS = 4
SIZES = BUCKETS.bit_length()
UNDETERMINED = "und"
# A text is rejected below this share of the cosine that 99% of the learned texts reach.
MARGIN = 0.75
# How often all texts are dealt to their nearest centroids, which then move to their middle.
PASSES = 2
# Vectors are added up as whole numbers of this part, so that the order of rows plays no part.
UNIT = 2.0**-30
# Steps in which the cosines of learned texts are counted.
STEPS = 10_000
_GAPS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """How often each hashed trigram of letters and word borders occurs in the text."""
    words = text.lower().encode("utf-8", "replace").translate(_GAPS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    # By the binary logarithm of a text's number of distinct trigrams.
    least_cosines: np.ndarray

    def vector(self, text: str) -> np.ndarray:
        weights = np.log1p(trigrams(text)) * self.rarity
        return weights / max(np.linalg.norm(weights), 1e-12)

    def nearest(self, text: str) -> tuple[str, float, int]:
        """The language of the nearest centroid, its cosine, and the text's place in ``least_cosines``."""
        counts = trigrams(text)
        found = np.flatnonzero(counts)
        weights = np.log1p(counts[found]) * self.rarity[found]
        cosines = self.centroids[:, found] @ (weights / max(np.linalg.norm(weights), 1e-12))
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), size_class(len(found))

    def identify(self, text: str) -> tuple[str, float, bool]:
        """The text's language, the cosine to its centroid, and whether the text is rejected."""
        lang, cosine, size = self.nearest(text)
        return lang, cosine, bool(cosine < self.least_cosines[size])


def size_class(distinct: int) -> int:
    return max(1, int(distinct)).bit_length() - 1


def cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors by cosine, started from mutually distant ones."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids)) if (nearest == i).any()])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def fit_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    starts_per_language: int = 16,
) -> LanguageModel:
    """Learn the languages of ``labelled`` from all its rows with a language and a letter.

    All texts of a language are dealt to ``starts_per_language`` groups, and the search for
    centroids starts from the groups' middles.  How rare a trigram is, where the centroids end
    up and how far learned texts lie from them comes from all rows too.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((1, BUCKETS)), np.ones(BUCKETS), np.zeros(SIZES))

    def documents_with(values: Iterable[tuple]) -> Iterator[tuple]:
        found = np.zeros(BUCKETS, np.int64)
        for (text,) in values:
            found += trigrams(text) > 0
        yield from ((int(b), int(found[b])) for b in np.flatnonzero(found))

    counted = map_rows(rows.select("text"), documents_with, "bucket int, n bigint")
    counts = np.zeros(BUCKETS)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    rarity = np.log((1 + sum(sizes.values())) / (1 + counts)) + 1

    model = LanguageModel([], np.zeros((0, BUCKETS)), rarity, np.zeros(SIZES))

    texts = rows.select("lang", "text")
    for lang, found in group_middles(texts, sorted(sizes), model, starts_per_language).items():
        centroids = cluster(found, CENTROIDS)
        model.languages += [lang] * len(centroids)
        model.centroids = np.vstack([model.centroids, centroids])
    for _ in range(PASSES):
        model.centroids = middles(texts, model)
    for size, cosine in low_cosines(texts, model):
        # Longer texts than any learned one are held to the same as the longest.
        model.least_cosines[size:] = MARGIN * cosine
    return model


def group_middles(
    texts: DataFrame, languages: list[str], model: LanguageModel, groups: int
) -> dict[str, np.ndarray]:
    """The middles of groups of all (lang, text) rows of each language.

    A text's group is the direction, of some fixed ones, in which it lies farthest from the
    middle of its language, so similar texts tend to share a group.
    """
    whole = replace(model, languages=languages, centroids=np.zeros((len(languages), BUCKETS)))
    centers = middles(texts, whole)
    directions = np.random.default_rng(5).standard_normal((groups, BUCKETS))
    # At right angles to the middle, so that it is as near to all groups.
    around = [center + directions - np.outer(directions @ center, center) for center in centers]
    starts = replace(model, languages=[lang for lang in languages for _ in range(groups)], centroids=np.vstack(around))
    moved = middles(texts, starts).reshape(len(languages), groups, BUCKETS)
    # Groups without a text haven't moved.
    return {lang: to[(to != start).any(axis=1)] for lang, to, start in zip(languages, moved, around, strict=True)}


def middles(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """The middle of all (lang, text) rows that are nearest to each centroid of their language."""
    own = {lang: np.flatnonzero(np.array(model.languages) == lang) for lang in set(model.languages)}

    def sums(values: Iterable[tuple]) -> Iterator[tuple]:
        found: dict[int, np.ndarray] = {}
        for lang, text in values:
            if lang in own:
                vector = model.vector(text)
                nearest = int(own[lang][(model.centroids[own[lang]] @ vector).argmax()])
                found.setdefault(nearest, np.zeros(BUCKETS, np.int64))
                found[nearest] += np.rint(vector / UNIT).astype(np.int64)
        for centroid, total in found.items():
            yield from ((centroid, int(bucket), int(total[bucket])) for bucket in np.flatnonzero(total))

    added = map_rows(texts, sums, "centroid int, bucket int, total bigint")
    added = added.groupBy("centroid", "bucket").agg(F.sum("total").alias("total")).toArrow()
    moved = np.zeros_like(model.centroids)
    moved[added["centroid"].to_numpy(), added["bucket"].to_numpy()] = added["total"].to_numpy()
    lengths = np.linalg.norm(moved, axis=1, keepdims=True)
    # A centroid that no text is nearest to stays.
    return np.where(lengths > 0, moved / np.maximum(lengths, 1), model.centroids)


def low_cosines(texts: DataFrame, model: LanguageModel) -> list[tuple[int, float]]:
    """The cosine that 99% of the beginnings of all (lang, text) rows reach, by their size class.

    The language with the lowest one decides.
    """

    def beginnings(values: Iterable[tuple]) -> Iterator[tuple]:
        found: Counter[tuple] = Counter()
        for lang, text in values:
            for length in [*(1 << i for i in range((len(text) - 1).bit_length())), len(text)]:
                _, cosine, size = model.nearest(text[:length])
                if cosine:
                    found[lang, size, int(cosine * STEPS)] += 1
        yield from ((*key, n) for key, n in found.items())

    counted = map_rows(texts, beginnings, "lang string, size int, step int, n bigint")
    counted = counted.groupBy("lang", "size", "step").agg(F.sum("n").alias("n"))
    nearly_all = counted.groupBy("lang", "size").agg(F.percentile("step", F.lit(0.01), F.col("n")).alias("step"))
    lowest = nearly_all.groupBy("size").agg(F.min("step").alias("step")).orderBy("size")
    return [(row.size, row.step / STEPS) for row in lowest.collect()]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, lang_pred, score, rejected) of each row of ``docs``.

    ``score`` is the cosine to the nearest centroid.  Null texts and those without a letter
    are ``und`` with score 0, and rejected.
    """

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text, lettered in values:
            yield doc, *(model.identify(text) if lettered else (UNDETERMINED, 0.0, True))

    texts = docs.select(id_column, text_column, has_letter(F.col(text_column)).alias("lettered"))
    return map_rows(texts, rows, "id bigint, lang_pred string, score double, rejected boolean")
