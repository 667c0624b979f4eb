"""Scores texts for toxicity after undoing disguised spelling.

Writers disguise words by look-alike signs (1d10t), spacing (i d i o t) and repetition
(idiooot).  The noisy-channel view is that a plain word was written and then disguised.  Each
disguised token spans a lattice: every sign can stand for one of a few letters or for
nothing, and repeated letters for one or two.  Viterbi decoding finds the few paths that a
character language model holds likeliest.  The model counts letter pairs in all texts.
Spaced-out letters can be several words in a row; a second lattice chooses where words end,
by how frequent each word is in the labelled texts.

The restored words and their beginnings, which stand for inflected forms, count as evidence
if they occur in toxic texts much more often than chance allows.  The strongest evidence in
a text decides its score, as the words of a text aren't independent.  Near copies of a labelled text share one
vote, so the other words of a toxic text that was copied often don't count as toxic.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscape.llm.rows import map_rows, possibly_among
from spanscape.llm.shingles import min_hash_keys, shingle_set
from spanscape.session import materialize

# What a sign can stand for; the empty string means that it was only put in.
LOOK_ALIKES = {
    "0": ("o", ""), "1": ("i", "l", ""), "3": ("e", ""), "4": ("a", ""), "5": ("s", ""), "7": ("t", ""),
    "8": ("b", ""), "9": ("g", ""), "@": ("a", ""), "$": ("s", ""), "!": ("i", "l", ""), "|": ("l", "i", ""),
    "+": ("t", ""), "*": ("", "a", "e", "i", "o", "u"),
}
# How likely a sign stands for nothing.
PUT_IN = math.log(0.0005)
SYMBOLS = 27
SPELLINGS = 3
STEM_LENGTHS = (4, 5, 6, 7)
# Evidence has to be this unlikely by chance: one in 1.2 million.
LEAST_SURPRISE = 14
# Signs at a word's ends that are punctuation; $ and @ there can stand for letters.
PUNCTUATION = "".join(sorted(set(string.punctuation) - set("$@"))) + "«»„“”‚‘’…–—¿¡"
# Signs at a word's ends that can't stand for letters.
MERE_PUNCTUATION = "".join(sorted(set(PUNCTUATION) - set(LOOK_ALIKES)))
ORNAMENT = re.compile(r"[$@]{3,}$|^[$@]{3,}")
THREEFOLD = re.compile(r"([^\W\d_])\1\1")
WORD = re.compile(r"[^\W\d_]+")
TWOFOLD = re.compile(r"(.)\1")
# Single signs in a row that can be a spaced-out word, and the most that one word can have.
LEAST_SPACED = 3
MOST_SPACED = 32
# Words and beginnings that a task counts before it passes the counts on.
TALLIES = 500_000
# Beginnings of tokens that a task remembers.
STARTS = 200_000
# Words fall into this many slots by their hash; every task gets the slots of wanted words.
SLOTS = 1 << 20
# How likely a word is none of those in labelled texts.
UNKNOWN = math.log(0.001)


def letter_codes(text: str) -> np.ndarray:
    """Letters a-z as 1 to 26 and everything else as 0."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    codes = data.astype(np.int64) - 96
    return np.where((codes >= 1) & (codes <= 26), codes, 0)


def letter_pairs(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter after another, from all of ``texts`` (one column)."""

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        counts = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for (text,) in values:
            codes = letter_codes(text)
            counts += np.bincount(codes[:-1] * SYMBOLS + codes[1:], minlength=len(counts))
        yield from ((int(pair), int(counts[pair])) for pair in np.flatnonzero(counts))

    counted = map_rows(texts.dropna(), rows, "pair int, n bigint").groupBy("pair").agg(F.sum("n"))
    counts = np.ones(SYMBOLS * SYMBOLS)
    for pair, n in counted.collect():
        counts[pair] += n
    counts = counts.reshape(SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


@dataclass
class ToxicityModel:
    pairs: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    prior: float = 0.0
    # Log probability of those words of the labelled texts that a spaced-out run can hold.
    frequent: dict[str, float] = field(default_factory=dict)

    @cached_property
    def after(self) -> list[list[float]]:
        return self.pairs.tolist()

    def restore(self, token: str) -> list[str]:
        """The ``SPELLINGS`` likeliest plain spellings of a disguised token, best first.

        Partial spellings that end in the same letter compete, as only that letter matters
        for what follows.
        """
        paths = {0: [(0.0, "")]}
        for run in re.finditer(r"(.)\1*", token, re.DOTALL):
            sign, length = run.group(1), len(run.group())
            options = LOOK_ALIKES.get(sign, (sign,) if sign.isalpha() else ("",))
            ends: dict[int, list[tuple[float, str]]] = {}
            for letters in {o * n for o in options for n in range(1, min(length, 2) + 1)}:
                codes = [ord(letter) - 96 if "a" <= letter <= "z" else 0 for letter in letters]
                put_in = 0.0 if letters else PUT_IN * (sign in LOOK_ALIKES)
                for last, before in paths.items():
                    steps = sum(self.after[a][b] for a, b in pairwise([last, *codes]))
                    best = ends.setdefault(codes[-1] if codes else last, [])
                    best += [(score + steps + put_in, text + letters) for score, text in before]
            paths = {code: sorted(best, reverse=True)[:SPELLINGS] for code, best in ends.items()}
        whole = [(score + self.after[code][0], text) for code, best in paths.items() for score, text in best]
        return [text for _, text in sorted(whole, reverse=True)[:SPELLINGS]]

    def likelihood(self, word: str) -> float:
        if word in self.frequent:
            return self.frequent[word]
        codes = [ord(letter) - 96 if "a" <= letter <= "z" else 0 for letter in word]
        return UNKNOWN + sum(self.after[a][b] for a, b in pairwise([0, *codes, 0]))

    def spellings(self, part: str) -> list[str]:
        """What a part of a run of spaced-out signs can stand for."""
        if len(part) == 1 or part.isalpha() and not THREEFOLD.search(part):
            return [part]
        return self.restore(part) if WORD.search(part) else []

    def split(self, run: str) -> set[str]:
        """The words of the likeliest way to cut a run of spaced-out signs into words."""
        # For each place in the run, the likeliest way to get there: (score, last word, where it starts).
        ways: list[tuple[float, str, int]] = [(0.0, "", 0)]
        for end in range(1, len(run) + 1):
            found = []
            for start in range(max(0, end - MOST_SPACED), end):
                spellings = self.spellings(run[start:end])
                found += [(ways[start][0] + self.likelihood(word), word, start) for word in spellings if word]
            ways.append(max(found))
        words, end = set(), len(run)
        while end:
            _, word, end = ways[end]
            words.add(word)
        return words

    def harmless(self, beginning: str) -> bool:
        """Whether no learned word begins like this, whatever follows; unknown before any are learned."""
        plain = len(beginning) > STEM_LENGTHS[0] and beginning.isalpha()
        plain = plain and not TWOFOLD.search(beginning[: STEM_LENGTHS[0] + 1])
        return bool(self.weights) and plain and beginning[: STEM_LENGTHS[0]] not in self.openings

    def words(self, text: str | None) -> set[str]:
        """The text's words as written, and its disguised ones as restored."""
        tokens = (text or "").lower().split()
        return self.spaced_out_words(tokens) | self.readings(set(tokens))

    def spaced_out_words(self, tokens: list[str]) -> set[str]:
        return {word for run in spaced_out(tokens) for word in (*self.restore(run), *self.split(run))}

    def readings(self, tokens: Iterable[str]) -> set[str]:
        """The words that each of ``tokens`` holds as written or can stand for."""
        found = set()
        for token in tokens:
            core = token if token.isalpha() else ORNAMENT.sub("", token.strip(PUNCTUATION))
            if core.isalpha():
                found.add(core)
                if THREEFOLD.search(core):
                    found.update(self.restore(core))
            elif parts := WORD.findall(core):
                found.update(parts)
                found.update(self.restore(core))
            # Signs at the ends can be letters too.
            if core is not token and WORD.search(core):
                whole = token.strip(MERE_PUNCTUATION)
                if whole != core and not (whole.startswith(core) and self.harmless(core)):
                    found.update(self.restore(whole))
        return found

    def may_be_evidence(self, token: str) -> bool:
        """False for plain words that begin like no learned one, which most tokens are."""
        word = token.strip(MERE_PUNCTUATION)
        if not word.isalpha():
            return True
        # Without a doubled letter here, nothing else can stand for the beginning.
        start = word[: STEM_LENGTHS[0] + 1]
        found = self.starts.get(start)
        if found is None:
            if len(self.starts) >= STARTS:
                self.starts.clear()
            found = start[: STEM_LENGTHS[0]] in self.openings or bool(TWOFOLD.search(start))
            self.starts[start] = found
        return found

    def features(self, words: Iterable[str]) -> set[str]:
        """The words and, marked by a hyphen, their beginnings."""
        return {*words, *(word[:n] + "-" for n in STEM_LENGTHS for word in words if len(word) >= n)}

    @cached_property
    def openings(self) -> set[str]:
        return {feature[: STEM_LENGTHS[0]].rstrip("-") for feature in self.weights}

    @cached_property
    def starts(self) -> dict[str, bool]:
        """The beginnings of tokens seen so far, and whether such a token may be evidence."""
        return {}

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        tokens = (text or "").lower().split()
        words = self.spaced_out_words(tokens) | self.readings(filter(self.may_be_evidence, set(tokens)))
        likely = [word for word in words if word[: STEM_LENGTHS[0]] in self.openings]
        known = self.features(likely) & self.weights.keys()
        evidence = self.prior + max((self.weights[feature] for feature in known), default=0.0)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, evidence))))


def spaced_out(tokens: list[str]) -> Iterator[str]:
    """The joined signs of each run of tokens that are single letters or look-alikes, punctuation aside."""
    run: list[str] = []
    for token in [*tokens, ""]:
        sign = token if token.isalpha() else token.strip(PUNCTUATION) or token
        if len(sign) == 1 and (sign.isalnum() or sign in LOOK_ALIKES):
            run.append(sign)
        elif run:
            if len(run) >= LEAST_SPACED and any(map(str.isalpha, run)):
                yield "".join(run)
            run = []


def spaced_words(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """(word) for all that any part of a run of spaced-out signs in ``texts`` (one column) can stand for."""

    def runs(values: Iterable[tuple]) -> Iterator[tuple]:
        for (text,) in values:
            yield from ((run,) for run in spaced_out(text.lower().split()))

    def words(values: Iterable[tuple]) -> Iterator[tuple]:
        for (run,) in values:
            ends = ((start, end) for end in range(1, len(run) + 1) for start in range(max(0, end - MOST_SPACED), end))
            yield from {(word,) for start, end in ends for word in model.spellings(run[start:end]) if word}

    found = map_rows(texts.dropna(), runs, "run string").distinct()
    return map_rows(found, words, "word string").distinct()


def blank_others(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``df`` with null for most words of ``column`` that are not in ``wanted``; all that are in it stay.

    Counting the words then shuffles few of them.  The broadcast table has ``SLOTS`` rows at
    most; with many more wanted words, more of the others stay.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS)).alias("_slot")
    slots = wanted.select(slot).distinct().withColumn("_wanted", F.lit(True))
    found = df.select("*", slot).join(F.broadcast(slots), "_slot", "left")
    return found.withColumn(column, F.when(F.col("_wanted"), F.col(column))).select(*df.columns)


def votes(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, vote) of the (id, text) rows with a row in ``marks``: one divided by the number of near copies.

    Near copies share min-hash keys; the most frequent key of a text tells their number.  Only
    keys are joined with ``marks``, so the texts stay in place.
    """

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text in values:
            yield doc, min_hash_keys(shingle_set(text), bands=8, rows=2)

    keys = map_rows(texts, rows, "id bigint, keys array<bigint>").join(marks.select("id"), "id")
    keys = materialize(keys, "toxicity").select("id", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n"))
    return keys.join(sizes, "key").groupBy("id").agg((1 / F.max("n")).alias("vote"))


def explained(toxic_texts: dict[str, float], weights: dict[str, float]) -> set[str]:
    """Beginnings that are toxic only because of one longer form, which is the better sign."""
    return {
        word[:n] + "-"
        for word, bad in toxic_texts.items()
        for n in range(min(STEM_LENGTHS), len(word.rstrip("-")) + (word[-1] != "-"))
        if bad >= 0.9 * toxic_texts.get(word[:n] + "-", math.inf) and weights[word] > weights[word[:n] + "-"]
    }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from all texts of ``docs`` how words look, and from ``labels`` which are toxic.

    All labels count; rows without a label or id are ignored.  The driver holds the evidence,
    and how frequent those words are that spaced-out signs in ``docs`` can stand for.
    """
    model = ToxicityModel(letter_pairs(docs.select(text_column)))
    marks = labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).cast("double").alias("toxic"))
    marks = materialize(marks.dropna(), "toxicity")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = possibly_among(texts, marks)
    marks = materialize(marks.join(votes(texts, marks), "id"), "toxicity")
    # The only step that moves labelled texts; merged at any size, so that its cost grows evenly.
    rows = materialize(texts.join(marks.hint("merge"), "id").select("text", "toxic", "vote"), "toxicity")
    total = rows.agg(F.sum("vote").alias("all"), F.sum(F.col("vote") * F.col("toxic")).alias("bad")).first()
    toxic, clean = total.bad or 0.0, (total.all or 0.0) - (total.bad or 0.0)
    model.prior = math.log((toxic + 1) / (clean + 1))

    written = rows.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word != ''")
    asked = materialize(spaced_words(docs.select(text_column), model), "toxicity")
    # Words that nothing asks for are only counted together, as null.
    written = blank_others(written, "word", asked).groupBy("word").agg(F.count("*").alias("n"))
    written = materialize(written, "toxicity")
    all_words = written.agg(F.sum("n")).first()[0]
    for row in written.join(asked, "word", "left_semi").collect():
        model.frequent[row.word] = math.log(row.n / all_words)

    def features(values: Iterable[tuple]) -> Iterator[tuple]:
        found: dict[str, float] = {}
        for text, vote in values:
            for feature in model.features(model.words(text)):
                found[feature] = found.get(feature, 0.0) + vote
            if len(found) > TALLIES:
                yield from found.items()
                found = {}
        yield from found.items()

    def used(texts: DataFrame) -> DataFrame:
        return map_rows(texts.select("text", "vote"), features, "feature string, vote double")

    rate = min(max(toxic / max(1.0, toxic + clean), 1e-9), 1 - 1e-9)
    # What is in too few toxic texts is no evidence even if no clean text has it.  The margin is for rounding.
    suspects = used(rows.filter("toxic = 1")).groupBy("feature").agg(F.sum("vote").alias("bad"))
    suspects = materialize(suspects.filter(F.col("bad") * -math.log(rate) > LEAST_SURPRISE - 0.001), "toxicity")
    others = blank_others(used(rows.filter("toxic = 0")), "feature", suspects).dropna()
    others = others.groupBy("feature").agg(F.sum("vote").alias("good"))
    counts = suspects.join(others, "feature", "left").withColumn("n", F.col("bad") + F.coalesce("good", F.lit(0.0)))
    # Chernoff bound: minus the logarithm of the chance of so many toxic texts or more.
    good = F.greatest(F.col("n") - F.col("bad"), F.lit(1e-9))
    surprise = F.col("bad") * F.log(F.col("bad") / (F.col("n") * rate)) + good * F.log(good / (F.col("n") * (1 - rate)))
    kept = counts.filter(F.col("bad") > F.col("n") * rate).withColumn("surprise", surprise)
    kept = kept.filter(F.col("surprise") >= LEAST_SURPRISE)
    toxic_texts: dict[str, float] = {}
    for row in kept.collect():
        bad, good = (row.bad + 0.5) / (toxic + 1), (row.n - row.bad + 0.5) / (clean + 1)
        model.weights[row.feature] = math.log(bad / good)
        toxic_texts[row.feature] = row.bad
        if not row.feature.endswith("-"):
            model.frequent.setdefault(row.feature, math.log(row.n / all_words))
    for feature in explained(toxic_texts, model.weights):
        del model.weights[feature]
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, score) of each row; null and empty texts get the share of toxic texts."""

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        for doc, text in values:
            yield doc, model.score(text)

    return map_rows(docs.select(id_column, text_column), rows, "id bigint, score double")
