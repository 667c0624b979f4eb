"""Aligns two tokenizers' tokens of the same texts.

Both tokenizers cut a text's bytes into tokens.  Wherever a token of each ends at the same
byte, a group ends: the smallest pieces of text that both write in whole tokens.

A stretch of text gives a *fragment*: the tokens before the first common end, which may
belong to a group that began earlier, the closed groups, and the tokens after the last
common end.  Joining two fragments closes the group between them, and it doesn't matter
which neighbours are joined first.  Very long texts are therefore cut into ranges that
different tasks tokenize, and their fragments are joined in rounds, as in a tree.

A text can be cut at a space between two other signs without changing any token: neither
tokenizer has a token that holds a space after something else.  Words between such spaces
are remembered, so each task tokenizes a frequent word once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spanscape.llm.rows import map_rows
from spanscape.session import materialize

CUT = re.compile(r"(?<=\S) (?=\S)")
SPACES = re.compile(r"\s\s|\A\s|\s\Z")
# Texts of more characters are cut into ranges of about so many.
RANGE = 1 << 16
# Fragments that one task joins in a round.
FAN_IN = 16
# Texts whose link counts are looked up together: 2**13.
BLOCK_BITS = 13
# Words that a worker remembers before it starts anew, and texts that it cuts at a time.
WORDS, TEXTS = 150_000, 200
# New words that are cut in one call.
TOGETHER = 1000
TEXT_FIELDS = ("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
# Links of one group that are listed singly; those of larger groups are counted by id.
LISTED = 64


@dataclass(frozen=True)
class Fragment:
    """The tokens of a stretch of text, as ids joined by commas.

    ``head`` and ``tail`` are pairs of such lists, one for each tokenizer.  ``groups`` are the
    groups between them, as ``a1,a2|b1;a3|b2``.  Without a common end, ``groups`` is None and
    all is in ``head``.
    """

    head: tuple[str, str] = ("", "")
    groups: str | None = None
    tail: tuple[str, str] = ("", "")

    def __add__(self, other: Fragment) -> Fragment:
        if self.groups is None:
            return Fragment(joined(self.head, other.head), other.groups, other.tail)
        if other.groups is None:
            return Fragment(self.head, self.groups, joined(self.tail, other.head))
        between = "|".join(joined(self.tail, other.head))
        return Fragment(self.head, ";".join(filter(None, (self.groups, between, other.groups))), other.tail)

    def whole(self) -> str:
        """All groups of a text whose ends are common ends."""
        return ";".join(filter(None, ("|".join(self.head), self.groups)))


def joined(first: tuple[str, str], second: tuple[str, str]) -> tuple[str, str]:
    return tuple(",".join(filter(None, side)) for side in zip(first, second, strict=True))


@dataclass(frozen=True)
class Tokens:
    """The tokens of one tokenizer in a stretch of text: their ids and the groups they are in."""

    ids: np.ndarray
    groups: np.ndarray

    def up_to(self, n: int) -> Tokens:
        """Those in the first ``n`` groups."""
        end = np.searchsorted(self.groups, n)
        return Tokens(self.ids[:end], self.groups[:end])


def grouped(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[int, Tokens, Tokens]:
    """How many groups close in a stretch whose tokens end at these bytes, and the tokens' groups."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return len(common), Tokens(a, np.searchsorted(common, a_ends)), Tokens(b, np.searchsorted(common, b_ends))


@lru_cache(maxsize=1)
def id_names(largest: int) -> np.ndarray:
    """Each id up to ``largest`` as text, with what follows it: more of its side, the other side, a group."""
    return np.array([[f"{i}{sign}" for i in range(largest + 1)] for sign in ",|;"], object)


def written(a: Tokens, b: Tokens) -> str:
    """Closed groups as ``a1,a2|b1;a3|b2``."""
    if not len(a.ids):
        return ""
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    ends = np.empty(len(ids), np.int64)
    for side, other, first in ((a, b, 0), (b, a, 1)):
        places = np.arange(len(side.ids)) + np.searchsorted(other.groups, side.groups, "right" if first else "left")
        ids[places] = side.ids
        ends[places] = (1 + first) * np.append(side.groups[1:] != side.groups[:-1], True)
    names = id_names(int(ids.max()) | 0xFFFF)
    return "".join(names[ends, ids].tolist())[:-1]


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a stretch in which these tokens end at these bytes."""
    n, a_tokens, b_tokens = grouped(a, a_ends, b, b_ends)
    closed = [side.up_to(n) for side in (a_tokens, b_tokens)]
    rest = tuple(",".join(map(str, ids[len(side.ids) :])) for ids, side in zip((a, b), closed, strict=True))
    if not n:
        return Fragment(rest)
    first, _, others = written(*closed).partition(";")
    return Fragment(tuple(first.split("|")), others, rest)


def links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The id pairs linked in closed groups, as ``a << 32 | b``, and how often each is."""
    starts, ends = np.searchsorted(b.groups, a.groups), np.searchsorted(b.groups, a.groups, "right")
    n_a = np.bincount(a.groups)[a.groups] if len(a.groups) else a.groups
    few = n_a * (ends - starts) <= LISTED
    times = np.where(few, ends - starts, 0)
    first = np.repeat(np.arange(len(a.ids)), times)
    second = np.arange(len(first)) + np.repeat(starts - np.cumsum(times) + times, times)
    pairs, counts = np.unique(a.ids[first] << 32 | b.ids[second], return_counts=True)
    if few.all():
        return pairs, counts
    total = Counter(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
    for group in np.unique(a.groups[~few]):
        many = Counter(b.ids[b.groups == group].tolist())
        for i, copies in Counter(a.ids[a.groups == group].tolist()).items():
            for j, others in many.items():
                total[i << 32 | j] += copies * others
    return np.array(list(total)), np.array(list(total.values()))


def read_groups(text: str) -> tuple[Tokens, Tokens]:
    """The tokens of groups written as text."""
    groups = [group.split("|") for group in text.split(";")]
    return tuple(
        Tokens(
            np.array([int(i) for group in groups for i in group[side].split(",")]),
            np.repeat(np.arange(len(groups)), [group[side].count(",") + 1 for group in groups]),
        )
        for side in (0, 1)
    )


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in the vocabulary of a byte-level tokenizer.

    Printable bytes stand for themselves, and the others are numbered from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Aligner:
    """Two tokenizers, and the words that they have cut so far."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        signs, tokens = byte_signs(), self.a.get_vocab(False)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = bytes(signs.get(sign, 0) for sign in token)
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.lengths = [np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes)]
        self.known: dict[str, int] = {}
        # For each tokenizer, the ids of all known words in one row, and where each word's begin.
        self.ids, self.starts = (array("i"), array("i")), (array("q", [0]), array("q", [0]))
        self.unsound: set[int] = set()
        # Which known words came up again after the texts that they were learned from.
        self.again = np.zeros(0, bool)

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        """Forget the words that didn't come up again, or all if most did."""
        kept = np.flatnonzero(self.again)
        kept = kept[: len(kept) * (len(kept) <= WORDS // 2)]
        words, ids, starts = list(self.known), self.ids, self.starts
        self.known = {words[place]: new for new, place in enumerate(kept.tolist())}
        self.ids, self.starts = (array("i"), array("i")), (array("q", [0]), array("q", [0]))
        for old, begins, new, new_begins in zip(ids, starts, self.ids, self.starts, strict=True):
            own, ends = tokens_of(kept, np.array(old), np.array(begins))
            new.frombytes(own.tobytes())
            new_begins.frombytes(ends.tobytes())
        self.unsound = {new for new, place in enumerate(kept.tolist()) if place in self.unsound}
        self.again = np.zeros(len(kept), bool)

    def cut(self, texts: list[list[str]]) -> Iterator[list[np.ndarray] | None]:
        """For each text, given as its words, both tokenizers' ids and the bytes where they end.

        None for texts without words or whose tokens don't hold their very bytes.
        """
        if len(self.known) > WORDS:
            self.forget()
        before = len(self.known)
        places = [list(map(self.known.get, words)) for words in texts]
        gaps = [n for n, found in enumerate(places) if None in found]
        self.learn({word for n in gaps for word, place in zip(texts[n], places[n], strict=True) if place is None})
        for n in gaps:
            places[n] = [self.known[word] for word in texts[n]]
        self.again = np.append(self.again, np.zeros(len(self.known) - before, bool))
        ids, starts = [np.array(side) for side in self.ids], [np.array(side) for side in self.starts]
        for found in places:
            if not found or self.unsound and not self.unsound.isdisjoint(found):
                yield None
                continue
            words, tokens = np.array(found), []
            self.again[words[words < before]] = True
            for side, start, lengths in zip(ids, starts, self.lengths, strict=True):
                own = tokens_of(words, side, start)[0].astype(np.int64)
                tokens += [own, np.cumsum(lengths[own])]
            yield tokens

    def learn(self, words: set[str]) -> None:
        """Cut ``words``, each of which follows a space.

        Those without white space at their ends are cut many at a time, with a space between them.
        """
        single = [word for word in words if word[0].isspace() or word[-1].isspace()]
        many = iter(words.difference(single))
        while part := list(islice(many, TOGETHER)):
            self.add(part)
        for word in single:
            self.add([word])

    def add(self, words: list[str]) -> None:
        """Cut the neighbouring ``words`` of a text and remember each one's tokens."""
        text = " ".join(words)
        cut = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.b.encode(text)
        sound = self.holds(" " + text, *cut)
        if not sound and len(words) > 1:
            self.add(words[: len(words) // 2])
            self.add(words[len(words) // 2 :])
            return
        first = len(self.known)
        self.known.update(zip(words, range(first, first + len(words)), strict=True))
        if not sound:
            self.unsound.add(first)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        for ids, starts, side, lengths in zip(self.ids, self.starts, cut, self.lengths, strict=True):
            own = np.array(side if sound else [], np.int32)
            ends = np.searchsorted(np.cumsum(lengths[own]), word_ends, "right")
            starts.frombytes((starts[-1] + ends).astype(np.int64).tobytes())
            ids.frombytes(own.tobytes())

    def holds(self, text: str, a: Iterable[int], b: Iterable[int]) -> bool:
        """Whether both tokenizers' tokens hold the very bytes of ``text``."""
        sides = ((self.a_bytes, a), (self.b_bytes, b))
        return all(b"".join([parts[i] for i in ids]) == text.encode() for parts, ids in sides)


def tokens_of(words: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``words``, given by their places, in one row, and where each word's end."""
    sizes = starts[words + 1] - starts[words]
    ends = np.cumsum(sizes)
    return ids[np.repeat(starts[words] - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def words_of(text: str | None) -> list[str]:
    """What lies between the spaces at which a text can be cut."""
    if not text:
        return []
    return CUT.split(text) if SPACES.search(text) else text.split(" ")


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_level, pieces)


def ranges(text: str, size: int) -> Iterator[str]:
    """``text`` in ranges of ``size`` characters or a few more, cut at spaces that may be cut."""
    start = 0
    while start < len(text):
        cut = CUT.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end + 1


def align_long(texts: DataFrame, load: tuple[str, bytes], size: int) -> DataFrame:
    """(id, groups) of each row of ``texts``; many tasks share the work on a text.

    ``groups`` is empty if the tokens don't hold the text's very bytes.
    """

    def cut(rows: Iterable[tuple]) -> Iterator[tuple]:
        for row, doc, text in rows:
            for part, piece in enumerate(ranges(text, size)):
                yield row, doc, part, piece

    def fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
        cutter = aligner(*load)
        for row, doc, part, text in rows:
            (tokens,) = cutter.cut([words_of(text)])
            yield row, doc, part, *stored(fragment(*tokens) if tokens else None)

    def join(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (row, doc, part), found in groupby(rows, key=lambda r: (*r[:2], r[2] // FAN_IN)):
            yield row, doc, part, *stored(total([loaded(*fields) for _, _, _, *fields in found]))

    keyed = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    # Written, so that the rows keep their keys.
    parts = materialize(map_rows(keyed, cut, "row bigint, id bigint, part bigint, text string"), "token_alignment")
    last = parts.agg(F.max("part")).first()[0] or 0
    schema = "row bigint, id bigint, part bigint, sound boolean, head array<string>, groups string, tail array<string>"
    found = map_rows(parts.repartition("row", "part"), fragments, schema)
    while last:
        together = F.floor(F.col("part") / FAN_IN)
        found = map_rows(found.repartition("row", together).sortWithinPartitions("row", "part"), join, schema)
        last //= FAN_IN
    whole = F.concat_ws(";", F.array_join("head", "|"), F.nullif("groups", F.lit("")))
    return found.select("id", F.when(F.col("sound"), whole).otherwise("").alias("groups"))


def total(fragments: list[Fragment | None]) -> Fragment | None:
    """The fragments of neighbouring stretches as one; None if one of them isn't sound."""
    while len(fragments) > 1:
        pairs = zip_longest(fragments[::2], fragments[1::2], fillvalue=Fragment())
        fragments = [a + b if a and b else None for a, b in pairs]
    return fragments[0]


def stored(found: Fragment | None) -> tuple:
    return (True, found.head, found.groups, found.tail) if found else (False, None, None, None)


def loaded(sound: bool, head: list[str], groups: str | None, tail: list[str]) -> Fragment | None:
    return Fragment(tuple(head), groups, tuple(tail)) if sound else None


def align_tokens(
    docs: DataFrame,
    byte_level_file: str,
    pieces_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = RANGE,
) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in each text.

    Both encode the text after one space.  All tokens of a group are linked with each other.
    An id pair's count is the number of rows of ``docs`` in which it is linked.  Returns for
    each row (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): ``n_best``
    are the links whose count is the highest of their first id, ``count_sum`` is the sum of
    all links' counts, and the hash is that of the groups' ids (``a1,a2|b1;a3|b2``).

    Null and empty texts, and those whose tokens don't hold their very bytes, have no tokens:
    zeros and no hash (an empty string).  Repeated rows count one by one.  The driver reads
    the two vocabulary files and sends them to the tasks.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        load = a.read(), b.read()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    short = F.coalesce(F.length("text"), F.lit(0)) <= size
    long = align_long(texts.filter(~short), load, size)
    texts = texts.filter(short).unionByName(long, allowMissingColumns=True)
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)

    def align(rows: Iterable[tuple]) -> Iterator[tuple]:
        cutter = aligner(*load)
        while batch := list(islice(rows, TEXTS)):
            cut = cutter.cut([words_of(text) for _, _, text, _ in batch])
            for (part, doc, _, groups), tokens in zip(batch, cut, strict=True):
                if groups:
                    a, b = read_groups(groups)
                elif tokens:
                    _, a, b = grouped(*tokens)
                    groups = written(a, b)
                else:
                    yield part, doc, 0, 0, 0, 0, "", [], []
                    continue
                pairs, times = links(a, b)
                digest = sha256(groups.encode()).hexdigest()
                yield part, doc, len(a.ids), len(b.ids), int(a.groups[-1]) + 1, int(times.sum()), digest, pairs, times

    # Written, so that texts are cut only once and stay in their blocks.
    aligned = materialize(
        map_rows(
            texts.select(block.alias("block"), "id", "text", "groups"),
            align,
            "block bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs array<bigint>, times array<bigint>",
        ),
        "token_alignment",
    )
    counted = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    counted = materialize(counted, "token_alignment")
    totals = counted.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = totals.groupBy("a").agg(F.max("n").alias("most"))
    totals = totals.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    # Each block of texts meets the counts of just the pairs that it holds.
    needed = counted.select("block", "pair").join(totals, "pair")
    both = needed.unionByName(aligned.withColumn("is_text", F.lit(True)), allowMissingColumns=True)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker may still hold the tokenizers and their words, which nothing needs from here on.
        aligner.cache_clear()
        current, known = None, []
        for batch in batches:
            blocks, is_text = batch["block"].to_numpy(), batch["is_text"].is_valid().to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_text[1:] != is_text[:-1])) + 1
            for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
                if start == end:
                    continue
                if blocks[start] != current:
                    current, known = blocks[start], []
                part = batch.slice(start, end - start)
                if not is_text[start]:
                    known.append(np.stack([part[name].to_numpy() for name in ("pair", "n", "best")]))
                    continue
                known = [np.concatenate(known, axis=1)] if known else [np.zeros((3, 0), np.int64)]
                for first in range(0, part.num_rows, TEXTS):
                    yield looked_up(part.slice(first, TEXTS), *known[0])

    order = both.repartition("block").sortWithinPartitions("block", "is_text", "pair")
    return order.select("block", "is_text", "pair", "n", "best", *TEXT_FIELDS, "pairs", "times").mapInArrow(
        sums,
        "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string",
    )


def looked_up(texts: pa.RecordBatch, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """``texts`` with the sums over their links; ``pairs`` are sorted and hold all that are linked."""
    places = np.searchsorted(pairs, texts["pairs"].flatten().to_numpy())
    times = texts["times"].flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(texts["pairs"]).to_numpy())
    sums = {}
    for name, values in (("n_best", best), ("count_sum", counts)):
        running = np.append(0, np.cumsum(times * values[places]))
        sums[name] = pa.array(np.diff(running[ends], prepend=0))
    columns = {name: texts[name] for name in TEXT_FIELDS} | sums
    columns["groups_sha256"] = columns.pop("groups_sha256")
    return pa.RecordBatch.from_pydict(columns)
