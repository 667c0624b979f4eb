"""Alignment of two tokenizers against whole-text encodings."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256
from itertools import accumulate
from operator import add

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanscape.llm import token_alignment
from spanscape.llm.token_alignment import Aligner, Fragment, align_tokens, fragment, total, words_of

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox, as they say.\nIt jumps!", "", None, " ", "a", "  two  spaces ", "Über naïve Straße 123,45 €",
    "日本語のテキスト without spaces", "tab\there\n\n\nlines \n x", "<|endoftext|> and <s> and <0x41>", "a▁b", "don't 's 'll",
    "emoji 👩‍👩‍👧 zwj​  nbsp　wide", "word " * 700 + "end", "The quick brown fox", "The quick brown fox",
    "x" * 3000, "\x00 \x1f control", "aaa  bbb " * 300,
]


@pytest.fixture(scope="module")
def both():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return Aligner(a.read(), b.read())


def plain_groups(both: Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text encoded as a whole."""
    if not text:
        return []
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    parts = [[both.a_bytes[i] for i in a], [both.b_bytes[i] for i in b]]
    if any(b"".join(side) != (" " + text).encode() for side in parts):
        return []
    ends = [list(accumulate(map(len, side))) for side in parts]
    groups, start = [], 0
    for end in sorted({*ends[0]} & {*ends[1]}):
        groups.append(tuple([i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip((a, b), ends)))
        start = end
    return groups


def brute_force(both: Aligner, texts: list[str | None]) -> list[tuple]:
    docs = [plain_groups(both, text) for text in texts]
    links = [Counter((a, b) for ga, gb in groups for a in ga for b in gb) for groups in docs]
    counts = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = []
    for i, (groups, doc) in enumerate(zip(docs, links)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(n for pair, n in doc.items() if counts[pair] == most[pair[0]])
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        total_count = sum(counts[pair] * n for pair, n in doc.items())
        digest = sha256(text.encode()).hexdigest() if groups else ""
        rows.append((i, *sizes, len(groups), sum(doc.values()), best, total_count, digest))
    return rows


@pytest.mark.parametrize("size", [1 << 16, 40])
def test_alignment_equals_whole_encodings(spark, both, size):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    found = align_tokens(table.withColumn("groups", F.lit(1)).withColumn("block", F.lit(1)), *FILES, size=size)
    assert sorted(tuple(row) for row in found.collect()) == brute_force(both, TEXTS)


def test_words_that_come_up_again_are_remembered(monkeypatch):
    """Tokens stay those of whole texts when words are cut together and most are forgotten."""
    monkeypatch.setattr(token_alignment, "WORDS", 40)
    monkeypatch.setattr(token_alignment, "TOGETHER", 7)
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        own = Aligner(a.read(), b.read())
    rng = random.Random(5)
    for _ in range(30):
        made_up = ["".join(rng.choices("abcdeé▁", k=5)) for _ in range(15)]
        plain = " ".join(word.replace("▁", "") or "a" for word in made_up)
        texts = [" ".join(made_up[:5]), f"the same words, {plain} the  end "]
        for text, tokens in zip(texts, own.cut([words_of(text) for text in texts]), strict=True):
            assert (tokens is None) == (not plain_groups(own, text))
            if tokens:
                assert tokens[0].tolist() == own.a.encode(" " + text, add_special_tokens=False).ids
                assert tokens[2].tolist() == own.b.encode(text)
    own.forget()
    assert {"the", "same", "words,"} <= own.known.keys() and len(own.known) <= 20


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokens(table, *FILES).count() == 0


def test_fragments_join_in_any_order():
    """Tokens cut at any byte give the same groups, whichever neighbours are joined first."""
    rng = random.Random(2)
    for _ in range(300):
        length = rng.randint(1, 30)
        ends = [sorted({*rng.sample(range(1, length + 1), rng.randint(1, length)), length}) for _ in range(2)]
        cuts = sorted({0, length, *rng.sample(range(length), min(length, 5))})

        def between(low: int, high: int) -> Fragment:
            sides = [[(i, end) for i, end in enumerate(side) if low < end <= high] for side in ends]
            return fragment(*(np.array(part, int) for side in sides for part in (zip(*side) if side else ((), ()))))

        parts = [between(low, high) for low, high in zip(cuts, cuts[1:])]
        whole = between(0, length).whole()
        assert total(list(parts)).whole() == whole
        assert reduce(add, parts, Fragment()).whole() == whole
        assert reduce(lambda right, left: left + right, reversed(parts)).whole() == whole
