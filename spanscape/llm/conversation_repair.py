"""Repairs the turn structure of conversations by the cheapest edits.

A conversation should be an optional system turn and then user and assistant turns in
alternation, an answer last.  Turns can be kept, given another role, deleted or inserted.
The edits span a lattice: how many turns are dealt with, and what the turns written so far
allow next.  Two Dijkstra searches, one from each end of the lattice, run until they have
met and no other crossing can cost as little.  Of all paths over the crossings found, the
one with the least audit (the edits' initials in order) is taken.

The work on a long conversation is shared.  Turns are dealt to tasks in order, not by
conversation, and only two letters for each turn are then gathered: fewer bytes than the
audit that the conversation gets.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscape.llm.rows import map_rows
from spanscape.session import materialize

WHITE_SPACE = "\t\n\x0b\x0c\r "
# What may follow: nothing yet (0), a system turn (1), a user turn (2), an answer (3).
GRAMMAR = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
# More than any repair costs.
FAR = 1 << 62
# Rows of the ordered table whose marks are joined by one task: 2**12.
PIECE_BITS = 12

Node = tuple[int, int]
# (allowed next before, allowed next after, initial of the edit, price, role written)
Arc = tuple[int, int, str, int, str]


@dataclass(frozen=True)
class Prices:
    """What an edit costs.  Keeping a sound turn is free; all others have to cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    @cached_property
    def arcs(self) -> dict[str, list[Arc]]:
        """The edits of a turn by its two marks: role (s, u, a or -) and fault (b, d, t or -)."""
        found = {}
        for role in "sua-":
            for fault in "bdt-":
                arcs = [(state, state, "D", self.delete, "") for state in range(4)]
                extra = self.truncated * (fault == "t")
                for (state, letter), after in GRAMMAR.items():
                    if fault in "bd":
                        continue
                    if letter == role:
                        arcs.append((state, after, "K", extra, letter))
                    elif letter != "s":
                        arcs.append((state, after, "R", self.rerole + extra, letter))
                found[role + fault] = arcs
        return found

    @cached_property
    def inserted(self) -> list[Arc]:
        return [(s, after, "I", self.insert, role.upper()) for (s, role), after in GRAMMAR.items() if role != "s"]


class Lattice:
    """The edits of one conversation, given as two marks for each turn."""

    def __init__(self, marks: str, prices: Prices):
        self.prices = prices
        self.turns = [marks[i : i + 2] for i in range(0, len(marks), 2)]
        self.ends = [(len(self.turns), state) for state in COMPLETE]

    def steps(self, node: Node, back: bool = False) -> Iterator[tuple[Node, str, int, str]]:
        """The edits that lead on from ``node``, or with ``back`` those that lead to it."""
        i, state = node
        turn = i - back
        near, far = (1, 0) if back else (0, 1)
        if 0 <= turn < len(self.turns):
            for arc in self.prices.arcs[self.turns[turn]]:
                if arc[near] == state:
                    yield (i + far - near, arc[far]), *arc[2:]
        for arc in self.prices.inserted:
            if arc[near] == state:
                yield (i, arc[far]), *arc[2:]

    def meet(self) -> tuple[int, dict[Node, int]]:
        """The least cost, and what remains to be paid at each node of a cheapest path.

        Nodes near the end that lie on no cheapest path are among them, with their own rest.
        """
        known: list[dict[Node, int]] = [{(0, 0): 0}, dict.fromkeys(self.ends, 0)]
        heaps = [[(cost, node) for node, cost in side.items()] for side in known]
        settled: list[dict[Node, int]] = [{}, dict.fromkeys(self.ends, 0)]
        least = min((known[0][end] for end in self.ends if end in known[0]), default=FAR)
        # Crossings as cheap as the best one count too, so the search goes on until none is left.
        while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
            side = int(heaps[1][0][0] < heaps[0][0][0])
            cost, node = heapq.heappop(heaps[side])
            if cost > known[side][node]:
                continue
            settled[side][node] = cost
            for other, _, price, _ in self.steps(node, back=bool(side)):
                total = cost + price
                if total < known[side].get(other, FAR):
                    known[side][other] = total
                    heapq.heappush(heaps[side], (total, other))
                    least = min(least, total + known[1 - side].get(other, FAR))
        paid, rest = known[0], settled[1]
        crossed = [end for end in self.ends if paid.get(end) == least]
        for node, left in rest.items():
            crossed += [p for p, _, price, _ in self.steps(node, back=True) if paid.get(p, FAR) + price + left == least]
        seen = set()
        while crossed:
            node = crossed.pop()
            if node in seen:
                continue
            seen.add(node)
            crossed += [p for p, _, price, _ in self.steps(node, back=True) if paid.get(p, FAR) + price == paid[node]]
        return least, rest | {node: least - paid[node] for node in seen}


def cheapest_edits(marks: str, prices: Prices = Prices()) -> tuple[int, str, list[str]]:
    """(cost, audit, what is written for each turn) of the cheapest repair.

    Of equally cheap repairs, the one with the least audit counts.  Equally cheap audits
    never begin with one another, so the least next edit is always the right one.  What is
    written for a turn is the initial of its role, or nothing, with inserted turns before it
    (and after the last turn) in upper case.
    """
    lattice = Lattice(marks, prices)
    cost, rest = lattice.meet()
    node, audit, written, before = (0, 0), [], [], ""
    while rest[node] or node not in lattice.ends:
        node, edit, role = min(
            ((after, edit, role) for after, edit, price, role in lattice.steps(node) if rest.get(after, FAR) + price == rest[node]),
            key=lambda step: step[1],
        )
        audit.append(edit)
        before += role
        if edit != "I":
            written.append(before)
            before = ""
    if before:
        written[-1] += before
    return cost, "".join(audit), written


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with a number ``at`` that orders each conversation's rows, written to a table.

    The order is by turn, nulls first, then by role and text.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", text)
    keyed = turns.select("conv_id", "turn", "role", "text").withColumn("same", F.md5(key))
    order = ["conv_id", "turn", "role", "same"]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(placed.withColumn("at", F.monotonically_increasing_id()), "conversation_repair")


def plan_repairs(ordered: DataFrame, conversations: DataFrame | None = None, prices: Prices = Prices()) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and audit, and ``edits``.

    ``ordered`` comes from ``ordered_turns``.  ``gaps`` counts the turn numbers missing
    between the first and the last.  Each turn counts for its first fault only: ``blank``
    (no text), ``duplicate`` (role and text seen before) or ``truncated`` (no mark at its
    end).  ``illegal`` counts neighbours whose roles don't follow each other.  Conversations
    of ``conversations`` (one column of ids) without any turn are listed too.
    """
    first = ordered.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1")
    last = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), -1, 1)
    rows = ordered.select("conv_id", "turn", "at", "same", F.substring("role", 1, 1).alias("role"), last.alias("last"))
    rows = rows.join(first, "same", "left")
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("-")
    fault = (
        F.when(F.col("last") == "", "b").when(F.col("at") > F.col("first"), "d")
        .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    )
    marked = rows.select("conv_id", "turn", "at", F.concat(role, fault).alias("mark"))
    pieces = marked.groupBy("conv_id", F.shiftright("at", PIECE_BITS)).agg(
        F.min("at").alias("at"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "mark"))), lambda x: x["mark"]), "").alias("marks"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).cast("bigint").alias("turns"),
    )
    pieces = pieces.select("conv_id", F.struct("at", "marks", "low", "high", "turns").alias("piece"))
    if conversations is not None:
        ids = conversations.distinct().toDF("conv_id")
        pieces = pieces.unionByName(ids, allowMissingColumns=True)
    gathered = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))

    def plans(values: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, parts in values:
            marks = "".join(part["marks"] for part in parts)
            faults = marks[1::2]
            cost, audit, written = cheapest_edits(marks, prices)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(marks[::2]))
            edits, start = [], 0
            for part in parts:
                end = start + len(part["marks"]) // 2
                edits.append({"at": part["at"], "written": written[start:end]})
                start = end
            counts = (faults.count("b"), faults.count("d"), faults.count("t"))
            yield conversation, gaps(parts), *counts, illegal, cost, audit, edits

    return map_rows(
        gathered,
        plans,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, edits array<struct<at: bigint, written: array<string>>>",
    )


def gaps(parts: list[dict]) -> int:
    """How many turn numbers are missing in consecutive pieces of a conversation."""
    parts = [part for part in parts if part["low"] is not None]
    if not parts:
        return 0
    shared = sum(a["high"] == b["low"] for a, b in pairwise(parts))
    return parts[-1]["high"] - parts[0]["low"] + 1 - (sum(part["turns"] for part in parts) - shared)


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, at, step, turn, role, text): the turns of all conversations after repair.

    Sorted by ``at`` and ``step`` they are in order.  Inserted turns have an empty text and
    no turn number.
    """
    edits = plans.select(F.explode("edits").alias("piece")).select(
        "piece.at", F.posexplode("piece.written").alias("place", "written")
    )
    edits = edits.filter("written != ''").select((F.col("at") + F.col("place")).alias("at"), "written")
    each = ordered.join(edits, "at").select("*", F.posexplode(F.split("written", "")).alias("step", "letter"))
    new = F.lower("letter") != F.col("letter")
    named = F.when(F.lower("letter") == "u", "user").otherwise("assistant")
    kept = ~new & (F.substring("role", 1, 1) == F.col("letter"))
    return each.filter("letter != ''").select(
        "conv_id",
        "at",
        "step",
        F.when(~new, F.col("turn")).alias("turn"),
        F.when(kept, F.col("role")).otherwise(named).alias("role"),
        F.when(new, "").otherwise(F.col("text")).alias("text"),
    )


def fingerprints(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in order.

    Turns stream through the hash one by one, so a long conversation takes no memory.
    """

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        current, digest = None, None
        for conversation, role, text in values:
            line = f"{role}:{text or ''}".encode("utf-8", "replace")
            if digest is None or conversation != current:
                if digest is not None:
                    yield current, digest.hexdigest()
                current, digest = conversation, sha256(line)
            else:
                digest.update(b"\n" + line)
        if digest is not None:
            yield current, digest.hexdigest()

    order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    return map_rows(order.select("conv_id", "role", "text"), rows, "conv_id bigint, sha256 string")
