"""Repairs of conversations against a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spanscape.llm.conversation_repair import (
    GRAMMAR,
    Prices,
    cheapest_edits,
    fingerprints,
    ordered_turns,
    plan_repairs,
    repaired_turns,
)

TURNS = "conv_id bigint, turn bigint, role string, text string"


def every_repair(marks: str, prices: Prices, inserts: int) -> tuple[int, str]:
    """The least (cost, audit) of all ways to edit the turns with so many inserts at most."""
    turns = [marks[i : i + 2] for i in range(0, len(marks), 2)]
    done = []

    def go(i: int, state: int, cost: int, audit: str, left: int) -> None:
        if i == len(turns) and state in (0, 3):
            done.append((cost, audit))
        follow = {role: after for (before, role), after in GRAMMAR.items() if before == state}
        for role in {"u", "a"} & follow.keys() if left else ():
            go(i, follow[role], cost + prices.insert, audit + "I", left - 1)
        if i == len(turns):
            return
        role, fault = turns[i]
        go(i + 1, state, cost + prices.delete, audit + "D", left)
        extra = prices.truncated * (fault == "t")
        for new, after in follow.items() if fault not in "bd" else ():
            if new == role:
                go(i + 1, after, cost + extra, audit + "K", left)
            if new != "s":
                go(i + 1, after, cost + extra + prices.rerole, audit + "R", left)

    go(0, 0, 0, "", inserts)
    return min(done)


@pytest.mark.parametrize("prices", [Prices(), Prices(3, 4, 2, 1), Prices(1, 1, 1, 1), Prices(2, 9, 1, 3)])
def test_cheapest_edits_equal_a_search_over_all(prices):
    rng = random.Random(5)
    for _ in range(150):
        marks = "".join(rng.choice("suuaa-") + rng.choice("----bdt") for _ in range(rng.randint(0, 5)))
        cost, audit, written = cheapest_edits(marks, prices)
        assert (cost, audit) == every_repair(marks, prices, 5 if prices.insert < 5 else 2)
        assert len(written) == len(marks) // 2
        roles = "".join(written).lower().removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 9, "assistant", "So."), (2, None, None, None),
        (3, None, "tool", "x."), (None, 1, "user", "Me?"), (None, 2, "user", "You."), (4, 0, "user", "cut off"),
    ]
    table = spark.createDataFrame(rows, TURNS).withColumn("at", F.lit("x")).withColumn("same", F.lit(1))
    ordered = ordered_turns(table)
    plans = plan_repairs(ordered, spark.createDataFrame([(1,), (7,)], "conv_id bigint"))
    found = {row[0]: tuple(row)[1:8] for row in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 2, 4, "DKDK"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 2, "D"),
        7: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    digests = dict(tuple(row) for row in fingerprints(repaired_turns(ordered, plans)).collect())
    texts = {1: "system:Be kind.\nuser:Hi!\nassistant:Hello.", 2: "user:Why?\nassistant:So.", None: "user:Me?\nassistant:You."}
    assert digests == {key: sha256(text.encode()).hexdigest() for key, text in texts.items()}
    assert plan_repairs(ordered_turns(table.limit(0))).count() == 0


def test_inserted_turns_are_written(spark):
    table = spark.createDataFrame([(1, 0, "assistant", "A."), (1, 1, "user", "B.")], TURNS)
    ordered = ordered_turns(table)
    plans = plan_repairs(ordered, prices=Prices(rerole=9, delete=9, insert=1))
    turns = repaired_turns(ordered, plans).orderBy("at", "step").select("role", "text", "turn").collect()
    assert [tuple(t) for t in turns] == [("user", "", None), ("assistant", "A.", 0), ("user", "B.", 1), ("assistant", "", None)]


def test_long_conversation_in_pieces(spark):
    """10,000 turns lie in several pieces; every tenth is missing and every fourth has another role."""
    n = 10_000
    turns = spark.range(n).filter("id % 10 != 3").select(
        F.lit(1).cast("bigint").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 4 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"),
    )
    row = plan_repairs(ordered_turns(turns)).first()
    marks = "".join(("u" if i % 4 == 0 else "a") + "-" for i in range(n) if i % 10 != 3)
    assert (row.gaps, row.cost, row.audit) == (n // 10, *cheapest_edits(marks)[:2])
