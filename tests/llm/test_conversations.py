"""Repair of conversations against trying out all edits. All turns are made up for the tests."""

import hashlib
import re
from functools import lru_cache
from itertools import product

import pytest

from touchline.llm.conversations import conversation_repairs, ordered_turns, parsed, repair, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY = hashlib.sha256(b"").hexdigest()
PRICES = {"K": 0, "R": 2, "D": 3, "I": 2}


def plain_repair(turns):
    """The least (cost, audit) over all edits with up to n + 2 insertions, judged by the pattern of sound conversations."""
    @lru_cache(None)
    def edits(k, room):
        found = {("", "")}
        if k < len(turns):
            ways = {("D", "")}
            if turns[k] != "x":
                extra = "+" if turns[k].isupper() else ""
                ways |= {("R" + extra, "u"), ("R" + extra, "a"), ("K" + extra, turns[k].lower())}
            found = {(e + more, r + further) for (e, r), (more, further) in product(ways, edits(k + 1, room))}
        if room:
            found |= {("I" + more, r + further) for r in "ua" for more, further in edits(k, room - 1)}
        return found

    sound = re.compile(r"(s?(ua)+)?")
    return min((sum(PRICES.get(e, 1) for e in audit), audit.replace("+", "")) for audit, roles in edits(0, min(len(turns) + 1, 3)) if sound.fullmatch(roles))


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_every_short_conversation_is_repaired_at_the_least_price(length):
    for turns in map("".join, product("suaoSUx" if length > 2 else "suaoSUAOx", repeat=length)):
        assert repair(parsed(turns)) == plain_repair(turns), turns


def test_a_real_repair(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "What is it?"), (1, 2, "assistant", "A cat."), (1, 3, "assistant", "A cat."),
            (1, 6, "user", "And then"), (1, 6, "user", ""), (1, 7, "assistant", "It slept! ")]
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA))
    plans = repair_plans(turns)
    assert [tuple(r) for r in plans.collect()] == [(1, 2, 1, 1, 1, 2, 7, "KKKDDKK")]
    repaired = repaired_turns(turns, plans).collect()
    assert [(r.place, r.role, r.text, r.edit) for r in repaired] == [
        (0, "system", "Be kind.", "K"), (1, "user", "What is it?", "K"), (2, "assistant", "A cat.", "K"), (3, "user", "And then", "K"),
        (4, "assistant", "It slept! ", "K")]


def test_missing_turns_are_inserted(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Yes."), (2, 0, "assistant", "Hm.")]
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA))
    repaired = repaired_turns(turns, repair_plans(turns)).collect()
    assert sorted((r.conv_id, r.place, r.role, r.text, r.edit) for r in repaired) == [
        (1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Yes.", "R"), (2, 0, "user", "", "I"), (2, 1, "assistant", "Hm.", "K")]


def test_odd_rows(spark):
    """Null columns, repeated rows, equal turn numbers, unknown roles, and ids without turns."""
    rows = [(1, None, None, None), (1, None, None, None), (2, 5, "user", "A."), (2, 5, "user", "A."), (2, 5, "assistant", "B."), (None, 1, "user", "C."),
            (None, 2, "assistant", "D."), (3, 1, "", "no role."), (3, 2, "bot", "x?")]
    data = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, None, 9, 9)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in conversation_repairs(data, ids).collect()}
    assert found == {1: (0, 2, 0, 0, 1, 6, "DD"), 2: (0, 0, 1, 0, 1, 7, "IKKDI"), 3: (0, 0, 0, 0, 1, 4, "RR"), None: (0, 0, 0, 0, 0, 0, "KK"),
                     9: (0, 0, 0, 0, 0, 0, "")}
    assert {r.conv_id: r.repaired_sha256 for r in conversation_repairs(data, ids).where("conv_id in (1, 9)").collect()} == {1: EMPTY, 9: EMPTY}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(nothing, nothing).count() == 0
    assert [r.audit for r in conversation_repairs(nothing, spark.createDataFrame([(1,)], "conv_id long")).collect()] == [""]


def test_a_conversation_parsed_in_pieces_equals_one_parsed_at_once(spark):
    rows = [(k % 2, k // 2 + k % 7, ("user", "assistant", "system")[k * k % 11 % 3], f"turn {k % 90}{'.' if k % 5 else ''}") for k in range(400)]
    data = spark.createDataFrame(rows, SCHEMA)
    at_once = sorted(map(tuple, conversation_repairs(data, data).collect()))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        assert sorted(map(tuple, conversation_repairs(data, data).collect())) == at_once
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert at_once[0][3] > 0 and at_once[0][6] > 100
