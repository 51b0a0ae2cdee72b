"""Repair of the turn structure of conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. Every
turn is kept, given another role or deleted, and turns without text can be inserted anywhere; each edit has a price.
The grammar is in Chomsky normal form. Its symbol (p, q) stands for turns that lead from state p to state q of a sound
conversation. One turn derives it by an edit, and a longer span by (p, q) -> (p, r) (r, q), wherever it is cut. So a
span needs one cut, and spans are combined bottom-up by length, each from two halves. A span's cells hold the
cheapest edits for every symbol. Because spans can be joined anywhere, a conversation longer than a
batch is parsed in pieces by several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
# From each state, the states that a turn by the system, a user or an assistant leads to.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND_ENDS = (START, ASSISTANT)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

Cells = dict[tuple[int, int], tuple[int, str]]


def least(found: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    """The cheapest edits for each symbol, and of equally cheap ones those first in ASCII order."""
    cells: Cells = {}
    for symbol, edits in found:
        if symbol not in cells or edits < cells[symbol]:
            cells[symbol] = edits
    return cells


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as one.

    Edits of equal price for the same turns never begin one another, so the least of the whole is made of the least parts.
    """
    return least(((p, q), (cost + more, edits + further)) for (p, r), (cost, edits) in left.items()
                 for (r2, q), (more, further) in right.items() if r == r2)


def inserted() -> Cells:
    """What insertions alone can do between two turns."""
    one = {(p, q): (INSERT, "I") for p, ways in NEXT.items() for kind, q in ways.items() if kind != "s"}
    cells = {(p, p): (0, "") for p in NEXT}
    for _ in NEXT:
        cells = least([*cells.items(), *joined(cells, one).items()])
    return cells


BETWEEN = inserted()


@lru_cache
def turn_cells(turn: str) -> Cells:
    """The cells of one turn with insertions around it. turn: its role's initial, a capital if truncated, or x if it must go."""
    found = [((p, p), (DELETE, "D")) for p in NEXT]
    if turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        for p, ways in NEXT.items():
            found += [((p, q), (KEEP + extra, "K")) for kind, q in ways.items() if kind == turn.lower()]
            found += [((p, q), (REROLE + extra, "R")) for kind, q in ways.items() if kind != "s"]
    return joined(joined(BETWEEN, least(found)), BETWEEN)


@lru_cache(maxsize=20_000)
def short_span(turns: str) -> Cells:
    """The cells of up to 16 turns; most conversations share theirs with others."""
    return combined([turn_cells(t) for t in turns])


def combined(spans: list[Cells]) -> Cells:
    """The cells of all spans together, bottom-up by span length."""
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2:]
    return spans[0] if spans else BETWEEN


def parsed(turns: str) -> Cells:
    return combined([short_span(turns[k:k + 16]) for k in range(0, len(turns), 16)])


def repair(cells: Cells) -> tuple[int, str]:
    """Price and edits that make a whole conversation sound."""
    return min(cells[START, end] for end in SOUND_ENDS if (START, end) in cells)


SYMBOLS = sorted(turn_cells("s"))  # a system turn can derive every symbol
ORDER = ["conv_id", "turn", "role", "beginning", "digest"]
PIECE = ("place bigint, low bigint, high bigint, turns bigint, first string, last string, blank bigint, duplicate bigint, "
         "truncated bigint, illegal bigint, costs array<bigint>, edits array<string>")
PIECE_NAMES = [field.split()[0] for field in PIECE.split(", ")]
PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with the columns of ORDER: by turn, nulls first, then role, then text (its beginning, then its MD5)."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"),
                                F.substring(text, 1, 32).alias("beginning"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


def turn_faults(turns: DataFrame) -> DataFrame:
    """ORDER, blank, truncated and repeated (role and text stand at an earlier turn) of each turn, without texts."""
    words = F.rtrim("text", F.lit(WHITE_SPACE))
    facts = turns.select(*ORDER, (words == "").alias("blank"), (~F.substring(words, -1, 1).isin(".", "!", "?")).alias("truncated"))
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    again = staged(facts.groupBy("conv_id", "role", "digest").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-turns")
    again = again.select(F.col("conv_id").alias("id"), F.col("role").alias("by"), F.col("digest").alias("of"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("of"))
    return facts.join(again, same, "left").select(*ORDER, "blank", "truncated", F.coalesce(at > F.col("first"), F.lit(False)).alias("repeated"))


class Piece:
    """What a run of a conversation's turns says of it, and their symbols for the parser."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols, self.initials = conv_id, [], []
        self.low = self.high = None
        self.turns = self.blank = self.duplicate = self.truncated = 0

    def add(self, turn: int | None, role: str, blank: bool, duplicate: bool, truncated: bool) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.initials.append(initial)
        if blank or duplicate:
            self.blank, self.duplicate = self.blank + blank, self.duplicate + (not blank)
            self.symbols.append("x")
        else:
            known = initial if initial in ("s", "u", "a") else "o"
            self.truncated += truncated
            self.symbols.append(known.upper() if truncated else known)

    def row(self, place: int) -> dict:
        cells = parsed("".join(self.symbols))
        illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(self.initials, self.initials[1:], strict=False))
        found = [cells.get(s, (-1, "")) for s in SYMBOLS]  # -1: these turns can't derive it
        values = (place, self.low, self.high, self.turns, self.initials[0], self.initials[-1], self.blank, self.duplicate, self.truncated,
                  illegal, [c for c, _ in found], [e for _, e in found])
        return {"conv_id": self.conv_id} | dict(zip(PIECE_NAMES, values, strict=True))


def parsed_pieces(faults: DataFrame) -> DataFrame:
    """One row for each conversation in each batch of sorted turns; place tells the order of a conversation's pieces."""
    schema = f"conv_id bigint, {PIECE}"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, before, kinds = TaskContext.get().partitionId() << 32, None, None
        for batch in batches:
            found: list[Piece] = []
            columns = [batch[name].to_pylist() for name in (*ORDER, "blank", "truncated", "repeated")]
            for conv_id, turn, role, beginning, digest, blank, truncated, repeated in zip(*columns, strict=True):
                if not found or found[-1].conv_id != conv_id:
                    found.append(Piece(conv_id))
                row = (conv_id, turn, role, digest)
                found[-1].add(turn, role, blank, repeated or row == before, truncated)
                before = row
            place += 1
            kinds = kinds or pa.schema([("conv_id", pa.int64()), *((n, ARROW_KINDS[k]) for n, k in (f.split() for f in PIECE.split(", ")))])
            yield pa.RecordBatch.from_pylist([piece.row(place) for piece in found], kinds)

    return faults.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(pieces, schema)


ARROW_KINDS = {"bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def whole(pieces: list[dict]) -> tuple:
    """The values of PLAN for a conversation from its pieces."""
    pieces = sorted(pieces, key=lambda p: p["place"])
    numbered = [p for p in pieces if p["turns"]]
    gaps = 0
    if numbered:
        shared = sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:], strict=False))
        gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - (sum(p["turns"] for p in numbered) - shared)
    illegal = sum(p["illegal"] for p in pieces) + sum(a["last"] + b["first"] not in LEGAL_NEIGHBOURS for a, b in zip(pieces, pieces[1:], strict=False))
    cells = combined([{s: (c, e) for s, c, e in zip(SYMBOLS, p["costs"], p["edits"], strict=True) if c >= 0} for p in pieces])
    return gaps, *(sum(p[n] for p in pieces) for n in ("blank", "duplicate", "truncated")), illegal, *repair(cells)


def repair_plans(turns: DataFrame) -> DataFrame:
    """conv_id and the columns of PLAN: one row for each conversation in ordered turns."""
    @F.pandas_udf(PLAN)
    def plan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for pieces in batches:
            yield pd.DataFrame([whole(list(p)) for p in pieces], columns=[f.split()[0] for f in PLAN.split(", ")])

    grouped = parsed_pieces(turn_faults(turns)).groupBy("conv_id").agg(F.collect_list(F.struct(*PIECE_NAMES)).alias("pieces"))
    return grouped.select("conv_id", plan("pieces").alias("plan")).select("conv_id", "plan.*")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text and edit (K kept, R given another role, I inserted).

    A conversation's rows stand together, in order. Its plan is sorted before its turns, so a task reads them as a
    stream and holds one batch, however long a conversation is.
    """
    first = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("beginning"),
                         F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"), F.lit(False).alias("is turn"))
    rows = first.unionByName(turns.withColumn("is turn", F.lit(True)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is turn", *ORDER[1:]).select("conv_id", "is turn", "role", "text")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, done, place, state = None, "", 0, 0, START
        out: list[tuple] = []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal place, state
            out.append((conv_id, place, role, text, edit))
            place, state = place + 1, NEXT[state][role[0]]

        def insert() -> None:
            nonlocal done
            while audit[done:done + 1] == "I":
                put("assistant" if state == USER else "user", "", "I")
                done += 1

        def written() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "role", "text", "edit"])

        for batch in batches:
            for of, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if not is_turn:
                    insert()
                    conv_id, audit, done, place, state = of, text, 0, 0, START
                    continue
                insert()
                edit, done = audit[done], done + 1
                if edit != "D":
                    put(role if edit == "K" else "assistant" if state == USER else "user", text, edit)
            yield written()
            out.clear()
        insert()
        yield written()

    return rows.mapInArrow(edited, "conv_id bigint, place bigint, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, over the lines `role:text` of each conversation in repaired_turns."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            found = []
            for conv_id, place, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    found += [(current, state.hexdigest())] if state else []
                    current, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())], ["conv_id", "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digests, "conv_id bigint, repaired_sha256 string")


def or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast("bigint")).alias(name)


def conversation_repairs(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation in ids (its column conv_id), and how it is repaired.

    conversations: conv_id, turn, role, text. gaps: turn numbers missing between the least and the greatest. A turn has
    at most one fault: blank, duplicate (role and text of an earlier turn) or truncated (the last sign doesn't end a sentence).
    illegal: neighbours whose roles can't follow each other. cost and audit: the price of the cheapest repair and the
    initials of its edits (Keep, Rerole, Delete, Insert), of equally cheap ones the first in ASCII order. Blank and
    duplicate turns must go. repaired_sha256: a digest of the repaired conversation.

    A null role or text counts as a space. Turns with one number are ordered by role and text. Conversations without
    turns have zeros, an empty audit and the digest of an empty text; without ids the result is empty.
    """
    turns = ordered_turns(conversations)
    plans = staged(repair_plans(turns), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    every = ids.select(F.col("conv_id").cast("bigint").alias("of")).distinct()
    plans, digests = plans.withColumnRenamed("conv_id", "planned"), digests.withColumnRenamed("conv_id", "digested")
    return (every.join(plans, F.col("of").eqNullSafe(F.col("planned")) & F.col("audit").isNotNull(), "left")
            .join(digests, F.col("of").eqNullSafe(F.col("digested")) & F.col("repaired_sha256").isNotNull(), "left")
            .select(F.col("of").alias("conv_id"), *map(or_zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
