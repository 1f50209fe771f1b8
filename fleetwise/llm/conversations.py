"""Repair of the turn structure of conversations.

A conversation should begin with at most one system turn, followed by pairs of a user's
and an assistant's turn. The cheapest edits that make it so are found by interval parsing.

**Grammar.** What has been said so far is in one of four states: nothing, only the system
turn, a user's turn last, or a whole pair last. A symbol ``(p, q)`` of the grammar derives
the spans of turns that lead from state p to state q. Its rules have the normal form
``(p, q) -> (p, r) (r, q)``, or derive a single turn.

**Cells.** A span's cell has for each symbol the least cost and, of equally cheap edits, the
least string of their initials. A single turn's cell has the edits of that turn, closed
under insertions before and after it. Longer spans are combined bottom-up from two shorter
ones of equal length. As every symbol has a rule for every state in between, it doesn't
matter where a span is divided, and one division is enough.

Edits: K keep, R give the role user or assistant, D delete, I insert an empty turn. Blank
and repeated turns must go; a truncated one costs a little if it stays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
NOTHING, SYSTEM, USER, PAIR = range(4)
# The role initial that leads from one state to another.
STEPS = {(NOTHING, SYSTEM): "s", (NOTHING, USER): "u", (SYSTEM, USER): "u", (PAIR, USER): "u", (USER, PAIR): "a"}
ROLES = {"u": "user", "a": "assistant"}
GOOD_NEIGHBOURS = {"su", "ua", "au"}
SPACE = r"\x20\x09-\x0D"

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans in a row."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (start, q), (more, further) in right.items():
            if start == r:
                found = (cost + more, edits + further)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


@cache
def insertions() -> Cell:
    """The cell of no turns: what inserted turns alone can lead to."""
    one = {pq: (INSERT, "I") for pq, initial in STEPS.items() if initial in ROLES}
    cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(4):  # no useful path is longer than the number of states
        longer = combined(cell, one)
        cell = {pq: min(x[pq] for x in (cell, longer) if pq in x) for pq in cell.keys() | longer.keys()}
    return cell


@cache
def turn_cell(initial: str, must_go: bool, truncated: bool) -> Cell:
    """The cell of one turn."""
    cell = {(p, p): (DELETE, "D") for p in range(4)}
    if not must_go:
        for pq, step in STEPS.items():
            choices = [(KEEP + truncated * TRUNCATED, "K")] if step == initial else []
            if step in ROLES:
                choices.append((REROLE + truncated * TRUNCATED, "R"))
            if choices:
                cell[pq] = min(choices)
    return combined(combined(insertions(), cell), insertions())


class Spans:
    """The cells of a conversation's turns so far, in spans of 2^k turns that get shorter
    to the right, so only a few are held."""

    def __init__(self):
        self.held: list[tuple[int, Cell]] = []

    def add(self, cell: Cell) -> None:
        length = 1
        while self.held and self.held[-1][0] == length:
            cell = combined(self.held.pop()[1], cell)
            length *= 2
        self.held.append((length, cell))

    def best(self) -> tuple[int, str]:
        """Cost and edits of the whole conversation; (0, "") without turns."""
        whole = insertions()
        for _, cell in reversed(self.held):
            whole = combined(cell, whole)
        return min(whole[NOTHING, q] for q in (NOTHING, PAIR) if (NOTHING, q) in whole)


def parsed(turns: str) -> tuple[int, str]:
    """Cost and edits of a conversation given as one letter for each turn: its role's
    initial or ``o`` for another, as a capital if it is truncated; ``x`` if it must go."""
    spans = Spans()
    for letter in turns:
        spans.add(turn_cell(letter.lower(), letter == "x", letter.isupper()))
    return spans.best()


ORDER = ("conv_id", "turn", "role", "digest")


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with null texts and roles as one space, and a digest of the text, which
    decides the order of turns with one number and role."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def find_edits(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (conv_id, turn, role, text; other columns are left
    out): its faults, and the cost and initials (``audit``) of the cheapest repair.

    Turns are taken by number, nulls first. A turn's first fault counts: ``blank`` without a
    visible character, ``duplicate`` if an earlier one has its role and text, ``truncated``
    if the last visible character isn't one of ``.!?``. ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles don't follow each other. Turns without a conv_id form
    one conversation.

    Texts stay out of the shuffle. What comes together of one conversation is a letter for
    each turn, as in its audit."""
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    truncated = ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    facts = in_order(turns).select(*ORDER, blank.alias("blank"), truncated.alias("truncated")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    facts = facts.withColumn("copy", F.row_number().over(same))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("truncated"), "truncated")
    initial = F.left("role", F.lit(1))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "digest", "copy")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(known)).otherwise(known)
    rows = facts.select(
        "conv_id", "turn", fault.alias("fault"), letter.alias("letter"), F.row_number().over(before).alias("place"),
        (~F.concat(F.lag(initial).over(before), initial).isin(*GOOD_NEIGHBOURS)).alias("illegal"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(before)) & F.col("turn").isNotNull()).alias("new_turn"),
    )
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("letters"),
    )

    @F.pandas_udf("cost long, audit string")
    def repair(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parsed(x) for x in turns], columns=["cost", "audit"])

    repaired = repair(F.array_join("letters.letter", "")).alias("repair")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    return found.select("conv_id", *counts, repaired).select("conv_id", *counts, "repair.*")


def repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns as ``edits`` (conv_id, audit), the result of ``find_edits``, leaves them:
    (conv_id, turn, edit, role, text), where an inserted turn has no number.

    Each conversation's turns lie together and in order. They stream by: a task never holds
    a whole conversation."""
    schema = turns.select("conv_id", "turn").schema.add("edit", "string").add("role", "string").add("text", "string")
    plans = edits.select("conv_id", "audit")
    rows = plans.unionByName(in_order(turns), allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), *ORDER[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, audit, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:  # a conversation begins
                    letters, at, last = audit, 0, ""
                else:
                    edit, at = letters[at], at + 1
                    if edit == "R":
                        role = ROLES["a" if last == "u" else "u"]
                    if edit != "D":
                        out.append((conv, turn, edit, role, text))
                        last = role[:1]
                while letters[at : at + 1] == "I":
                    last, at = "a" if last == "u" else "u", at + 1
                    out.append((conv, None, "I", ROLES[last], ""))
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in out], arrow)

    arrow = to_arrow_schema(schema)
    return rows.select("conv_id", "audit", "turn", "role", "text").mapInArrow(run, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the result of ``repaired``: the SHA-256 of each
    conversation's lines ``role:text``."""
    schema = repaired.select("conv_id").schema.add("repaired_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None

        def done():
            columns = [pa.array([conv], arrow.types[0]), pa.array([digest.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        for batch in batches:
            for row_conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or row_conv != conv:
                    if digest is not None:
                        yield done()
                    conv, digest = row_conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield done()

    arrow = to_arrow_schema(schema)
    return repaired.select("conv_id", "role", "text").mapInArrow(run, schema)
