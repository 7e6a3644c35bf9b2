"""Repairing conversations: the cheapest edits that make turns alternate again.

A sound conversation is empty, or an optional system turn and then user and assistant turns in pairs. Turns may be
kept, given another role, deleted or inserted, each at a cost. The cheapest edits are found by depth-first
branch-and-bound: an explicit stack of partial repairs, a lower bound for every rest of a conversation, the best
repair so far, and for every point the least cost at which it was reached.

Ordering, duplicates and faults are found by Spark over all turns. Only a letter and a mark per turn of one
conversation come together for the search, and texts are put together and hashed as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import numbered

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
NAMES = {"u": "user", "a": "assistant"}

# What may follow, and where that leads: at the start, after a system, a user and an assistant turn.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
LONGEST_END = 2 * INSERT_COST  # after a system turn, a pair is missing
LEGAL_PAIRS = ("su", "ua", "au")

LAST_CHARACTER = r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"


def _moves(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int, str]]:
    """The edits possible at a turn, by letter: edit, cost, next state and the role that it writes."""
    yield DELETE, DELETE_COST, state, ""
    written = "a" if state == 2 else "u"
    yield INSERT, INSERT_COST, FOLLOWS[state][written], written
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role in FOLLOWS[state]:
            yield KEEP, extra, FOLLOWS[state][role], role
        yield REROLE, REROLE_COST + extra, FOLLOWS[state][written], written


def _least_costs(roles: str, faults: str) -> list[list[int]]:
    """Per turn and state, a lower bound on repairing the rest: its cost if it could end after any turn."""
    least = [[0] * len(FOLLOWS)]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        after = least[-1]
        costs = [min(cost + after[to] for edit, cost, to, _ in _moves(role, fault, state) if edit != INSERT) for state in range(len(FOLLOWS))]
        for _ in range(2):  # up to two turns inserted before this one
            costs = [min(cost, INSERT_COST + costs[FOLLOWS[state]["a" if state == 2 else "u"]]) for state, cost in enumerate(costs)]
        least.append(costs)
    return least[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str, list[tuple[int | None, str]]]:
    """The least cost of repairing turns with these role initials and faults, the edits' initials (of equally cheap ones
    the first in ASCII order), and the turns that result: the place of the turn that each comes from, and its initial.

    Edits are tried in ASCII order, so an equally cheap repair that is found later never comes first in that order.
    """
    count, least = len(roles), _least_costs(roles, faults)
    limit = least[0][0] + LONGEST_END  # some repair costs no more
    reached = [[limit + 1] * len(FOLLOWS) for _ in range(count + 1)]
    path: list[tuple[str, int | None, str]] = []
    best: tuple[int, list] = (0, [])
    stack = [(0, 0, 0, 0, ("", None, ""))]
    while stack:
        at, state, cost, depth, step = stack.pop()
        del path[depth:]
        path.append(step)
        if cost + least[at][state] > limit or cost >= reached[at][state]:
            continue
        reached[at][state] = cost
        if at == count and state in ENDS:
            best, limit = (cost, path[1:]), cost - 1
            continue
        moves = list(_moves(roles[at], faults[at], state)) if at < count else [m for m in _moves("", SOUND, state) if m[0] == INSERT]
        for edit, more, to, role in reversed(moves):
            stack.append((at + (edit != INSERT), to, cost + more, depth + 1, (edit, None if edit == INSERT else at, role)))
    cost, steps = best
    return cost, "".join(edit for edit, _, _ in steps), [(at, role) for edit, at, role in steps if edit != DELETE]


@dataclass
class Repairs:
    """``chats``: chat, gaps, blank, duplicate, truncated, illegal, cost, audit. ``turns``: chat, place, role, text."""

    chats: DataFrame
    turns: DataFrame


def repair_chats(turns: DataFrame) -> Repairs:
    """Repair the conversations in ``turns`` (chat, turn, role, text), taken in order of turn, nulls first; turns with
    equal numbers go by role and text.

    The first fault of a turn counts: blank (no visible character), duplicate (role and text came before), truncated
    (it does not end in a full stop, exclamation or question mark). Null roles and texts are read as empty. Gaps count
    the turn numbers missing between the first and the last. A null chat is a conversation like any other. Other columns
    are left aside, and an empty table gives empty results.
    """
    # A struct, so that a null chat equals itself in joins.
    rows = turns.select(F.struct("chat").alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = materialize(numbered(rows, ["id"], ["turn", "role", "text"]), "turns")
    firsts = rows.groupBy("id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("id", "at", F.lit(True).alias("first"))
    last = F.regexp_extract("text", LAST_CHARACTER, 1)
    fault = (F.when(last == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    marked = rows.join(firsts, ["id", "at"], "left").select("id", "at", "turn", F.concat(initial, fault).alias("mark"))
    marks = F.array_sort(F.collect_list(F.struct("at", "mark")))
    found = marked.groupBy("id").agg(
        F.array_join(F.transform(marks, lambda m: m["mark"]), "").alias("marks"),
        *[F.count_if(F.col("mark").endswith(code)).alias(name) for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = materialize(found.mapInArrow(_repaired, f"{_columns(found)}, illegal bigint, cost bigint, audit string, turns array<struct<at:bigint,role:string>>"),
                        "repairs")

    written = found.select("id", F.posexplode("turns").alias("place", "to")).select("id", "place", F.col("to.at").alias("at"), F.col("to.role").alias("initial"))
    written = written.join(rows.drop("turn"), ["id", "at"], "left")
    name = F.when(F.col("initial") == "u", NAMES["u"]).otherwise(NAMES["a"])
    role = F.when(F.substring("role", 1, 1) == F.col("initial"), F.col("role")).otherwise(name)
    return Repairs(found.select("id.chat", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
                   written.select("id.chat", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (hex) of each conversation in ``turns`` (chat, place from 0, role, text), written as ``role:text`` lines.
    A conversation is hashed turn by turn, so its length does not matter."""
    lines = turns.select(F.struct("chat").alias("id"), "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, digest = None, None
        for batch in batches:
            chats, digests = [], []
            for n, (place, line) in enumerate(zip(batch.column("place").to_pylist(), batch.column("line"), strict=True)):
                if place == 0:
                    if digest:
                        chats.append(chat)
                        digests.append(digest.hexdigest())
                    chat, digest = batch.column("id")[n].as_py(), hashlib.sha256()
                digest.update((b"\n" if place else b"") + line.as_buffer().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(chats, batch.column("id").type), pa.array(digests, pa.string())], ["id", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([chat], batch.column("id").type), pa.array([digest.hexdigest()], pa.string())], ["id", "digest"])

    in_order = lines.repartition("id").sortWithinPartitions("id", "place")
    return in_order.mapInArrow(run, f"id {lines.schema['id'].dataType.simpleString()}, digest string").select("id.chat", "digest")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, costs, audits, turns = [], [], [], []
        for marks in batch.column("marks").to_pylist():
            roles = marks[::2]
            cost, audit, steps = cheapest_repair(roles, marks[1::2])
            illegal.append(sum(roles[n:n + 2] not in LEGAL_PAIRS for n in range(len(roles) - 1)))
            costs.append(cost)
            audits.append(audit)
            turns.append([{"at": at, "role": role} for at, role in steps])
        made = [pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                pa.array(turns, pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())])))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, "illegal", "cost", "audit", "turns"])


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
