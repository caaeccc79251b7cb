"""Repair of a conversation's turn structure at the least cost.

Conversations should run ``user, assistant, user, assistant ...``, after one system turn at
most. Turns may be kept, deleted or given another role, and empty turns may be put in. Among
the cheapest sets of edits the one whose initials sort first wins, so that each conversation
has one result.

The search goes depth first over an explicit stack. A node is a turn and the role that
stands before it. Its lower bound is the least cost of repairing the rest from there, found
beforehand in one pass from the end. A prefix is dropped when its cost plus that bound
exceeds the incumbent's, or when an earlier prefix reached its node no dearer; edits are tried in the order
of their initials, so the earlier prefix also sorts first. The search ends with the stack,
when no prefix is left that could be better.

Turns are judged by narrow rows that hold a digest in place of the text. The texts are
shuffled once, and then pass by their conversation's edits one after the other, so a
conversation of any length needs only a few bytes of memory for each of its turns.

Defined results: turns are put in order by number (nulls first), then role and digest of the text; null
roles and texts count as one space; a repeated turn is a duplicate; an empty table gives empty ones; columns other
than the four named are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundreel.llm.words import text_parts

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Added when a turn that breaks off stays.
TRUNCATED = 5
FAULTS = ("", "blank", "duplicate", "truncated")
#: Which role may follow which: nothing yet, system, user, assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"
_NEVER = float("inf")
_OUTPUT_CHARS = 4 << 20

SUMMARY = "conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_SUMMARY = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, SUMMARY.split(", "))])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _edits(initial: str, fault: str, last: str) -> Iterator[tuple[str, int, str]]:
    """``letter, cost, role initial now last`` of each edit of a turn, but insertion."""
    yield "D", DELETE, last
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED if fault == "truncated" else 0
    if initial and initial in FOLLOWS[last]:
        yield "K", KEEP + more, initial
    # Only a user or an assistant turn can be made, and exactly one of them fits.
    if initial != FOLLOWS[last][-1]:
        yield "R", REROLE + more, FOLLOWS[last][-1]


def least_costs(turns: list[tuple[str, str]]) -> list[dict[str, float]]:
    """For each turn, and the end, the least cost of the rest by the role that stands before it."""

    def with_insertions(costs: dict[str, float]) -> dict[str, float]:
        for last in ("u", "a", "u", "s", ""):
            costs[last] = min(costs[last], INSERT + costs[FOLLOWS[last][-1]])
        return costs

    bounds = [with_insertions({"": 0, "s": _NEVER, "u": _NEVER, "a": 0})]
    for initial, fault in reversed(turns):
        rest = bounds[-1]
        bounds.append(with_insertions({last: min(cost + rest[now] for _, cost, now in _edits(initial, fault, last)) for last in FOLLOWS}))
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the best edits (Delete, Insert, Keep, Rerole) of ``(role initial, fault)`` turns."""
    bounds = least_costs(turns)
    # The first bound holds for the whole conversation: nothing dearer can win.
    best_cost, best_audit = bounds[0][""], None
    cheapest: dict[tuple[int, str], float] = {}
    path: list[str] = []
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        if cost + bounds[at][last] > best_cost or (best_audit is not None and cost + bounds[at][last] == best_cost):
            continue  # dearer than the incumbent, or as dear and later in order
        if cheapest.get((at, last), _NEVER) <= cost:
            continue  # an earlier prefix came here no dearer
        cheapest[at, last] = cost
        del path[max(depth - 1, 0) :]
        path += letter
        if at == len(turns) and last in ("", "a"):
            best_cost, best_audit = cost, "".join(path)
            continue
        role = FOLLOWS[last][-1]
        nodes = [(at, role, cost + INSERT, depth + 1, "I")]
        if at < len(turns):
            nodes += [(at + 1, now, cost + price, depth + 1, edit) for edit, price, now in _edits(*turns[at], last)]
        stack += sorted(nodes, key=lambda node: node[-1], reverse=True)
    return int(best_cost), best_audit


def judged_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, digest``, with one space for a null role or text."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def _rows(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[dict]:
    """The rows of all batches, with a few megabytes of ``text`` in memory at a time."""
    for batch in batches:
        for part, _ in text_parts(batch, batch[text]):
            yield from part.to_pylist()


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its turns, missing turn numbers (``gaps``), faults by kind,
    ``illegal`` neighbours, and the ``cost`` and initials (``audit``) of its best edits."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    state = F.when(last == "", F.lit("blank")).when(last.isin(".", "!", "?"), F.lit("")).otherwise(F.lit("truncated"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, turns in groupby(_rows(batches, "digest"), itemgetter("conv_id")):
            seen, numbers, judged = set(), [None, None, 0], []
            for turn in turns:
                number, fault = turn["turn"], turn["state"]
                if number is not None:
                    numbers = [number if numbers[0] is None else numbers[0], number, numbers[2] + (number != numbers[1])]
                said = turn["role"], turn["digest"]
                if fault != "blank" and said in seen:
                    fault = "duplicate"
                seen.add(said)
                judged.append((turn["role"][:1], fault))
            cost, audit = cheapest_edits(judged)
            count = lambda name: sum(fault == name for _, fault in judged)
            rows.append({
                "conv_id": conv_id, "turns": len(judged), "gaps": numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0,
                **{name: count(name) for name in FAULTS[1:]},
                "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(judged, judged[1:])), "cost": cost, "audit": audit,
            })
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, _SUMMARY)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _SUMMARY)

    narrow = judged_turns(conversations).select("conv_id", "turn", "role", "digest", state.alias("state"))
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").mapInArrow(plan, SUMMARY)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns after the edits in ``plans``.

    A conversation's turns come one after the other, in order, within one partition."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, rows in groupby(_rows(batches, "text"), itemgetter("conv_id")):
            last, position = "", 0
            for edit in next(rows)["audit"]:
                turn = {"role": "", "text": ""} if edit == "I" else next(rows)
                if edit == "D":
                    continue
                role = turn["role"] if edit == "K" else ROLES[FOLLOWS[last][-1]]
                last, position = role[0], position + 1
                out.append({"conv_id": conv_id, "position": position, "role": role, "text": turn["text"]})
                size += len(turn["text"])
                if size > _OUTPUT_CHARS or len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, _TURNS)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, _TURNS)

    # A conversation's edits sort before its turns.
    turns = judged_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), "turn", "role", "digest")
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repair, "conv_id long, position long, role string, text string")

