"""Conversation repair against trying every set of edits. All turns are made up, and damaged on purpose."""

from __future__ import annotations

import random
import re

from soundreel.llm.conversation_repair import cheapest_edits, plan_repairs, repaired_turns


def _by_trying_all(turns, most_insertions=3):
    """The least (cost, initials) over all edits that give a system turn at most, then users and assistants in turn."""
    best = []

    def go(at, roles, audit, cost, insertions):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[:] = [min([*best, (cost, audit)])]
        if insertions < most_insertions:
            for role in "ua":
                go(at, roles + role, audit + "I", cost + 5, insertions + 1)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, roles, audit + "D", cost + 2, insertions)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                go(at + 1, roles + (initial or "?"), audit + "K", cost + more, insertions)
                for role in "ua":
                    go(at + 1, roles + role, audit + "R", cost + more + 1, insertions)

    go(0, "", "", 0, 0)
    return best[0]


def test_edits_match_trying_all():
    rng = random.Random(1)
    for _ in range(400):
        turns = [(rng.choice(["s", "u", "a", "u", "a", " ", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        assert cheapest_edits(turns) == _by_trying_all(turns), turns


def test_long_conversations_are_searched_in_one_pass():
    rng = random.Random(3)
    turns = [(rng.choice("suaua "), rng.choice(["", "", "blank", "truncated"])) for _ in range(50_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit.replace("I", "")) == len(turns) and cost > 0


CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (1, "user", "Well?"), (5, "assistant", "Yes.")],
    3: [(None, "assistant", "First."), (2, None, "Hm."), (3, "assistant", None)],
    4: [(7, "user", "Cut off"), (8, "assistant", "What?")],
    5: [(None, "user", " \n")],
}


def test_repaired_conversations(spark):
    rows = [(c, *turn, "extra") for c, turns in CONVERSATIONS.items() for turn in turns]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    plans = plan_repairs(df).cache()
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    #             turns, gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (3, 0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 3, 0, 1, 0, 2, 4, "DDKK"), 3: (3, 0, 1, 0, 0, 2, 4, "RRD"), 4: (2, 0, 0, 0, 1, 0, 4, "DD"), 5: (1, 0, 1, 0, 0, 0, 2, "D")}
    turns = {}
    for r in repaired_turns(df, plans).orderBy("conv_id", "position").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns == {1: [t[1:] for t in CONVERSATIONS[1]], 2: [("user", "Well?"), ("assistant", "Yes.")], 3: [("user", "First."), ("assistant", "Hm.")]}
    assert plan_repairs(df.limit(0)).count() == repaired_turns(df.limit(0), plans.limit(0)).count() == 0
