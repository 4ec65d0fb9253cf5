"""Conversation repair against a search of all edits.  All messages are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from jobmart.llm.turn_repair import Message, apply_edits, cheapest_edits, repair_conversations, with_faults

FAULTS = [None, None, None, "blank", "duplicate", "truncated"]
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
LEGAL = re.compile(r"(s?(ua)+)?")


def plain_best(messages):
    """The best repair by dynamic programming over (messages used, roles so far)."""
    reached = {("", 0): (0, "")}  # roles are kept as their last one, "" while there is none
    best = None
    open_ = [("", 0)]
    while open_:
        last, at = open_.pop()
        cost, audit = reached[last, at]
        if at == len(messages) and last in ("", "a") and (best is None or (cost, audit) < best):
            best = (cost, audit)
        following = "a" if last == "u" else "u"
        steps = [("I", 5, at, following)]
        if at < len(messages):
            m = messages[at]
            steps.append(("D", 2, at + 1, last))
            if m.fault not in ("blank", "duplicate"):
                late = 5 * (m.fault == "truncated")
                steps.append(("R", 1 + late, at + 1, following))
                if m.role[:1] == following or (m.role[:1], last) == ("s", ""):
                    steps.append(("K", late, at + 1, m.role[:1]))
        for letter, extra, place, role in steps:
            new = (cost + extra, audit + letter)
            if new < reached.get((role, place), (10**9, "")):
                reached[role, place] = new
                open_.append((role, place))
    return best


def some_messages(rng, n):
    roles = ["user", "assistant"] * (n // 2 + 1)
    damaged = [rng.choice(["user", "assistant", "system", "tool", ""]) if rng.random() < 0.3 else role for role in roles[:n]]
    return [Message(role, f"text {i}", rng.choice(FAULTS)) for i, role in enumerate(damaged)]


@pytest.mark.parametrize("window", [1, 3, 32])
def test_cheapest_edits_equal_a_full_search(window):
    rng = random.Random(7)
    for n in [*range(9)] * 40 + [70]:
        messages = some_messages(rng, n)
        cost, audit = cheapest_edits(messages, window)
        assert (cost, audit) == plain_best(messages), messages
        repaired = apply_edits(messages, audit)
        assert LEGAL.fullmatch("".join(role[:1] for role, _ in repaired))
        kept = [m for m, letter in zip(messages, audit.replace("I", "")) if letter != "D"]
        assert cost == sum(COSTS[x] for x in audit) + 5 * sum(m.fault == "truncated" for m in kept)


def test_first_fault_counts():
    roles = ["user", "user", "user", "assistant", "user", "user"]
    texts = ["Hello? \n", "Hello? \n", " \t", "Hello? \n", "no end", "x.  "]
    assert [m.fault for m in with_faults(roles, texts)] == [None, "duplicate", "blank", None, "truncated", "truncated"]


def test_reports_of_odd_conversations(spark):
    rows = [
        (1, [(3, "assistant", "Yes."), (1, "user", "Well?"), (None, "system", "Be kind.")]),
        (2, []), (3, None), (None, [(None, None, None)]), (5, [(2**40, "user", "Hello."), (0, "user", "Bye.")]),
        (5, [(0, "user", "Twice.")]),
    ]
    conversations = spark.createDataFrame(rows, "conv_id long, messages array<struct<turn:long,role:string,text:string>>")
    found = [tuple(r) for r in repair_conversations(conversations).drop("texts").collect()]
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert found == [
        (1, 1, 0, 0, 0, 0, 0, "KKK", ["system", "user", "assistant"], digest("system:Be kind.\nuser:Well?\nassistant:Yes.")),
        (2, 0, 0, 0, 0, 0, 0, "", [], digest("")),
        (3, 0, 0, 0, 0, 0, 0, "", [], digest("")),
        (None, 0, 1, 0, 0, 0, 2, "D", [], digest("")),
        (5, 2**40 - 1, 0, 0, 0, 1, 1, "KR", ["user", "assistant"], digest("user:Bye.\nassistant:Hello.")),
        (5, 0, 0, 0, 0, 0, 2, "D", [], digest("")),
    ]


def test_time_grows_with_the_length_only(spark):
    messages = some_messages(random.Random(3), 50_000)
    cost, audit = cheapest_edits(messages)
    assert LEGAL.fullmatch("".join(role[:1] for role, _ in apply_edits(messages, audit)))
    assert cost < 2 * len(messages)
