"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message.  Each message can be kept, given
the role user or assistant, or deleted, and empty messages can be inserted.
The cheapest edits are found by a depth-first branch-and-bound search: a stack
of open prefixes, a lower bound on what the remaining messages cost, the best
repair found so far, and for each place in the conversation a table of the best
prefix that leads there, which rules out worse ones.

Long conversations are searched window by window.  Between two windows only the
best prefix for each last role goes on, so the time grows with the length of
the conversation and not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
WINDOW = 16
ROLES = {"u": "user", "a": "assistant"}
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL_PAIRS = {"su", "ua", "au"}
_WORD_CHARACTER = re.compile(r"[^\x20\x09-\x0D]")
_LAST_CHARACTER = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


@dataclass(frozen=True)
class Message:
    role: str
    text: str
    fault: str | None = None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def keep_cost(self) -> int:
        return TRUNCATED_COST if self.fault == "truncated" else 0

    @property
    def least_cost(self) -> int:
        return DELETE_COST if self.must_go else min(DELETE_COST, self.keep_cost)


def with_faults(roles: list[str], texts: list[str]) -> list[Message]:
    """Messages with their first fault: ``blank``, ``duplicate`` of an earlier
    message with the same role, or ``truncated``, not ending in ``.!?``."""
    found, seen = [], set()
    for role, text in zip(roles, texts):
        fault = None
        if not _WORD_CHARACTER.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif _LAST_CHARACTER.search(text)[1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        found.append(Message(role, text, fault))
    return found


def _edits(message: Message | None, last: str) -> Iterator[tuple[str, int, int, str]]:
    """(letter, cost, messages used, last role) of every edit after ``last``."""
    following = FOLLOWING[last]
    if message:
        yield "D", DELETE_COST, 1, last
        if not message.must_go:
            initial = message.role[:1]
            if initial == following or (initial == "s" and last == ""):
                yield "K", message.keep_cost, 1, initial
            if initial != following:
                yield "R", REROLE_COST + message.keep_cost, 1, following
    yield "I", INSERT_COST, 0, following


def _search(messages: list[Message], begun: dict[str, tuple[int, str]], final: bool) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, audit) for each last role after these messages,
    continuing the ones in ``begun``.  In the ``final`` window it is only the
    best complete repair."""
    bounds = [0]
    for message in reversed(messages):
        bounds.append(bounds[-1] + message.least_cost)
    bounds.reverse()
    end = len(messages)
    tables = [{} for _ in range(end + 1)]
    tables[0] = dict(begun)
    incumbent = None
    stack = [(cost, audit, 0, last) for last, (cost, audit) in sorted(begun.items(), key=lambda x: x[1], reverse=True)]
    while stack:
        cost, audit, at, last = stack.pop()
        if tables[at][last] != (cost, audit) or (incumbent and cost + bounds[at] > incumbent[0]):
            continue
        if at == end and (not final or last in ("", "a")):
            if final and (incumbent is None or (cost, audit) < incumbent):
                incumbent = (cost, audit)
            continue
        branches = []
        for letter, extra, used, role in _edits(messages[at] if at < end else None, last):
            prefix = (cost + extra, audit + letter)
            table = tables[at + used]
            if role not in table or prefix < table[role]:
                table[role] = prefix
                branches.append((prefix[0] + bounds[at + used], prefix, at + used, role))
        branches.sort(reverse=True)
        stack += [(*prefix, place, role) for _, prefix, place, role in branches]
    return {"a": incumbent} if final else tables[end]


def cheapest_edits(messages: list[Message], window: int = WINDOW) -> tuple[int, str]:
    """The least cost of a repair and its edits: K keep, R give the role that has
    to follow, D delete, I insert.  Of equally cheap ones the first by letters."""
    settled, best = [], {"": (0, "")}
    for start in range(0, max(len(messages), 1), window):
        best = _search(messages[start : start + window], best, start + window >= len(messages))
        common = commonprefix([audit for _, audit in best.values()])
        settled.append(common)
        best = {last: (cost, audit[len(common) :]) for last, (cost, audit) in best.items()}
    [(cost, audit)] = best.values()
    return cost, "".join(settled) + audit


def apply_edits(messages: list[Message], audit: str) -> list[tuple[str, str]]:
    """The (role, text) of the repaired conversation."""
    repaired, remaining, last = [], iter(messages), ""
    for letter in audit:
        message = next(remaining) if letter != "I" else Message("", "")
        if letter == "D":
            continue
        role = message.role if letter == "K" else ROLES[FOLLOWING[last]]
        repaired.append((role, message.text))
        last = role[:1]
    return repaired


def _report(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    messages = with_faults(roles, texts)
    known = {turn for turn in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    n_faults = [sum(m.fault == fault for m in messages) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[:1] + b[:1] not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
    cost, audit = cheapest_edits(messages)
    repaired = apply_edits(messages, audit)
    lines = "\n".join(f"{role}:{text}" for role, text in repaired)
    return gaps, *n_faults, illegal, cost, audit, [r for r, _ in repaired], [t for _, t in repaired], sha256(lines.encode()).hexdigest()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair conversations given as (conv_id, messages), one row each, where
    ``messages`` is an array of (turn, role, text).

    Messages are taken by turn, nulls first, then by role and text.  Returns
    the missing turns between the first and the last (gaps), the numbers of
    faulty messages and of neighbours whose roles can't follow each other, the
    repair's cost and edits, the repaired ``roles`` and ``texts``, and the SHA-256
    of its ``role:text`` lines.  Null roles and texts count as empty, so such
    a text is blank.  A null or empty array gives an empty conversation.  A
    conversation has to fit into a task, as its repaired text does.
    """
    ordered = F.sort_array(F.coalesce("messages", F.array().cast("array<struct<turn:long,role:string,text:string>>")))
    parts = conversations.select("conv_id", ordered.alias("m")).select(
        "conv_id",
        F.col("m.turn").alias("turns"),
        *[F.transform(F.col(f"m.{name}"), lambda x: F.coalesce(x, F.lit(""))).alias(f"{name}s") for name in ("role", "text")],
    )
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts", "repaired_sha256"]
    kinds = ["long"] * 6 + ["string", "array<string>", "array<string>", "string"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                _report([None if pd.isna(t) else int(t) for t in turns], list(roles), list(texts))
                for turns, roles, texts in zip(batch["turns"], batch["roles"], batch["texts"])
            ]
            yield pd.concat([batch[["conv_id"]], pd.DataFrame(found, columns=names, index=batch.index)], axis=1)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    columns = ", ".join(f"{name} {type_}" for name, type_ in zip(names, kinds))
    return parts.mapInPandas(repair, f"conv_id {kind}, {columns}")
