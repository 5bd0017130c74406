"""Conversation repair against a search of all edits. The messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from revlens.llm import conversations
from revlens.llm.conversations import apply_repairs, block_tables, plan_repairs, repair_report
from revlens.session import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, conv string, audit string, place int"
FORMS = re.compile(r"(s?(ua)+)?")


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str, list]:
    """Least (cost, edits) over everything that ends in a legal order of roles.

    Each row is a role initial, whether it has to go and whether it is truncated.
    """
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def best(place: int, last: str, inserts: int):
        key = (place, last, inserts)
        if key not in known:
            found = [(0, "", [])] if place == len(rows) and last in ("", "a") else []

            def add(cost, edit, said, *rest):
                tail = best(*rest)
                if tail:
                    found.append((cost + tail[0], edit + tail[1], said + tail[2]))

            if inserts < 3:
                for role in set(after[last]) - {"s"}:
                    add(3, "I", [role], place, role, inserts + 1)
            if place < len(rows):
                role, must_go, truncated = rows[place]
                add(4, "D", [], place + 1, last, 0)
                if not must_go:
                    if role in after[last] and role:
                        add(3 * truncated, "K", [role], place + 1, role, 0)
                    for other in set(after[last]) - {"s"}:
                        add(3 + 3 * truncated, "R", [other], place + 1, other, 0)
            known[key] = min(found) if found else None
        return known[key]

    known: dict = {}
    return best(0, "", 0)


@given(st.lists(st.integers(0, 8), max_size=14))
def test_tables_find_the_cheapest_first_edits(symbols):
    rows = [("-", True, False) if s == 8 else ("sua-"[s % 4], False, s > 3) for s in symbols]
    cost, edits, said = cheapest(rows)
    assert FORMS.fullmatch("".join(said))
    assert block_tables().repair(np.array(symbols, np.int64)) == (cost, edits)


def by_definition(turns: list[tuple]) -> tuple:
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    numbers = {turn for known, turn, _, _ in turns if known}
    counts, rows, seen = [0, 0, 0], [], set()
    for _, _, role, text in turns:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults = [not end, (role, text) in seen, end not in (["."], ["!"], ["?"])]
        seen.add((role, text))
        if True in faults:
            counts[faults.index(True)] += 1
        rows.append((role[:1] if role[:1] in "sua" else "-", faults[0] or faults[1], faults[2]))
    roles = "".join(row[0] or "-" for row in rows)
    illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    cost, edits, said = cheapest(rows)
    kept, names = iter(turns), {"u": "user", "a": "assistant"}
    lines, said = [], iter(said)
    for edit in edits:
        _, _, role, text = next(kept) if edit != "I" else (0, 0, "", "")
        if edit != "D":
            name = next(said)
            lines.append(f"{role if edit == 'K' else names[name]}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts, illegal, cost, edits, "\n".join(lines)


@pytest.fixture()
def turns(spark):
    def build(found: dict):
        rows = [(conv, *turn, "x", "y", 1) for conv, turns in found.items() for turn in turns]
        random.Random(2).shuffle(rows)
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


def made_up_conversations(count: int) -> dict:
    rng = random.Random(7)
    found = {}
    for conv in range(count):
        rows = []
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None, "User"])
            text = rng.choice(["Hello.", "Why?  \n", "Stop", "Fine!\xa0", "", " \t", None, f"No {turn}.", f"Ünd {turn}"])
            rows.append((rng.choice([turn, turn, 2 * turn, None]), role, text))
            if rng.random() < 0.2:
                rows.append(rows[-1])
        found[conv or None] = rows
    return found


def test_report_equals_its_definition(turns, monkeypatch):
    monkeypatch.setattr(conversations, "_SEGMENT", 8)
    found = made_up_conversations(60)
    rows = {row.conv_id: tuple(row)[1:] for row in repair_report(turns(found)).collect()}
    assert rows.keys() == found.keys()
    for conv, values in rows.items():
        *expected, text = by_definition(found[conv])
        assert values == (*expected, hashlib.sha256(text.encode()).hexdigest())


def test_repaired_messages_are_well_formed(spark, turns):
    table = turns(made_up_conversations(40))
    with Scratch(spark, "repairs") as scratch:
        plans = scratch.table(plan_repairs(table, scratch))
        found: dict = {}
        for row in apply_repairs(table, plans).collect():
            found.setdefault(row.conv_id, []).append(row)
    for rows in found.values():
        assert [row.position for row in rows] == list(range(len(rows)))
        assert FORMS.fullmatch("".join(row.role[0] for row in rows))


def test_empty_table_and_long_conversation(turns):
    assert repair_report(turns({})).count() == 0
    long = [(turn, ("user", "assistant")[turn % 2], f"Message {turn}.") for turn in range(9001)]
    row = repair_report(turns({5: long})).first()
    assert (row.cost, row.audit) == (3, "K" * 9001 + "I")
