"""Conversation repair against trying every sequence of edits. All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from reelspark.llm.conversations import ConversationRepair, audit_conversations, repair_conversations


def cheapest_edits(turns):
    """``turns``: (role, must_go, truncated). All histories in order of cost and letters, without a bound."""
    end, seen = len(turns), set()
    heap = [(0, "", 0, "")]  # cost, letters, turns used, roles so far
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == end and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (i, roles, cost, audit) in seen or len(roles) > 2 * end + 4:
            continue
        seen.add((i, roles, cost, audit))
        after = [(2, "I", i, roles + r) for r in "ua"]
        if i < end:
            role, must_go, truncated = turns[i]
            after.append((3, "D", i + 1, roles))
            if not must_go:
                after.append((truncated, "K", i + 1, roles + (role[:1] or "-")))
                after += [(2 + truncated, "R", i + 1, roles + r) for r in "ua"]
        for more, letter, at, now in after:
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(heap, (cost + more, audit + letter, at, now))


def test_edits_are_cheapest_and_first_in_order():
    r = random.Random(3)
    for _ in range(1500):
        turns = [(r.choice(["user", "assistant", "user", "assistant", "system", "", " "]), r.random() < .15,
                  r.random() < .2) for _ in range(r.randint(0, 6))]
        repair = ConversationRepair()
        edited = [e for role, *rest in turns for e in repair.add(role, "t", *rest)] + list(repair.finish())
        assert (repair.cost, "".join(e[0] for e in edited)) == cheapest_edits(turns), turns


def test_open_edits_stay_few_in_a_long_conversation():
    r = random.Random(4)
    repair, most = ConversationRepair(), 0
    for i in range(50_000):
        role = ("user", "assistant")[i % 2] if r.random() < .9 else r.choice(["user", "assistant", "system"])
        list(repair.add(role, "text", r.random() < .05, r.random() < .1))
        most = max(most, len(repair.turns))
    assert most < 100


@pytest.fixture(scope="module")
def turns(spark):
    r = random.Random(6)
    rows = [(c, r.choice([None, *range(9)]), r.choice(["user", "assistant", "system", None]),
             r.choice(["Hi.", "What now", "Yes!", "", None, " \n", "Ünï?", "long. " * 3000]), 5, "x")
            for c in range(60) for _ in range(r.randint(1, 8))]
    return spark.createDataFrame(rows + rows[:20], "conv_id long, turn int, role string, text string, place long, edit string")


def test_audit_of_each_conversation(turns):
    nulls_first = lambda x: (x.conv_id, x.turn is not None, x.turn or 0, x.role or "", x.text or "")
    expected = {}
    for conv_id, group in groupby(sorted(turns.collect(), key=nulls_first), key=lambda x: x.conv_id):
        rows, seen, faults = list(group), set(), []
        for x in rows:
            text = (x.text or "").rstrip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not text else "duplicate" if (x.role, x.text) in seen
                          else "" if text[-1] in ".!?" else "truncated")
            seen.add((x.role, x.text))
        numbers = {x.turn for x in rows} - {None}
        initials = [(x.role or "")[:1] for x in rows]
        cost, audit = cheapest_edits([(x.role or "", f in ("blank", "duplicate"), f == "truncated")
                                      for x, f in zip(rows, faults)])
        expected[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                             *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                             sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit)
    audits = audit_conversations(turns).collect()
    assert {a.conv_id: tuple(a)[1:8] for a in audits} == expected and len(audits) == len(expected)

    repaired = sorted(repair_conversations(turns).collect())
    for a in audits:
        mine = [x for x in repaired if x.conv_id == a.conv_id]
        assert [x.place for x in mine] == list(range(len(mine))) and "".join(x.edit for x in mine) == a.audit
        lines = "\n".join(f"{x.role}:{x.text}" for x in mine if x.edit != "D")
        assert hashlib.sha256(lines.encode()).hexdigest() == a.repaired_sha256


def test_no_conversations(turns):
    assert audit_conversations(turns.limit(0)).collect() == repair_conversations(turns.limit(0)).collect() == []
