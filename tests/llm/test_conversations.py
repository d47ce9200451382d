"""The cheapest repairs, compared with trying every edit. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(turns, inserts):
    """(cost, audit, repaired turns) of every legal way to edit some turns, by trying all."""
    for gaps in itertools.product(range(inserts + 1), repeat=len(turns) + 1):
        if sum(gaps) > inserts:
            continue
        slots = []
        for gap, turn in itertools.zip_longest(gaps, turns):
            slots += [[(5, "I", "user", ""), (5, "I", "assistant", "")]] * gap
            if turn:
                role, text, fault = turn
                ways = [(2, "D", None, None)]
                if fault not in ("blank", "duplicate"):
                    extra = 5 * (fault == "truncated")
                    ways.append((extra, "K", role, text))
                    ways += [(extra + 1, "R", r, text) for r in ("user", "assistant")]
                slots.append(ways)
        for way in itertools.product(*slots):
            left = [(r, t) for _, _, r, t in way if r is not None]
            if LEGAL.fullmatch("".join(r[:1] or " " for r, _ in left)):
                yield sum(w[0] for w in way), "".join(w[1] for w in way), left


def expected(rows):
    """The whole report of one conversation from its rows in order."""
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, left = min(every_repair(turns, 2))
    numbers = [n for n, _, _ in rows if n is not None]
    faults = [f for _, _, f in turns]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest(),
    )


def report(rows):
    return {r[0]: tuple(r)[1:] for r in rows.collect()}


def test_the_cheapest_edits_of_small_conversations(spark):
    pick = random.Random(3)
    made = {}
    for conv_id in range(120):
        rows = [
            (pick.choice([None, 0, 1, 2, 4]), pick.choice(["system", "user", "assistant", "tool", ""]),
             pick.choice(["Yes.", "No!\n", "so", " \t", "", "ürk?", "a. b"]))
            for _ in range(pick.randrange(1, 5))
        ]
        made[conv_id] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    table = spark.createDataFrame([(c, *row, 7) for c, rows in made.items() for row in reversed(rows)], SCHEMA)
    assert report(conversations.repair_conversations(table)) == {c: expected(rows) for c, rows in made.items()}


@pytest.mark.parametrize("segment", [3, 64])
def test_long_conversations_are_repaired_in_segments(segment, monkeypatch):
    """The edits must not depend on where segments end; the whole search is the measure."""
    pick = random.Random(segment)
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    for _ in range(20):
        rows = [(n, pick.choice(["user", "assistant", "system"]), pick.choice(["a.", "b", f"{n}!", ""])) for n in range(segment + 9)]
        whole = conversations._Conversation(1, True)
        for row in rows:
            whole.add(*row)
        got = whole.result()
        monkeypatch.setattr(conversations, "SEGMENT_TURNS", 10_000)
        single = conversations._Conversation(1, True)
        for row in rows:
            single.add(*row)
        assert single.result() == got
        monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)


def test_empty_conversations_and_nulls(spark):
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    rows = spark.createDataFrame([(1, None, None, None, 1)], SCHEMA)
    nothing = hashlib.sha256(b"").hexdigest()
    assert report(conversations.repair_conversations(rows, ids)) == {
        1: (0, 1, 0, 0, 0, 2, "D", nothing), 2: (0, 0, 0, 0, 0, 0, "", nothing)
    }
    assert conversations.repair_conversations(rows.limit(0)).count() == 0


def test_the_repaired_turns(spark):
    rows = spark.createDataFrame([(5, 1, "user", "Hello?", 0), (5, 2, "user", "Hello?", 0), (5, 3, "tool", "Hi.", 0)], SCHEMA)
    found = conversations.repair_conversations(rows, with_turns=True).first()
    assert (found["audit"], found["cost"]) == ("KDR", 3)
    assert [tuple(t) for t in found["repaired"]] == [("user", "Hello?"), ("assistant", "Hi.")]
