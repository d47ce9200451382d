"""Repairs the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns can be kept, given another role,
deleted or inserted.  A depth-first branch-and-bound search finds the cheapest
edits of each conversation and, of equally cheap ones, the first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the last turn was; a conversation may end at the start or after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
COMPLETE = (START, ASSISTANT)
#: The role that comes next at each place; a system turn may stand at the start as well.
NEXT = "uuau"
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
#: Inserted turns that lead from one place (row) to another (column); None if none do.
DETOUR = ((0, None, 1, 2), (None, 0, 1, 2), (None, None, 0, 1), (None, None, 1, 0))

DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5
#: Longer conversations are searched in segments of this many turns.
SEGMENT_TURNS = 64
#: The bound looks at blocks of this many turns.
LOOK_AHEAD = 16

SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}


def _choices(turn: str, place: int) -> list[tuple[int, str, int]]:
    """(cost, edit, next place) of every way to use one turn.

    A turn is the initial of its role (x for roles of no use), in upper case
    if its text is cut short, or ``d`` if it must go.
    """
    found = [(DELETE, "D", place)]
    if turn != "d":
        extra, role = CUT_SHORT * turn.isupper(), turn.lower()
        if role == NEXT[place] or (role == "s" and place == START):
            found.append((extra, "K", AFTER[role]))
        if role != NEXT[place]:
            found.append((extra + REROLE, "R", AFTER[NEXT[place]]))
    return found


_CHOICES = {(turn, place): _choices(turn, place) for turn in "suaxSUAXd" for place in PLACES}


def _bounds(turns: str) -> list[tuple[int, ...]]:
    """For each turn and place, a cost that no ending from there can undercut.

    Blocks of turns are judged apart: the next ones exactly, whatever place
    they lead to, and each later block as if it could begin anywhere.
    """
    after = (0, 0, 0, 0)
    bounds = [after]
    for i in range(len(turns) - 1, -1, -1):
        own = [min(cost + after[goal] for cost, _, goal in _CHOICES[turns[i], place]) for place in PLACES]
        after = tuple(
            min(own[goal] + INSERT * steps for goal, steps in enumerate(DETOUR[place]) if steps is not None)
            for place in PLACES
        )
        bounds.append(after)
        if i % LOOK_AHEAD == 0:
            after = (min(after),) * 4
    return bounds[::-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, start: int = START, goals: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest edits that lead from ``start`` to one of ``goals``; None if none can.

    The audit names the edits in order: K keeps a turn, R changes its role, D
    deletes it, and I inserts one.
    """
    bounds = _bounds(turns)
    best: tuple[int, str] | None = None
    # For each node, the least (cost, audit) of the prefixes that reached it in each place.
    reached: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in range(len(turns) + 1)]
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, i, place = stack.pop()
        if best:
            least = cost + bounds[i][place]
            if least > best[0] or (least == best[0] and audit > best[1][: len(audit)]):
                continue
        node = reached[i]
        if node[place] and node[place] <= (cost, audit):
            continue
        if any(
            known and DETOUR[other][place] and known[0] + INSERT * DETOUR[other][place] < cost
            for other, known in enumerate(node)
        ):
            continue
        node[place] = cost, audit
        if i == len(turns) and place in goals and (best is None or (cost, audit) < best):
            best = cost, audit
        following = [(cost + INSERT, audit + "I", i, AFTER[NEXT[place]])]
        if i < len(turns):
            following += [(cost + c, audit + edit, i + 1, goal) for c, edit, goal in _CHOICES[turns[i], place]]
        # The most promising prefix is searched first, so it lies on top of the stack.
        following.sort(key=lambda f: (f[0] + bounds[f[2]][f[3]], f[1]), reverse=True)
        stack += following
    return best


class _Repaired:
    """What the cheapest edits up to some turn leave: their cost and audit, and a digest of the turns."""

    def __init__(self, keep_turns: bool):
        self.cost, self.audit, self.digest = 0, "", hashlib.sha256()
        self.turns: list[dict[str, str]] | None = [] if keep_turns else None
        self.empty = True

    def extended(self, place: int, edits: tuple[int, str], segment: list[tuple[str, str, str]]) -> _Repaired:
        new = _Repaired(False)
        new.cost, new.audit, new.digest = self.cost + edits[0], self.audit + edits[1], self.digest.copy()
        new.turns = None if self.turns is None else list(self.turns)
        new.empty = self.empty
        rest = iter(segment)
        for edit in edits[1]:
            initial, role, text = ("", "", "") if edit == "I" else next(rest)
            if edit == "D":
                continue
            if edit == "K":
                place = AFTER[initial.lower()]
            else:
                role = ROLES[NEXT[place]]
                place = AFTER[NEXT[place]]
            new.digest.update(f"{'' if new.empty else chr(10)}{role}:{text}".encode())
            new.empty = False
            if new.turns is not None:
                new.turns.append({"role": role, "text": text})
        return new


class _Conversation:
    """Reads the turns of one conversation in order; long ones are never held whole."""

    def __init__(self, conv_id: int | None, keep_turns: bool):
        self.conv_id = conv_id
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.numbers = 0
        self.initial: str | None = None
        self.segment: list[tuple[str, str, str]] = []
        self.reached = {START: _Repaired(keep_turns)}

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None:
            self.numbers += number != self.last
            self.first = number if self.first is None else self.first
            self.last = number
        initial = role[:1]
        self.counts["illegal"] += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        known = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        ending = text.rstrip(SPACE)[-1:]
        turn = initial if initial in AFTER else "x"
        if not ending:
            self.counts["blank"] += 1
            turn = "d"
        elif known in self.seen:
            self.counts["duplicate"] += 1
            turn = "d"
        elif ending not in ".!?":
            self.counts["truncated"] += 1
            turn = turn.upper()
        self.seen.add(known)
        if len(self.segment) == SEGMENT_TURNS:
            self._advance([(place,) for place in PLACES])
        self.segment.append((turn, role, text))

    def _advance(self, goals: list[tuple[int, ...]]) -> None:
        """Search the segment from every place reached so far, and keep the best way to each goal."""
        turns = "".join(turn for turn, _, _ in self.segment)
        reached = {}
        for goal in goals:
            ways = []
            for place, before in self.reached.items():
                edits = cheapest_edits(turns, place, goal)
                if edits:
                    ways.append((before.cost + edits[0], before.audit + edits[1], place, edits))
            if ways:
                _, _, place, edits = min(ways)
                reached[goal[0]] = self.reached[place].extended(place, edits, self.segment)
        self.reached, self.segment = reached, []

    def result(self) -> dict:
        self._advance([COMPLETE])
        best = self.reached[COMPLETE[0]]
        return {
            "conv_id": self.conv_id,
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.numbers,
            **self.counts,
            "cost": best.cost,
            "audit": best.audit,
            "repaired_sha256": best.digest.hexdigest(),
            "repaired": best.turns,
        }


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPAIRED_SCHEMA = (
    f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string, "
    "repaired array<struct<role string, text string>>"
)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, with_turns: bool = False) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that mend it, and what they leave.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.  Turns
    are read by number, null first; those of one number by role, then text, so
    repeated rows are neighbours.  A null role or text counts as empty, and rows with
    a null conv_id form one conversation.  ``conversations`` (conv_id) names those to report even if
    they have no turns; they get zeros, an empty audit and the digest of the empty text.

    A turn's first fault counts: ``blank`` text must go, so must a ``duplicate`` of an
    earlier role and text, and ``truncated`` text lacks a closing mark.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow one another.  Edits cost 1 for a
    new role, 2 for a deletion, 5 for an inserted empty turn and 5 for truncated text that stays.
    ``repaired_sha256`` is the digest of the repaired turns, written ``role:text`` and joined by line feeds;
    ``with_turns`` adds the turns themselves (``repaired``).

    One task reads a conversation, since its digest is one stream, but holds only a segment of it.
    """
    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()),
            ("repaired_sha256", pa.string()),
            ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ])
        current: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.result())
                    current = _Conversation(conv_id, with_turns)
                current.add(number, role, text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    repaired = ordered.mapInArrow(run, REPAIRED_SCHEMA)
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = repaired.withColumnRenamed("conv_id", "_id")
        repaired = listed.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
            "conv_id",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
            "repaired",
        )
    return repaired if with_turns else repaired.drop("repaired")
