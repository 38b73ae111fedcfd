"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Turns are kept, deleted, given the other role or
inserted at the least cost.  The audit, one letter for each edit in order, says
what was done; of equally cheap repairs the one whose audit sorts first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = "\t\n\v\f\r "
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
UNFINISHED = 5
#: What may follow: nothing yet, a system turn, a user's turn, an assistant's turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """A list of edits that shares all but its last one with the list that it continues.

    ``jumps[k]`` is the list without the last 2^k edits, and ``digest`` a rolling
    hash of the letters, so two lists are compared in logarithmic time.
    """

    __slots__ = ("letter", "length", "digest", "jumps")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.jumps = letter, []
        self.length = before.length + 1 if before else 0
        self.digest = (before.digest * _BASE + ord(letter)) % _MODULUS if before else 0
        while before is not None:
            self.jumps.append(before)
            k = len(self.jumps) - 1
            before = before.jumps[k] if k < len(before.jumps) else None

    def first(self, length: int) -> Edits:
        """The list's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.jumps[(node.length - length).bit_length() - 1]
        return node

    def letters(self, since: Edits | None = None) -> str:
        """All letters, or those after the prefix ``since``."""
        node, found = self, []
        while node is not since and node.length:
            found.append(node.letter)
            node = node.jumps[0]
        return "".join(reversed(found))

    def before(self, other: Edits) -> bool:
        """Whether these letters sort before those of ``other``."""
        shorter = min(self.length, other.length)
        a, b = self.first(shorter), other.first(shorter)
        if _same(a, b):
            return self.length < other.length
        # The longest common prefix ends just before the first pair that differs.
        for k in range(len(a.jumps) - 1, -1, -1):
            if k < len(a.jumps) and not _same(a.jumps[k], b.jumps[k]):
                a, b = a.jumps[k], b.jumps[k]
        return a.letter < b.letter


def _same(a: Edits, b: Edits) -> bool:
    """Whether two lists of one length are equal; equal hashes are verified letter by letter up to the shared part."""
    if a.digest != b.digest:
        return False
    while a is not b and a.length:
        if a.letter != b.letter:
            return False
        a, b = a.jumps[0], b.jumps[0]
    return True


@dataclass
class Repair:
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    turns: list[tuple[str, str]]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: blank, duplicate of an earlier turn, truncated (no sentence end), or none."""
    seen, found = set(), []
    for role, text in turns:
        digest, end = hashlib.sha256(f"{role}\n{text}".encode()).digest(), text.rstrip(WHITE)[-1:]
        found.append("blank" if not end else "duplicate" if digest in seen else "truncated" if end not in SENTENCE_ENDS else "")
        seen.add(digest)
    return found


def repair_turns(turns: list[tuple[str, str]]) -> Repair:
    """The cheapest repair of a conversation given as roles and texts."""
    found = faults(turns)
    best = _inserted({"": (0, Edits())})
    for (role, _), fault in zip(turns, found):
        after: dict[str, tuple[int, Edits]] = {}
        for last, (cost, edits) in best.items():
            _offer(after, last, cost + DELETE, edits, "D")
            if fault in ("blank", "duplicate"):
                continue
            extra = UNFINISHED if fault == "truncated" else 0
            for initial in NEXT[last]:
                if role[:1] == initial:
                    _offer(after, initial, cost + KEEP + extra, edits, "K")
                elif initial in ROLES:
                    _offer(after, initial, cost + REROLE + extra, edits, "R")
        best = _inserted(after)
    cost, edits = _cheapest([best[last] for last in ENDS if last in best])
    audit = edits.letters()
    initials = [role[:1] for role, _ in turns]
    return Repair(
        found.count("blank"), found.count("duplicate"), found.count("truncated"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, apply_edits(turns, audit),
    )


def _offer(best: dict[str, tuple[int, Edits]], state: str, cost: int, edits: Edits, letter: str) -> bool:
    """Take a continued list of edits as the best way to a state if it is cheaper, or as cheap and sorts first."""
    old = best.get(state)
    if old is not None and old[0] < cost:
        return False
    new = (cost, Edits(edits, letter))
    if old is None or _cheapest([old, new]) is new:
        best[state] = new
        return True
    return False


def _cheapest(ways: list[tuple[int, Edits]]) -> tuple[int, Edits]:
    first = ways[0]
    for way in ways[1:]:
        if way[0] < first[0] or way[0] == first[0] and way[1].before(first[1]):
            first = way
    return first


def _inserted(best: dict[str, tuple[int, Edits]]) -> dict[str, tuple[int, Edits]]:
    """The best ways to each state when empty turns may be inserted as well."""
    changed = list(best)
    while changed:
        last = changed.pop()
        cost, edits = best[last]
        changed += [initial for initial in NEXT[last] if initial in ROLES and _offer(best, initial, cost + INSERT, edits, "I")]
    return best


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits; a new role or an inserted turn is what must follow the turn before."""
    repaired, rest, last = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        last = role[:1] if letter == "K" else NEXT[last][-1]
        repaired.append((role if letter == "K" else ROLES[last], text))
    return repaired


REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation's faults, its cheapest repair and the repaired turns.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    ``gaps``: turn numbers missing between the first and the last.  ``illegal``: neighbours
    that cannot follow each other.  A null role or text counts as one space, so it is no known
    role or a blank text.  Null turns come first and are no gaps; rows of one turn are ordered by
    role and text.  A conversation is one training text, so one task repairs it whole.
    """

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "gaps")), batch.column("turns")):
                done = repair_turns([(t["role"], t["text"]) for t in row[2].as_py()])
                turns = [{"role": role, "text": text} for role, text in done.turns]
                out.append({"conv_id": row[0], "gaps": row[1], **vars(done), "turns": turns})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    longs = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([*((name, pa.int64()) for name in longs), ("audit", pa.string()), ("turns", turns)])
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    conversations = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return conversations.mapInArrow(repair_all, REPAIRED)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults, audit and digest of the repaired turns for every ``conv_id`` of ``conversations``.

    A conversation without rows has no faults and an empty repair.
    """
    repaired = repair_conversations(rows)
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    digests = repaired.select(F.col("conv_id").alias("repaired_id"), *repaired.columns[1:-1], F.sha2(text, 256).alias("repaired_sha256"))
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in repaired.columns[1:-2]]
    return ids.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
