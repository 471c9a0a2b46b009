"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation is sound if its roles are an optional ``system``, then ``user`` and
``assistant`` in turns. A repair keeps (K), deletes (D) or gives a new role to (R) each
row and inserts (I) empty turns. It takes the cheapest such edits, and of equally
cheap ones those whose letters come first in ASCII order.

Every sequence of edits is one integer: its high digits are the cost, and the
letters follow, first letter highest, in a fixed number of digits that end in zeros.
So the smallest integer at each step of a walk over rows and roles is the best
repair; no rule for ties is needed. Letters that all surviving repairs share are
taken off the front, which keeps the integers short however long a conversation is.

Rows are ordered by ``turn`` (null first), then role and text. A null role or text is one
blank, a role fits by its first letter, an empty one fits nowhere, a null ``conv_id`` is a
conversation of its own, and other columns are ignored. A task reads rows in order and
holds one digest and some letters for each row of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.tables import stored

_BLANK = " \t\n\v\f\r"
#: The letters' digits, in ASCII order; zero is the padding.
_DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTER = {digit: letter for letter, digit in _DIGIT.items()}
_BITS = 3

#: Which role may follow which; a conversation may end before its first role or after an assistant.
_NEXT = {"": "su", "s": "u", "a": "u", "u": "a"}
_FINAL = ("", "a")
_SOUND = {"su", "ua", "au"}
_ROLE = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "conv_id long, position long, edit string, role string, text string"


class Repairs:
    """The best repair so far for each role that a conversation may have come to."""

    def __init__(self):
        self.width = 32
        self.shared: list[str] = []
        self.best: dict[str, tuple[int, int]] = {"": (0, 0)}
        self._insert()

    def _try(self, best: dict, role: str, path: tuple[int, int], cost: int, letter: str) -> None:
        weight, used = path
        weight += (cost << _BITS * self.width) + (_DIGIT[letter] << _BITS * (self.width - 1 - used))
        if role not in best or weight < best[role][0]:
            best[role] = weight, used + 1

    def _insert(self) -> None:
        # In this order one pass finds every useful insertion: two in a row only lead from the start to an assistant.
        for role in ("", "s", "a", "u"):
            if role in self.best:
                following = _NEXT[role][-1]
                self._try(self.best, following, self.best[role], INSERT, "I")

    def add(self, initial: str, delete: bool, truncated: bool) -> None:
        """Go on by one row, which must be deleted if ``delete`` is set."""
        if max(used for _, used in self.best.values()) + 3 > self.width:
            self._shorten()
        best: dict[str, tuple[int, int]] = {}
        for role, path in self.best.items():
            self._try(best, role, path, DELETE, "D")
            if not delete:
                if initial and initial in _NEXT[role]:
                    self._try(best, initial, path, KEEP + TRUNCATED * truncated, "K")
                self._try(best, _NEXT[role][-1], path, REROLE + TRUNCATED * truncated, "R")
        self.best = best
        self._insert()

    def _letters(self, weight: int, first: int, end: int) -> Iterator[str]:
        return (_LETTER[weight >> _BITS * (self.width - 1 - i) & 7] for i in range(first, end))

    def _shorten(self) -> None:
        """Take off the letters that all repairs begin with; widen if they are few."""
        size = _BITS * self.width
        weights = [weight for weight, _ in self.best.values()]
        letters = (1 << size) - 1
        differ = max((weight ^ weights[0]) & letters for weight in weights)
        same = min((size - differ.bit_length()) // _BITS, *(used for _, used in self.best.values()))
        self.shared += self._letters(weights[0], 0, same)
        self.best = {role: (weight >> size << size | (weight << _BITS * same) & letters, used - same) for role, (weight, used) in self.best.items()}
        if 2 * same < self.width:
            self.best = {role: (weight << size, used) for role, (weight, used) in self.best.items()}
            self.width *= 2

    def result(self) -> tuple[int, str]:
        """The cost and the letters of the best repair."""
        weight, used = min(self.best[role] for role in _FINAL if role in self.best)
        return weight >> _BITS * self.width, "".join([*self.shared, *self._letters(weight, 0, used)])


class _Conversation:
    """Faults and repairs of a conversation whose rows arrive in order."""

    def __init__(self, conv: int | None):
        self.conv, self.repairs, self.seen, self.last = conv, Repairs(), set(), None
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        said, size = text.rstrip(_BLANK), len(role)
        key = hashlib.blake2b(f"{size}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        if self.last is not None and self.last + role[:1] not in _SOUND:
            self.faults["illegal"] += 1
        self.last = role[:1]
        self.repairs.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        cost, audit = self.repairs.result()
        return {"conv_id": self.conv, "gaps": gaps, **self.faults, "cost": cost, "audit": audit}


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in ddl.split(", "))])


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names), strict=True)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        out = []
        for conv, turn, role, text in _rows(batch, "conv_id", "turn", "role", "text"):
            if now is None or conv != now.conv:
                if now is not None:
                    out.append(now.row())
                now = _Conversation(conv)
            now.add(turn, role, text)
        yield pa.RecordBatch.from_pylist(out, _arrow(PLAN))
    if now is not None:
        yield pa.RecordBatch.from_pylist([now.row()], _arrow(PLAN))


def _turns(conversations: DataFrame) -> DataFrame:
    filled = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", *filled)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend them (``PLAN``).

    ``gaps`` are missing turn numbers, ``illegal`` pairs of neighbours whose roles may not
    follow each other. A row counts by its first fault: blank, duplicate, truncated.
    """
    return _turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_plan, PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to rows in order; each conversation's plan comes before its rows."""
    conv, audit, at, last, position = None, "", 0, "", 0

    def emit(edit, role, text):
        nonlocal last, position
        last, position = role[0], position + 1
        return {"conv_id": conv, "position": position - 1, "edit": edit, "role": role, "text": text}

    def insertions():
        nonlocal at
        while audit[at : at + 1] == "I":
            at += 1
            yield emit("I", _ROLE[_NEXT[last][-1]], "")

    for batch in batches:
        out = []
        for key, plan, role, text in _rows(batch, "conv_id", "audit", "role", "text"):
            if plan is not None:
                conv, audit, at, last, position = key, plan, 0, "", 0
                out.extend(insertions())
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                out.append(emit(edit, role if edit == "K" else _ROLE[_NEXT[last][-1]], text))
            out.extend(insertions())
        yield pa.RecordBatch.from_pylist(out, _arrow(TURN))


def repair_turns(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each turn that is left or new (``TURN``).

    ``plan`` comes from ``plan_repairs`` of the same rows. Each partition holds whole
    conversations in order.
    """
    turns = _turns(conversations)
    empty = F.lit(None).cast("string")
    ahead = plan.select("conv_id", "audit", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), empty.alias("role"), empty.alias("text"))
    rows = ahead.unionByName(turns.withColumn("audit", empty)).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text").mapInArrow(_apply, TURN)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, now, digest = _arrow("conv_id long, repaired_sha256 string"), None, None
    for batch in batches:
        out = []
        for conv, position, role, text in _rows(batch, "conv_id", "position", "role", "text"):
            if position == 0:
                if digest is not None:
                    out.append({"conv_id": now, "repaired_sha256": digest.hexdigest()})
                now, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(out, schema)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": now, "repaired_sha256": digest.hexdigest()}], schema)


def report_repairs(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The plan of every conversation with a digest of its repaired turns.

    ``ids`` may name conversations (``conv_id``) without rows; they have no faults and no edits.
    """
    plan = stored(plan_repairs(conversations), "repairs")
    texts = repair_turns(conversations, plan).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    if ids is not None:
        plan = plan.unionByName(ids.select("conv_id").distinct().withColumns({c: F.lit(0) for c in plan.columns[1:-1]} | {"audit": F.lit("")}))
        plan = plan.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in plan.columns[1:]))
    none = F.lit(hashlib.sha256().hexdigest())
    texts = texts.withColumnRenamed("conv_id", "of")
    found = plan.join(texts, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return found.select(*plan.columns, F.coalesce("repaired_sha256", none).alias("repaired_sha256"))
