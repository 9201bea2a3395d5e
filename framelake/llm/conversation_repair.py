"""Repair of conversations whose turns got lost, emptied, cut off, repeated or given to the wrong speaker.

A repaired conversation starts with a system turn or none, and then user and
assistant take turns, the assistant last.  Turns can be kept, given to another
speaker, deleted or inserted; the cheapest edits win, and among equally cheap ones
those whose letters (D, I, K, R) come first in order.

What is right after a turn depends only on the last speaker, so there are four states,
and the cheapest edits are found by Hirschberg's method: costs of reaching each state
from the front and of finishing from each state meet in the middle, the best crossing is
kept, and both halves are solved in the same way.  That takes memory for one vector on
each side, not for a table of all turns.

Conversations of any length are spread over tasks: each task sums up its stretch of a
conversation as the costs from every state to every other, the crossings between
stretches are chosen from those sums, and then each stretch is solved for itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.store import save

RETITLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
WHITE_SPACE = " \t\n\v\f\r"

#: States: nothing yet, or the last speaker.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: Who speaks after each state, when we may choose.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = ("", "system", "user", "assistant")
#: States in which a turn with this initial can be kept, and the state after it.
_KEPT = {"s": ((NOTHING,), SYSTEM), "u": ((NOTHING, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
#: Letters for turns: the speaker's initial (x for others), upper case if cut off, and d for those that must go.
KINDS = "suaxSUAXd"

Table = tuple[tuple[tuple[int, int] | None, ...], ...]  # [state before][state after]: cost, and rank of the edits among those from that state


def _edits(kind: str) -> list[list[tuple[int, str] | None]]:
    """The best edits for one turn of ``kind`` with insertions before it, from each state to each other."""
    best: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in STATES]
    extra = CUT_OFF if kind.isupper() else 0
    for before in STATES:
        state = before
        for inserted in range(4):  # by then every state was seen
            options = [(DELETE, "D", state)]
            if kind != "d":
                options.append((RETITLE + extra, "R", _NEXT[state]))
                fitting, after = _KEPT.get(kind.lower(), ((), 0))
                options += [(extra, "K", after)] if state in fitting else []
            for cost, letter, after in options:
                option = (INSERT * inserted + cost, "I" * inserted + letter)
                best[before][after] = min(best[before][after] or option, option)
            state = _NEXT[state]
    return best


def _ranked(edits: list[list[tuple[int, str] | None]]) -> Table:
    return tuple(tuple(x and (x[0], sorted(y[1] for y in row if y).index(x[1])) for x in row) for row in edits)


EDITS = {kind: _edits(kind) for kind in KINDS}
TABLES = {kind: _ranked(EDITS[kind]) for kind in KINDS}
#: Insertions after the last turn: a user needs an answer, a system turn a question too.
CLOSING = (0, 2, 1, 0)
_CLOSE: Table = tuple(((INSERT * n, 0), None, None, None) for n in CLOSING)


@lru_cache(maxsize=100_000)
def _forward(front: tuple, table: Table) -> tuple[int, tuple]:
    """(cost, rank) of reaching each state one step on, less the least cost, which comes first."""
    reached = [min(((f[0] + x[0], f[1], x[1]) for f, x in zip(front, column) if f and x), default=None) for column in zip(*table)]
    least = min(x[0] for x in reached if x)
    ranks = sorted(x[1:] for x in reached if x)
    return least, tuple(x and (x[0] - least, ranks.index(x[1:])) for x in reached)


@lru_cache(maxsize=100_000)
def _backward(back: tuple, table: Table) -> tuple:
    """The cost of finishing from each state one step earlier, less the least."""
    costs = [min((x[0] + b for x, b in zip(row, back) if x and b is not None), default=None) for row in table]
    least = min(x for x in costs if x is not None)
    return tuple(None if x is None else x - least for x in costs)


def crossings(steps: list[Table], before: int, after: int) -> list[int]:
    """The state after each step on the best way from ``before`` to ``after``."""
    if len(steps) < 2:
        return [after] * len(steps)
    middle = len(steps) // 2
    front = tuple((0, 0) if s == before else None for s in STATES)
    for table in steps[:middle]:
        front = _forward(front, table)[1]
    back = tuple(0 if s == after else None for s in STATES)
    for table in reversed(steps[middle:]):
        back = _backward(back, table)
    cross = min((f[0] + b, f[1], s) for s, f, b in zip(STATES, front, back) if f and b is not None)[2]
    return crossings(steps[:middle], before, cross) + crossings(steps[middle:], cross, after)


def sum_up(steps: list[Table]) -> list[int]:
    """One table for all ``steps`` in a row, as a flat list of costs and ranks; -1 where there is no way."""
    out = []
    for before in STATES:
        total, front = 0, tuple((0, 0) if s == before else None for s in STATES)
        for table in steps:
            least, front = _forward(front, table)
            total += least
        out += [x for f in front for x in ((f[0] + total, f[1]) if f else (-1, -1))]
    return out


def _table(flat: list[int]) -> Table:
    pairs = [None if cost < 0 else (cost, rank) for cost, rank in zip(flat[::2], flat[1::2])]
    return tuple(tuple(pairs[4 * s : 4 * s + 4]) for s in STATES)


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which grows along each conversation, and ``fault``: blank, duplicate, cut_off or null."""
    blank = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))).sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = save(rows.withColumn("place", F.monotonically_increasing_id()).withColumn("digest", F.unhex(F.sha2("text", 256))), "turns")
    said = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"), F.lit(True).alias("first"))
    said = said.select("place", "first")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate").when(~last.isin(*".!?"), "cut_off")
    return rows.join(said, "place", "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _stretches(rows: DataFrame) -> DataFrame:
    """(stretch, conv_id, places, kinds): what each partition of the ordered turns holds of each conversation."""
    initial = F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "cut_off", F.upper(kind)).otherwise(kind)
    held = rows.groupBy("conv_id", F.shiftright("place", 33)).agg(F.sort_array(F.collect_list(F.struct("place", kind.alias("kind")))).alias("held"))
    return held.select(F.col("held")[0]["place"].alias("stretch"), "conv_id", F.col("held.place").alias("places"), F.array_join("held.kind", "").alias("kinds"))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [sum_up([TABLES[k] for k in kinds]) for kinds in batch["kinds"].to_pylist()]
        yield pa.record_batch([batch["stretch"], pa.array(sums, pa.list_(pa.int64()))], ["stretch", "sums"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for held in batch["held"].to_pylist():
            states = [NOTHING, *crossings([*(_table(x["sums"]) for x in held), _CLOSE], NOTHING, NOTHING)]
            rows += [(x["stretch"], states[k], states[k + 1], CLOSING[states[k + 1]] if k + 1 == len(held) else 0) for k, x in enumerate(held)]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], ["stretch", "before", "after", "closing"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[int, int, str, str | None]] = []
        for places, kinds, state, after, closing in zip(*(batch[c].to_pylist() for c in ("places", "kinds", "before", "after", "closing"))):
            for place, kind, following in zip(places, kinds, crossings([TABLES[k] for k in kinds], state, after)):
                letters = EDITS[kind][state][following][1]
                for step, letter in enumerate(letters):
                    state = _NEXT[state] if letter in "IR" else state
                    rows.append((place, step, letter, _NAMES[state] if letter in "IR" else None))
                state = following
            for step in range(closing):
                state = _NEXT[state]
                rows.append((place, len(letters) + step, "I", _NAMES[state]))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string()))], ["place", "step", "edit", "speaker"])


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    One row per turn or insertion, in the order of (place, step): ``edit`` is K (kept), R (given to
    another speaker), D (deleted) or I (inserted, with an empty text); ``speaker`` and ``text`` are
    those after the edit; ``turn``, ``role`` and ``fault`` those of the turn before it, null for
    insertions.  The repaired conversations are the rows whose edit isn't D.

    Turns are taken by their number, those without one first, then by role and text.  A null role or
    text counts as one blank.  Blank turns and repetitions of an earlier one (same role and text) must go.
    """
    rows = save(in_order(turns), "turns-in-order")
    stretches = save(_stretches(rows), "stretches")
    sums = stretches.select("stretch", "kinds").mapInArrow(_sums, "stretch bigint, sums array<bigint>")
    held = stretches.select("stretch", "conv_id").join(sums, "stretch").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "sums"))).alias("held"))
    borders = held.select("held").mapInArrow(_borders, "stretch bigint, before bigint, after bigint, closing bigint")
    edits = stretches.join(borders, "stretch").select("places", "kinds", "before", "after", "closing").mapInArrow(_solve, "place bigint, step int, edit string, speaker string")
    own = F.col("edit") != "I"
    return rows.join(edits, "place").select(
        "conv_id", "place", "step", "edit", F.coalesce("speaker", "role").alias("speaker"), F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("role"), F.when(own, F.col("fault")).alias("fault"),
    )


REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order, which stream by."""
    names = [x.split()[0] for x in REPORT.split(", ")]
    costs = {"K": 0, "R": RETITLE, "D": DELETE, "I": INSERT}
    current: dict | None = None

    def close() -> dict:
        n = current["turns"]
        return {name: current.get(name) for name in names} | {"gaps": current["last"] - current["first"] + 1 - n if n else 0, "audit": "".join(current["letters"]), "repaired_sha256": current["digest"].hexdigest()}

    for batch in batches:
        done = []
        for conv_id, edit, speaker, text, turn, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "speaker", "text", "turn", "role", "fault"))):
            if current is None or current["conv_id"] != conv_id:
                if current is not None:
                    done.append(close())
                current = dict.fromkeys(names[1:], 0) | {"conv_id": conv_id, "turns": 0, "first": turn, "last": None, "letters": [], "digest": hashlib.sha256(), "initial": None, "lines": 0}
            current["letters"].append(edit)
            current["cost"] += costs[edit] + (CUT_OFF if fault == "cut_off" and edit != "D" else 0)
            if fault:
                current["truncated" if fault == "cut_off" else fault] += 1
            if edit != "I":
                initial = role[:1]
                current["illegal"] += current["initial"] is not None and current["initial"] + initial not in ("su", "ua", "au")
                current["initial"] = initial
                if turn is not None and turn != current["last"]:
                    current["first"] = turn if current["last"] is None else current["first"]
                    current["last"] = turn
                    current["turns"] += 1
            if edit != "D":
                current["digest"].update(f"{chr(10) if current['lines'] else ''}{speaker}:{text}".encode())
                current["lines"] += 1
        yield pa.RecordBatch.from_pylist(done, _REPORT_TYPES)
    if current is not None:
        yield pa.RecordBatch.from_pylist([close()], _REPORT_TYPES)


_REPORT_TYPES = pa.schema([(x.split()[0], {"bigint": pa.int64(), "string": pa.string()}[x.split()[1]]) for x in REPORT.split(", ")])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and the edits of :func:`repair` with their cost.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose speakers can't follow each
    other, ``audit`` has the edits' letters in order, and ``repaired_sha256`` is the digest of the repaired
    ``speaker:text`` lines.  A digest needs a conversation's lines one after the other; they stream through
    one task, which holds none of them.
    """
    edits = repair(turns).withColumn("conv_id", F.col("conv_id").cast("bigint"))
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").drop("place", "step").mapInArrow(_report, REPORT)
