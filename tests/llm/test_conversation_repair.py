"""Conversation repair against trying all edits, on made-up turns."""

import hashlib
import random
from collections import defaultdict

from framelake.llm import conversation_repair

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def best_repair(turns):
    """(cost, audit, lines) of the cheapest way, kept as whole strings for every state; ``turns`` are (role, text, fault)."""

    def insert(ways):
        for _ in range(4):
            for state, (cost, audit, lines) in list(ways.items()):
                role = NEXT[state]
                way = (cost + 5, audit + "I", (*lines, f"{role}:"))
                ways[role[0]] = min(ways.get(role[0], way), way)
        return ways

    ways = {"": (0, "", ())}
    for role, text, fault in turns:
        after = {}
        for state, (cost, audit, lines) in insert(ways).items():
            options = [(state, (cost + 2, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                options.append((NEXT[state][0], (cost + 1 + more, audit + "R", (*lines, f"{NEXT[state]}:{text}"))))
                if (state, role[:1]) in [("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")]:
                    options.append((role[:1], (cost + more, audit + "K", (*lines, f"{role}:{text}"))))
            for to, way in options:
                after[to] = min(after.get(to, way), way)
        ways = after
    return min(way for state, way in insert(ways).items() if state in ("", "a"))


def expected(turns):
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    seen, rows = set(), []
    for turn, role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        said = text.rstrip(" \t\n\v\f\r")
        rows.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "cut_off"))
        seen.add((role, text))
    numbers = {t for t, *_ in turns if t is not None}
    faults = [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "cut_off")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = best_repair(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    rng = random.Random(8)
    rows = [(1, None, "user", "No number."), (1, None, None, None), (2, 4, "system", "Only this."), (3, -2, "user", " \n"), (4, 1, "user", "Ask?"), (4, 9, "assistant", "Answer.")]
    rows += [(5, 1, "", "No role."), (5, 2, "robot", "é" * 100_000), (5, 2, "robot", "é" * 100_000)]
    for conv_id in range(10, 150):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool"])
            rows += [(conv_id, turn, role, rng.choice(["Yes.", "No!", "Why", "", f"Text {turn}.", f"Cut {turn}"]))] * rng.choice([1, 1, 1, 2])
    # One long conversation, which several tasks share.
    rows += [(7, turn, rng.choice(["user", "assistant"]), f"Text {turn}{rng.choice('..,')}") for turn in range(3000)]
    return rows


def test_repairs_equal_all_edits(spark):
    rows = made_up_conversations()
    own = defaultdict(list)
    for conv_id, *turn in rows:
        own[conv_id].append(tuple(turn))
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, fault string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = conversation_repair.in_order(turns).where("conv_id = 7").selectExpr("place >> 33").distinct().count()
        got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert places > 1
    assert got == {conv_id: expected(turns) for conv_id, turns in own.items()}


def test_repaired_turns_take_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "cut"), (1, 3, "assistant", "Yes."), (1, 4, "assistant", "Yes.")]
    edits = conversation_repair.repair(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).orderBy("place", "step").collect()
    assert "".join(r["edit"] for r in edits) == "DKDKD"
    assert [(r["speaker"], r["text"]) for r in edits if r["edit"] != "D"] == [("user", "Hi."), ("assistant", "Yes.")]


def test_no_turns(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


def test_insertions_and_ties():
    # With costly deletions insertions would win; crossings must still lead from state to state along existing edits.
    for kinds in ("s", "u", "a", "x", "suauau", "aaaa", "Uu", "dd", "sSaU" * 9):
        tables = [conversation_repair.TABLES[k] for k in kinds]
        states = [0, *conversation_repair.crossings([*tables, conversation_repair._CLOSE], 0, 0)]
        audit = "".join(conversation_repair.EDITS[k][a][b][1] for k, a, b in zip(kinds, states, states[1:])) + "I" * conversation_repair.CLOSING[states[-2]]
        turns = [({"s": "system", "u": "user", "a": "assistant"}.get(k.lower(), "x"), ".", "blank" if k == "d" else "cut_off" if k.isupper() else None) for k in kinds]
        assert audit == best_repair(turns)[1]
