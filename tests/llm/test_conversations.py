"""Conversation repair against every possible edit, on turns made up for the test."""

import hashlib
import itertools
import random
import re

from accrual.llm.conversations import before, edits_of, power, repair_report, repaired_turns

BLANK = " \t\n\x0b\f\r"
FULL = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn int, role string, text string, position string"


def cheapest(rows):
    """Cost, audit and lines of the best of all edits, by trying them all."""
    best = None
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    choices = []
    for role, text, fault in rows:
        edits = [("D", None, 3)]
        if fault not in ("blank", "duplicate"):
            cut = fault == "truncated"
            edits += [("K", (role, text), cut)] + [("R", (FULL[i], text), 2 + cut) for i in "ua"]
        choices += [inserts, edits]
    for path in itertools.product(*choices, inserts):
        cost, audit, lines = 0, "", []
        for part in path:
            if part and part[0] in ("D", "K", "R"):
                cost, audit = cost + part[2], audit + part[0]
                lines += [part[1]] if part[1] else []
            else:
                cost, audit = cost + 2 * len(part), audit + "I" * len(part)
                lines += [(FULL[i], "") for i in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
            found = (cost, audit, "\n".join(f"{role}:{text}" for role, text in lines))
            best = found if best is None else min(best, found)
    return best


def expected(turns):
    rows, seen, faults = [], set(), []
    for turn, role, text in sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " ")):
        role, text = role if role is not None else " ", text if text is not None else " "
        end = text.strip(BLANK)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        rows.append((role, text, fault))
        faults.append(fault)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, text = cheapest(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_repairs_equal_trying_every_edit(spark):
    draw = random.Random(7)
    conversations = {k: [(draw.choice([None, 0, 1, 2, 5, 9]), draw.choice(["system", "user", "assistant", "user",
                          "assistant", None, "", "tool"]), draw.choice(["Yes.", "No!", "cut", " \n", None, "é?\t"]))
                         for _ in range(draw.randrange(1, 4))] for k in range(60)}
    conversations[None] = [(1, "user", "Hi."), (2, "user", "Hi."), (3, "assistant", "x")]
    rows = [(k, *turn, "x") for k, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(1,), (1000,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_report(turns, every).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {k: expected(turns) for k, turns in conversations.items()}
    assert repair_report(turns.limit(0)).count() == 0


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "assistant", "Hello.", ""), (1, 1, "user", "Why?", ""), (1, 2, "user", "Why?", "")]
    found = repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r.edit, r.position, r.role, r.text) for r in found] == [
        ("I", 1, "user", ""), ("K", 1, "assistant", "Hello."), ("K", 2, "user", "Why?"),
        ("D", 3, "user", "Why?"), ("I", 4, "assistant", "")]


def test_long_runs_are_advanced_by_powers():
    symbols = [("u", "")] * 1000 + [("a", "t")] * 777
    after = (0, 5, 4, 0)
    one_by_one = after
    for _ in range(777):
        one_by_one = before(("a", "t"), 1, one_by_one)
    assert before(("a", "t"), 777, after) == one_by_one and len(power(("a", "t"), 9)) == 4
    edits = [edit for _, edit, _ in edits_of(symbols)]
    assert sum(edit != "I" for edit in edits) == 1777
