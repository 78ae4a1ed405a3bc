"""Accounts over time and bursts of failed sign-ins, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from accrual.operators.mappings import accounts_as_of

START = dt.datetime(2026, 1, 31, 23, 0)


def account_at(moment, registrar, edits, stored):
    """Apply the edits submitted by the moment one after another."""
    table = {m["id"]: dict(m) for m in stored}
    for e in edits:
        if moment is not None and e["submitted_at"] > moment:
            continue
        if e["id"] is None:
            if all(m["registrar_id"] != e["registrar_id"] for m in table.values()):
                table[e["seq"]] = {**e, "is_active": True}
        elif e["id"] in table:
            table[e["id"]].update(account_id=e["account_id"], is_active=bool(e["is_active"]))
    return next((m["account_id"] for m in table.values() if m["registrar_id"] == registrar and m["is_active"]), None)


def test_accounts_equal_a_replay_at_every_arrival(spark):
    draw = random.Random(3)
    at = lambda: START + dt.timedelta(minutes=draw.randint(0, 40))
    stored = [{"id": k, "registrar_id": f"R{k}", "registrar_name": "x", "account_id": k, "account_name": None,
               "is_active": k != 2, "created_at": START, "updated_at": START} for k in range(3)]
    edits = [{"seq": 100 + k, "id": draw.choice([None, None, 0, 1, 2, *range(100, 110)]), "registrar_id": None,
              "account_id": 1000 + k, "is_active": draw.choice([True, True, False, None]), "submitted_at": at()} for k in range(60)]
    for e in edits:
        if e["id"] is None:
            e["registrar_id"] = draw.choice(["R0", "R3", "R4", "R5", "r1"])
    topups = [(f"T{k}", draw.choice(["R0", "R1", "R2", "R3", "R4", "R5", "R9"]), at()) for k in range(300)]
    found = accounts_as_of(
        spark.createDataFrame(topups, "source_ref string, registrar_id string, received_at timestamp_ntz").selectExpr(
            "*", "cast(1 as decimal(18,2)) as amount"),
        spark.createDataFrame(edits, "seq long, id long, registrar_id string, account_id int, is_active boolean, "
                                     "submitted_at timestamp_ntz"),
        spark.createDataFrame(stored, "id long, registrar_id string, registrar_name string, account_id int, "
                                      "account_name string, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz"))
    rows = {r.source_ref: (r.account_then, r.account_now) for r in found.collect()}
    assert rows == {ref: (account_at(when, registrar, edits, stored), account_at(None, registrar, edits, stored))
                    for ref, registrar, when in topups}
