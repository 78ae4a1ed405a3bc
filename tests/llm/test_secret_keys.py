"""Unquoted keys next to their access id."""

from __future__ import annotations

import pytest

from accrual.llm.secrets import KINDS, find_secrets


@pytest.mark.parametrize("name", ["AWS_SECRET_ACCESS_KEY", "secret_key"])
def test_key_directly_after_an_equals_sign(spark, name):
    # Invented for the test; no real credentials.
    key = "aB3" + "x" * 36 + "Z"
    text = f"AWS_ACCESS_KEY_ID=AKIA{'Q' * 16}\n{name}={key}\n"
    found = find_secrets(spark.createDataFrame([(1, text), (2, f"{name}={key}")], "doc_id long, text string"))
    linked = {r.doc_id: [(KINDS[s["rank"]], text[s["start"]:s["end"]]) for s in r.linked] for r in found.collect()}
    assert linked == {1: [("key", key)], 2: []}
