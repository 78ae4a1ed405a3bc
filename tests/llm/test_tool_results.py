"""Results without an id, and several results of one call."""

from __future__ import annotations

from accrual.llm.tool_calls import link_tool_calls


def test_every_result_has_a_row(spark):
    # An invented chat.
    calls = spark.createDataFrame([(1, 1, "a", "add", "{}", [])], "conv_id long, turn int, call_id string, "
                                  "name string, arguments string, needs array<string>")
    results = spark.createDataFrame(
        [(1, "a", "2"), (1, "a", "1"), (1, "a", "1"), (1, None, "3"), (1, None, "3"), (1, None, "4"), (None, "a", "5")],
        "conv_id long, call_id string, content string")
    found = link_tool_calls(calls, results, {"add": {}}).collect()
    rows = sorted((r.result_json.split('"')[3], r.call_json is not None, *r.problems) for r in found)
    assert rows == [("1", False, "repeated result"), ("1", True), ("2", False, "repeated result"),
                    ("3", False, "no call"), ("3", False, "no call"), ("4", False, "no call"), ("5", False, "no call")]
