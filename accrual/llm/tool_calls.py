"""Tool calls of chats joined to their results, ordered, checked and written as JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import materialize

# What the type of a JSON value starts with, for each type a tool may ask for.
JSON_TYPES = {
    "string": "STRING", "integer": r"(BIGINT|DECIMAL\(\d+,0\))", "number": "(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "boolean": "BOOLEAN", "object": "OBJECT", "array": "ARRAY",
}
KEY = ["conv_id", "call_id"]
# Parameters by name: type (for an object also its own parameters), whether it must be given, and
# optionally the texts or numbers it may be.
Parameters = Mapping[str, tuple]
Tools = Mapping[str, Parameters]
# A text, a number, or what stands between them in JSON.
TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+|.'


def plain_numbers(json: Column) -> Column:
    """The JSON text with equal numbers written alike: 1e2, 100.0 and 100 become 100.

    Numbers with more than 20 digits before or 18 after the point stay as they are.
    """
    def plain(token: Column) -> Column:
        exact = token.try_cast("decimal(38,18)")
        short = F.when(exact == 0, "0").otherwise(F.regexp_replace(F.regexp_replace(
            exact.cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", ""))
        same = exact.cast("double") == token.try_cast("double")
        return F.when(token.rlike("^-?[0-9]") & ~token.rlike(r"\.[0-9]{19}") & same, short).otherwise(token)

    return F.when(json.rlike(r"[0-9][.eE]"), F.array_join(F.transform(
        F.regexp_extract_all(json, F.lit("(?s)" + TOKENS), F.lit(0)), plain), "")).otherwise(json)


def call_order(calls: DataFrame) -> DataFrame:
    """The step of every call: 0 if it needs no other call, else one after the last it needs.

    ``calls`` has conv_id, call_id and ``needs``, the ids of calls in the same
    conversation. Each round places the calls whose needs are all placed, so
    there are as many rounds as the longest chain. Calls in a circle, and those
    that need them, have no step.
    """
    nodes = calls.select(*KEY).distinct()
    needs = calls.select(*KEY, F.explode("needs").alias("needed")).distinct()
    known = nodes.withColumnRenamed("call_id", "needed")
    waiting = materialize(needs.join(known, ["conv_id", "needed"], "left_semi"), "needs")
    ready, step = materialize(nodes.join(waiting, KEY, "left_anti"), "ready"), 0
    placed = ready.withColumn("step", F.lit(0))
    while not ready.isEmpty():
        left = materialize(waiting.join(ready.withColumnRenamed("call_id", "needed"),
                                        ["conv_id", "needed"], "left_anti"), "needs")
        ready = materialize(waiting.select(*KEY).distinct().join(left, KEY, "left_anti"), "ready")
        waiting, step = left, step + 1
        placed = placed.unionByName(ready.withColumn("step", F.lit(step)))
    return placed


def object_problems(given: Column, keys: Column, parameters: Parameters, path: str = "$",
                    prefix: str = "") -> list[Column]:
    """What is wrong with the members of an object inside a variant: a text or null for each rule."""
    known = F.array(*map(F.lit, parameters)).cast("array<string>")
    unknown = F.array_except(keys, known)
    found = [F.when(F.size(unknown) > 0, F.concat(F.lit(f"unknown: {prefix}"), F.array_join(
        F.array_sort(unknown), f", {prefix}")))]
    for name, (kind, required, *allowed) in parameters.items():
        member, label = path + "['" + name.replace("'", "\\'") + "']", prefix + name
        members = kind if isinstance(kind, Mapping) else None
        kind = "object" if members is not None else kind
        form = F.schema_of_variant(F.try_variant_get(given, member, "variant"))
        right = form.rlike(f"^{JSON_TYPES[kind]}")
        if required:
            found.append(F.when(form.isNull(), f"{label} is missing"))
        found.append(F.when(~right, f"{label} is no {kind}"))
        if allowed:
            value = F.try_variant_get(given, member, "string")
            found.append(F.when(right & ~value.isin(*map(str, allowed[0])), f"{label} is none of its values"))
        if members is not None:
            inner = F.json_object_keys(F.try_variant_get(given, member, "string"))
            found += [F.when(right, problem) for problem in object_problems(given, inner, members, member, f"{label}.")]
    return found


def argument_problems(name: Column, arguments: Column, keys: Column, tools: Tools) -> Column:
    """What is wrong with a call's arguments (a variant with these keys), as an array of texts."""
    found = F.when(arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT"),
                   F.array(F.lit("arguments are no object")))
    for tool, parameters in tools.items():
        found = found.when(name == tool, F.array_compact(F.array(*object_problems(arguments, keys, parameters))))
    return found.otherwise(F.array(F.lit("unknown tool")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: Tools) -> DataFrame:
    """One row per call, with its result, and per result that belongs to no call.

    ``calls`` needs conv_id, turn, call_id, name, arguments (JSON text) and
    needs (array of call ids); ``results`` needs conv_id, call_id and content.
    Further columns are ignored. Calls of a conversation in the order of turn,
    step and call_id never come before a call of their turn that they need.

    Returns conv_id, turn, step, call_id, problems, and the messages
    ``call_json`` and ``result_json`` in canonical form: keys sorted, no white
    space, numbers in shortest form. Of several results with one id the
    smallest content is linked, and each other one is a row with the problem
    ``repeated result``; calls that share an id share its result. Calls and
    results without an id are linked with nothing.
    """
    results = results.select(*KEY, "content", F.lit(True).alias("answered"))
    with_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    answers = results.where(with_id).withColumn("nth", F.row_number().over(
        Window.partitionBy(*KEY).orderBy("content")))
    steps = call_order(calls.where("call_id is not null and conv_id is not null"))
    asked = calls.select(*KEY, "turn", "name", F.json_object_keys("arguments").alias("keys"),
                         F.try_parse_json(plain_numbers(F.col("arguments"))).alias("arguments")).join(
        steps, KEY, "left").withColumn("called", F.lit(True)).withColumn("nth", F.lit(1))
    linked = asked.join(answers.hint("shuffle_hash"), [*KEY, "nth"], "full").unionByName(
        results.where(~with_id), allowMissingColumns=True)
    called, answered = F.col("called").isNotNull(), F.col("answered").isNotNull()
    problems = F.when(called, F.concat(
        argument_problems(F.col("name"), F.col("arguments"), F.col("keys"), tools),
        F.when(answered, F.array().cast("array<string>")).otherwise(F.array(F.lit("no result"))),
        F.when(F.col("step").isNull(), F.array(F.lit("no order"))).otherwise(F.array().cast("array<string>")),
    )).when(F.col("nth") > 1, F.array(F.lit("repeated result"))).otherwise(F.array(F.lit("no call")))
    call = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name"))
    result = F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))
    return linked.select("conv_id", "turn", "step", "call_id", problems.alias("problems"),
                         F.when(called, call).alias("call_json"), F.when(answered, result).alias("result_json"))
