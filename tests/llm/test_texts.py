"""Text operators on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from accrual.llm.components import connected_components
from accrual.llm.exact_dedup import deduplicate
from accrual.llm.language_id import fit, predict_languages
from accrual.llm.line_dedup import remove_repeated_chunks
from accrual.llm.mixing import mix_sources
from accrual.llm.near_dedup import near_duplicates
from accrual.llm.neighbours import nearest
from accrual.llm.pieces import Vocabulary, decode_texts, encode_texts
from accrual.llm.secrets import KINDS, SCOPE, find_parts, find_secrets
from accrual.llm.sharding import assign_shards
from accrual.llm.tool_calls import link_tool_calls

# "shard" and "count" clash with names that operators use.
COLUMNS = "doc_id long, text string, source string, lang string, shard int, count string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def documents(spark, texts, **more):
    rows = [(k, t, None if k % 7 == 6 else f"s{k % 3}", more.get("lang", [None] * len(texts))[k], 9, "x")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


def test_exact_dedup_keeps_the_longest_then_smallest_id(spark):
    index = f"digests_{os.getpid()}"
    docs = documents(spark, ["a b", "ab", "a  b", None, "", " \t", "x"])
    first = {r.doc_id: r for r in deduplicate(docs, index).collect()}
    assert [first[k].keep_id for k in range(7)] == [2, 2, 2, 5, 5, 5, 6]
    assert first[0].group_size == 3 and first[2].kept and not first[0].kept
    again = deduplicate(documents(spark, ["new", "a   b"]).withColumnRenamed("doc_id", "old").selectExpr(
        "old + 100 as doc_id", "text"), index).collect()
    assert {r.doc_id: r.keep_id for r in again} == {100: 100, 101: 2}
    assert deduplicate(docs.limit(0), index).count() == 0
    spark.sql(f"DROP TABLE {index}")


def test_shards_hold_every_source_in_proportion(spark):
    rows = assign_shards(documents(spark, ["t"] * 100).drop("text"), 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(slots[s] == list(range(25)) for s in range(4))
    for source in ("s0", "s1", "s2", None):
        sizes = [sum(r.source == source and r.shard == s for r in rows) for s in range(4)]
        assert max(sizes) - min(sizes) <= 2
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id < 5000, 'big', 'small') as source")
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 3000) < 250 and abs(sizes["small"] - 3000) < 250
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, {"big": 1, "small": 1}).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (40, 40)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(21)}, 30: 30, 31: 30, 40: 40}


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 60)
    texts = [" ".join(base)] + [" ".join(words(9, 1) * 1 + base[k:]) for k in range(0, 24, 3)]
    texts += [" ".join(words(k, 50)) for k in range(5)] + ["one two", "ONE  two", "", None, " ".join(base).upper()]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


def test_repeated_passages_go_and_clean_texts_stay(spark):
    passage = "\n".join(" ".join(words(k, 8)) for k in range(12))
    own = ["\n".join(" ".join(words(100 * d + k, 8)) for k in range(6)) for d in (1, 2, 3)]
    docs = documents(spark, [own[0] + "\n" + passage, own[1] + "\n" + passage + "\n" + own[2], own[0][:40], None, ""])
    found = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert found[0].text == own[0] + "\n" + passage and found[0].removed_chunks == 0
    assert found[1].removed_chunks > 0 and len(found[1].text) < len(own[1] + own[2]) + len(passage) / 2
    assert found[1].text.startswith(own[1].split("\n")[0]) and found[1].text.endswith(own[2].split("\n")[-1])
    assert (found[2].text, found[3].text, found[4].text) == (own[0][:40], None, "")


def test_weak_parts_count_only_next_to_their_complement(spark):
    # Invented for the test; no real credentials.
    key, far = "aB3" + "x" * 36 + "Z", " word" * 200
    docs = documents(spark, [f"AKIA{'Q' * 16} then {key}", f"{key} alone", f"AKIA{'Q' * 16}{far} {key}", None,
                             "password = 'abcdefghijkl' user=bob", "password: short"])
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    linked = [[KINDS[s["rank"]] for s in found[k].linked] for k in range(6)]
    assert linked == [["key"], [], [], [], ["account"], []]
    assert [len(found[k].strong) for k in range(6)] == [1, 0, 1, 0, 1, 0]


def test_credentials_name_the_nearest_parts(spark):
    # Invented for the test; no real credentials.
    key, pem = "aB3" + "x" * 50 + "Z", "-----BEGIN PRIVATE KEY-----\n" + "Ab1+" * 20 + "\n-----END PRIVATE KEY-----"
    texts = [f"user=bob AKIA{'Q' * 16} {key} https://store.example/a", f"login: eve\n{pem}", pem,
             "see https://store.example/b at " + "0a" * 20, f"https://store.example/{key}", ""]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in find_secrets(docs.union(docs)).collect()}
    named = [[[part and texts[k][part["start"]:part["end"]] for part in c] for c in found[k].credentials] for k in range(6)]
    assert named == [[[key, f"AKIA{'Q' * 16}", "https://store.example/a"]], [[pem, "login: eve", None]], [], [], [], []]
    assert find_secrets(docs.limit(0)).count() == 0


def test_credentials_equal_a_search_of_all_pairs(spark):
    # Invented for the test; no real credentials.
    draw = random.Random(4)
    kinds = ["user=bob", "password=abcdefghijkl", "https://store.example/a", "aB3" + "x" * 37, "AKIA" + "Q" * 16]
    texts = [" ".join(draw.choice(kinds) + " word" * draw.randint(0, 90) for _ in range(30)) for _ in range(5)]
    for row in find_secrets(documents(spark, texts)).collect():
        parts = [(start, rank, end, secret) for start, rank, end, secret in find_parts(texts[row.doc_id])]
        expected = []
        for secret in sorted(p for p in parts if p[3]):
            near = [(max(secret[0], p[0]) - min(secret[2], p[2]), p) for p in parts if p[3] is False]
            near = [n for n in near if 0 <= n[0] <= SCOPE]
            address = [n for n in near if KINDS[n[1][1]] == "endpoint"]
            if near:
                expected.append((secret, *[min(some)[1] if some else None for some in (
                    [n for n in near if n not in address], address)]))
        assert [tuple(part and tuple(part) for part in c) for c in row.credentials] == expected


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a vocabulary file")
def test_pieces_decode_to_the_text_and_equal_the_library(spark):
    import sentencepiece

    texts = ["Hello  world\n", "", None, "  x ", "日本 😀 ▁", "under the understanding", "a" * 50]
    tokens = encode_texts(documents(spark, texts), MODEL, verify=True)
    found = {r.doc_id: r for r in decode_texts(tokens, MODEL).collect()}
    assert [found[k].text for k in range(len(texts))] == texts
    assert all(found[k].exact for k in range(len(texts)))
    assert (found[1].n_tokens, found[2].n_tokens, found[2].token_ids) == (0, None, None)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for k in (0, 1, 3, 5, 6):
        assert found[k].token_ids == library.encode(texts[k])


def test_unigram_search_finds_the_best_split():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.5, "aba": -5.6, "bab": -5.0}
    vocabulary = Vocabulary({p: k for k, p in enumerate(scores)}, scores, [], [], merges=False)
    names = list(scores)

    def best(word):
        return max([scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores],
                   default=0.0)

    every = sorted("".join("ab"[n >> k & 1] for k in range(size)) for size in range(1, 8) for n in range(2 ** size))
    for word, packed in vocabulary.encode_sorted(every):
        ids = np.frombuffer(packed, dtype=np.int32)
        assert "".join(names[i] for i in ids) == word
        assert sum(scores[names[i]] for i in ids) == pytest.approx(best(word))


def test_languages_on_held_out_rows(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    draw = random.Random(3)
    lang = [draw.choice(("aa", "bb")) for _ in range(200)]
    texts = [" ".join("".join(draw.choices(letters[name], k=5)) for _ in range(20)) for name in lang]
    docs = documents(spark, texts + ["123 !", None], lang=lang + ["aa", "aa"])
    found = {r.doc_id: r for r in predict_languages(docs, fit(docs.where("doc_id < 150"))).collect()}
    assert np.mean([found[k].lang_pred == lang[k] for k in range(150, 200)]) > 0.95
    assert [(found[k].lang_pred, found[k].score) for k in (200, 201)] == [("und", 0.0)] * 2
    assert predict_languages(docs, fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    draw = np.random.default_rng(1)
    points = draw.standard_normal((60, 4))
    points[40:] = points[0]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(90, None), (91, [0.0] * 4), (92, [1.0, None, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table.where("vec_id % 10 = 0"), table, 5).toPandas()
    for query, part in found.groupby("query_id"):
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        assert part.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(60), -scores))[:5].tolist()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # An invented chat.
    calls = spark.createDataFrame(
        [(1, 1, "b", "add", '{"y": 2.50, "x": 1}', ["a"]), (1, 1, "a", "add", '{"x": "1"}', []),
         (1, 2, "c", "add", '{"x": 1', ["d"]), (1, 2, "d", "none", "{}", ["c"]), (2, 1, None, "add", None, [])],
        "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", "4"), (1, "z", "5")],
                                    "conv_id long, call_id string, content string")
    tools = {"add": {"x": ("integer", True), "y": ("number", False)}}
    found = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert (found["a"].step, found["b"].step, found["c"].step) == (0, 1, None)
    assert found["b"].problems == [] and found["a"].problems == ["x is no integer"]
    assert found["b"].call_json == '{"arguments":{"x":1,"y":2.5},"id":"b","name":"add"}'
    assert found["z"].problems == ["no call"] and "unknown tool" in found["d"].problems


def test_arguments_are_canonical_and_checked_in_depth(spark):
    # Invented calls.
    tools = {"send": {"n": ("integer", True), "unit": ("string", False, ["kg", "t"]),
                      "to": ({"zip": ("string", True), "floor": ("integer", False)}, False)}}
    given = ['{"n": 1e2, "unit": "kg"}', '{"n": 100.0, "unit": "kg"}', '{"n": 12345678901234567890123}', '{"n": 2.5, "unit": "lb"}',
             '{"n": 0, "to": {"floor": "1.0", "x": 1}, "when": "now", "a": 1}', '{"n": -0.50e1, "to": 3}', "", None]
    calls = spark.createDataFrame([(1, 1, str(k), "send", text, []) for k, text in enumerate(given)],
                                  "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, str(k), "x") for k in range(8)], "conv_id long, call_id string, content string")
    found = {int(r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert [found[k].problems for k in range(8)] == [
        [], [], [], ["n is no integer", "unit is none of its values"],
        ["unknown: a, when", "unknown: to.x", "to.zip is missing", "to.floor is no integer"], ["to is no object"],
        ["arguments are no object"], ["arguments are no object"]]
    assert found[0].call_json == found[1].call_json.replace('"id":"1"', '"id":"0"')
    assert '"n":100,' in found[0].call_json and '"n":-5,' in found[5].call_json
    assert link_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0
