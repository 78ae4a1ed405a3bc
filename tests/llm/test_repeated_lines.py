"""Repeated passages in small texts made up for the tests."""

from __future__ import annotations

import random

from accrual.llm.line_dedup import remove_repeated_chunks


def lines(seed, n):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(k, t, len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")


def test_passages_of_any_length_go_whole(spark):
    texts, rest = [], []
    for n in range(2, 12):
        passage, own = lines(n, n), lines(100 + n, 4)
        texts += ["\n".join(own[:1] + passage + own[1:2]), "\n".join(own[2:3] + passage + own[3:])]
        rest += [texts[-2], "\n".join(own[2:])]
    found = {r.doc_id: r for r in remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [found[k].text for k in range(len(texts))] == rest
    assert [found[k].removed_chunks for k in range(len(texts))] == [0, 1] * 10


def test_blank_lines_and_lines_that_follow_themselves(spark):
    title, one, two, x = lines(7, 4)
    texts = [f"{title}\n\n{one}", f"{title}\n\n{two}", f"{x}\n{x}\n{x}\n{x}\nend", f"new\n\n{title}\n\n{one}\n\n",
             f"{title}\n \n{one}\n", "\n\n", None]
    found = {r.doc_id: r.text for r in remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [found[k] for k in range(7)] == [texts[0], texts[1], f"{x}\n{x}\nend", "new\n\n\n", "", "\n\n", None]


def test_closing_brackets_and_parts_of_two_passages_stay(spark):
    a, b, c = lines(8, 3)
    texts = ["call(one)\n    }\n  }", "call(two)\n    }\n  }", "a\nb", "b\nc", "a\nb\nc",
             f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}"]
    found = [r.text for r in remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == texts[:7] + [c]


def without_repeats(texts, least_words):
    """The rule in plain steps: one text after another, line by line."""
    first, triples, left = {}, set(), []
    for d, text in enumerate(texts):
        given, chunks, last = text.split("\n"), [], None
        for k in range(len(given) - 1):
            pair, triple = tuple(given[k:k + 2]), tuple(given[k - 1:k + 2]) if k else None
            at = first.setdefault(pair, (d, k))
            if at != (d, k):
                if last == k - 1 and triple in triples:
                    chunks[-1].append(k + 1)
                else:
                    chunks.append([k + 1] if last == k - 1 or at == (d, k - 1) else [k, k + 1])
                last = k
            triples.add(triple)
        gone = {k for c in chunks if len(c) > 1 and sum(len(given[k].split()) for k in c) >= least_words for k in c}
        left.append("\n".join(line for k, line in enumerate(given) if k not in gone))
    return left


def test_equals_a_search_line_by_line(spark):
    draw = random.Random(11)
    known = ["}", "one two", "three four five", "a b c d e f", "g h i j k l m n"]
    texts = ["\n".join(draw.choices(known, k=draw.randint(1, 12))) for _ in range(60)]
    texts += ["\n".join(draw.choices(lines(k, 40), k=300)) for k in (1, 1, 2)] + texts[:5]
    docs = documents(spark, texts)
    found = [r.text for r in remove_repeated_chunks(docs.union(docs.limit(9))).distinct().orderBy("doc_id").collect()]
    assert found == without_repeats(texts, 10)


def test_no_rows_null_ids_and_clashing_columns(spark):
    passage = "\n".join(lines(9, 3))
    docs = spark.createDataFrame([(None, passage, 1, "x"), (1, passage, 2, "y"), (2, passage, 3, None)],
                                 "doc_id long, text string, k int, start string")
    found = remove_repeated_chunks(docs)
    assert found.columns == ["doc_id", "text", "k", "start", "removed_chunks"]
    assert {r.k: r.text for r in found.collect()} == {1: passage, 2: passage, 3: ""}
    assert remove_repeated_chunks(docs.limit(0)).count() == 0
