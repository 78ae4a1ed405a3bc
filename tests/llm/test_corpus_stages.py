"""Stages of the corpus pipeline together, on texts made up for the tests."""

from __future__ import annotations

import random

from accrual.session import materialize
from corpus_pipeline import drop_repeated_lines, keep_one_of_each_group


def test_exact_copies_leave_one_document_and_no_fragments(spark):
    draw = random.Random(5)
    line = lambda: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(12))
    shared = [line(), line()]
    texts = ["\n".join([line() for _ in range(n % 9 + 1)] + shared * (n % 4 == 3) + [line()] * (n % 2))
             for n in range(24)]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in enumerate(texts * 3)], "doc_id long, text string, n_chars long")
    left = materialize(drop_repeated_lines(spark, docs, ""))
    kept = keep_one_of_each_group(spark, left, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(24))
