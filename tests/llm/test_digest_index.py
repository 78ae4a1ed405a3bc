"""The first batch that meets an index of text digests."""

from __future__ import annotations

import uuid

from accrual.llm import exact_dedup


def test_first_batch_is_compared_with_the_index_too(spark, monkeypatch):
    compared, index = [], f"digests_{uuid.uuid4().hex}"
    unknown = exact_dedup.unknown
    monkeypatch.setattr(exact_dedup, "unknown", lambda groups, known: compared.append(known.count()) or unknown(groups, known))
    docs = spark.createDataFrame([(1, "a"), (2, "a "), (3, "b")], "doc_id long, text string")
    for _ in range(2):
        assert {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(docs, index).collect()} == {1: 2, 2: 2, 3: 3}
    assert compared == [0, 2]
    spark.sql(f"DROP TABLE {index}")
