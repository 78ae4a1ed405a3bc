"""Neighbour search through many leaves, against all inner products."""

import numpy as np

from accrual.llm.neighbours import Search, nearest


def test_trees_find_nine_in_ten(spark):
    random = np.random.default_rng(5)
    points = random.standard_normal((3000, 12))
    rows = [(k, v.tolist()) for k, v in enumerate(points)] + [(4000, None), (4001, [0.0] * 12), (4002, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # Most of these queries have another length than the table's vectors, so they find nothing.
    queries = table.where("vec_id % 100 = 0").unionByName(spark.range(50).selectExpr(
        "id + 9000 as vec_id", "array(1.0D, 2.0D) as embedding"))
    found = nearest(queries, table, 10, Search(block=700)).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 3000, 100)) and len(found) == 300
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = points @ points[query]
        assert np.allclose(part["score"], scores[part["vec_id"]]) and part.sort_values("rank")["score"].is_monotonic_decreasing
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(part["vec_id"]))
    assert hits >= 0.9 * len(found)
    assert nearest(queries, table.limit(0)).count() == 0
