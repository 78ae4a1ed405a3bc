"""Global numbering across ranges agrees with a plain sort."""

import random

from pyspark.sql import functions as F

from accrual.functions.ordering import with_global_position


def test_positions_follow_the_order_across_ranges(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50)) for i in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, k int").repartition(7)
    out = with_global_position(df, [F.col("k").desc(), F.col("id").asc()], "pos", partitions=5)
    got = {r["id"]: r["pos"] for r in out.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}
