"""Probable double top-ups, on transactions made up for the test."""

import datetime as dt

from accrual.operators.feeds import probable_double_topups


def test_each_names_the_nearest_alike_one_before_it(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, "A", " Shop.example", "Renewal", 0), (2, "A", "shop.example ", "Renewal", 1), (3, "A", "SHOP.example", "Renewal", 25),
            (4, "A", "shop.example", "Renewal", 50), (5, "A", "shop.example", None, 1), (6, "A", "shop.example", None, 1),
            (7, "B", "shop.example", "Renewal", 1), (8, "A", " ", "Renewal", 1), (9, "A", None, "Renewal", 1), (10, "A", " ", "Renewal", 1)]
    txns = spark.createDataFrame([(k, f"R{k}", r, d, t, at + dt.timedelta(hours=h)) for k, r, d, t, h in rows],
                                 "id long, source_ref string, registrar_id string, domain_name string, "
                                 "transaction_type string, top_up_date timestamp_ntz").selectExpr("*", "9.99BD as amount")
    found = {r.id: (r.earlier_id, r.earlier_ref) for r in probable_double_topups(txns).collect()}
    assert found == {2: (1, "R1"), 3: (2, "R2"), 6: (5, "R5")}
    assert probable_double_topups(txns.limit(0)).count() == 0
