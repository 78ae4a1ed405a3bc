"""The command-line runner lists queries and writes a result."""

import os

from accrual.__main__ import main, named_queries


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "income_report" in listed and "stream_ingest_topups" in listed
    assert set(listed) == set(named_queries())


def test_writes_a_query_result(spark, small, tmp_path):
    out = str(tmp_path / "report")
    assert main(["income_report", small, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.isdir(out)
