"""Run one named query over a folder of tables.

    python -m accrual income_report /data/billing --out /data/reports/income_report
    python -m accrual transaction_stats /data/billing --show 1
    python -m accrual --list

With ``--out`` the result is written as Parquet (overwriting that folder);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from accrual.plans import admin, income, intake, posting, transactions
from accrual.session import build_session
from accrual.streaming import jobs as streams


def named_queries() -> dict:
    """Every function of the plan modules that takes (spark, folder, ...)."""
    found = {}
    for module in (income, transactions, posting, admin, intake, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m accrual", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query or missing folder: {args.query}")
    spark = build_session(args.master)
    result = queries[args.query](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
