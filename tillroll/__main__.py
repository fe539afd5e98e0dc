"""Run a named query over a folder of input tables.

    python -m tillroll QUERY TABLE_FOLDER [--output PATH] [--show N]

With ``--output`` the result is written as Parquet; otherwise the first
``--show`` rows are printed.  ``python -m tillroll --list`` names the queries.
"""

from __future__ import annotations

import argparse
import sys

from .catalog import analytics, columns, jobs, models, quality, reports
from .session import build_session

MODULES = (models, columns, quality, reports, jobs, analytics)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def query_names() -> list[str]:
    names = []
    for module in MODULES:
        for name in dir(module):
            if find_query(name) is not None and name not in ("raw_events", "landing_rows", "fee_codes"):
                names.append(name)
    return sorted(set(names))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    fn = find_query(args.query)
    if fn is None or not args.tables:
        parser.error(f"unknown query {args.query!r} or missing table folder")
    spark = build_session(f"tillroll-{args.query}")
    df = fn(spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
