"""Command line: run a named query or a job over a folder of tables.

    python -m thermospark query daily_quality /data/tables [--show 20] [--out /data/out/daily_quality]
    python -m thermospark list
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _catalog():
    from thermospark import queries

    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thermospark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("query", help="run one named query")
    run.add_argument("name")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet to this new path instead of showing it")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    catalog = _catalog()
    if args.command == "list":
        print("\n".join(sorted(catalog)))
        return 0
    from pyspark.sql import SparkSession

    from thermospark.session import build_session, configure

    spark = build_session(args.master) if args.master else configure(SparkSession.builder.getOrCreate())
    df = catalog[args.name](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
