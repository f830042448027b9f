"""Command line: run the layered pipeline or one published query.

    python -m leavewise pipeline (--tables DIR | --csv FILE) --root DIR --date yyyyMMdd
    python -m leavewise query NAME --tables DIR --out PATH [--format parquet|csv]
    python -m leavewise list
"""

from __future__ import annotations

import argparse
import inspect

from leavewise.operators.cleaning import parse_dates
from leavewise.plans import queries as Q
from leavewise.plans.pipeline import employee_hours_pipeline
from leavewise.session import build_session
from leavewise.sources.tables import csv_scan, leave_records


def published_queries() -> dict:
    """Query functions taking (session, tables folder)."""
    out = {}
    for name, fn in inspect.getmembers(Q, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        helper = name.endswith("_of") or name.startswith("_")
        if fn.__module__ == Q.__name__ and params[:2] == ["spark", "tables_dir"] and not helper:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leavewise")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored outputs and lineage cuts")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pipeline", help="raw records -> bronze, silver, gold report")
    given = p.add_mutually_exclusive_group(required=True)
    given.add_argument("--tables", help="folder that holds leave_records.parquet")
    given.add_argument("--csv", help="CSV file or folder of raw records with a header")
    p.add_argument("--root", required=True)
    p.add_argument("--date", required=True)
    q = sub.add_parser("query", help="run one published query and write its rows")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    sub.add_parser("list", help="list published queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(published_queries().items()):
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {summary}")
        return
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    if args.command == "pipeline":
        raw = parse_dates(csv_scan(spark, args.csv)) if args.csv else leave_records(spark, args.tables)
        gold = employee_hours_pipeline(raw, args.date, args.root)
        print(f"gold rows: {gold.count()}")
    else:
        fn = published_queries()[args.name]
        df = fn(spark, args.tables)
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))


if __name__ == "__main__":
    main()
