"""Command line: run one report over a folder of tables and show it or write it as Parquet.

    python -m basketlens --list
    python -m basketlens monthly_kpis /data/retail [--out /data/reports/monthly_kpis] [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect

from basketlens import jobs
from basketlens.session import build_session


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="basketlens", description=__doc__.splitlines()[0])
    p.add_argument("report", nargs="?")
    p.add_argument("data_dir", nargs="?", help="folder with <table>.parquet for the ten retail tables")
    p.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    p.add_argument("--list", action="store_true", help="list the available reports")
    args = p.parse_args(argv)
    if args.list or not args.report:
        for name in available():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.report not in available() or not args.data_dir:
        p.error("give a report from --list and the data folder")
    spark = build_session(args.master)
    df = getattr(jobs, args.report)(spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
