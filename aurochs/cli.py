"""Command line: run one named job over a folder of tables.

    python -m aurochs.cli author_top_terms /data/tables --show 20
    python -m aurochs.cli weblog_client_errors_per_ip /data/tables --out /data/out/errors

With ``--out``, jobs that define their own output format (key TAB value
files, CSV, text) write it there; every other job writes its result as
parquet.
"""

from __future__ import annotations

import argparse
import inspect

from aurochs.plans import (arrays, flights, graph, pages, pos, prices, sketches, streams, text,
                           weblogs)
from aurochs.session import build_session

PLAN_MODULES = [weblogs, text, pos, flights, graph, sketches, prices, arrays, pages, streams]


def jobs() -> dict:
    """Public ``job(spark, data_dir)`` functions of the plan modules."""
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one aurochs job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    fn = registry[args.job]
    spark = build_session(app=f"aurochs-{args.job}", master=args.master)
    if args.out and "out" in inspect.signature(fn).parameters:
        result = fn(spark, args.data_dir, out=args.out)
    else:
        result = fn(spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
