"""Run one named query or job over a data folder.

    python -m shelfstream daily_shop_report /data/catalogue --show 20
    python -m shelfstream daily_sales /data/catalogue --output /data/out/daily_sales --format parquet
    python -m shelfstream --list
"""

from __future__ import annotations

import argparse
import inspect

from shelfstream.plans import jobs, queries
from shelfstream.session import cluster_session, local_session


def named() -> dict:
    """Every function of the query and job modules that takes ``(spark, data_dir)``."""
    out = {}
    for module in (queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfstream", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query or job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--list", action="store_true", help="list the available names")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--local", default=None, help="run in local mode with this many cores (default: the submitted cluster)")
    args = parser.parse_args(argv)
    table = named()
    if args.list or not args.query:
        print("\n".join(sorted(table)))
        return
    if args.query not in table or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir")
    spark = local_session(args.local) if args.local else cluster_session()
    df = table[args.query](spark, args.data_dir)
    if args.output:
        df.write.mode("overwrite").format(args.format).save(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
