"""Run a named query from the command line and store or show its result.

    spark-submit --py-files granary.zip -m granary list
    spark-submit ... -m granary run video_top_per_category --data /warehouse/raw \\
        --out /warehouse/reports/top_per_category --format parquet
    spark-submit ... -m granary run video_category_top_viewed --data ... --param category=Music

``--param name=value`` passes keyword arguments (integers and true/false are
converted). Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from granary.plans.registry import all_queries


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="granary")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding one Parquet dataset per input table")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    run.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --out")
    args = parser.parse_args(argv)

    queries = all_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'granary list'")
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"granary-{args.name}").getOrCreate()
    result = queries[args.name](spark, args.data, **params)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
