"""Run one job from the command line.

    python -m shoplens <job> <root> [--output PATH] [--format parquet|json|csv] [--show N]

``root`` holds the tables as ``<root>/<table>.parquet``.  With ``--output`` the result is
published as a new version folder under PATH; otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens import jobs
from shoplens.model import table_path
from shoplens.session import build_session, shuffle_partitions_for
from shoplens.sources.tables import publish, size_bytes


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a shoplens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="publish the result under this path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int,
                        help="default: sized from the line table (one per 128 MB)")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"shoplens-{args.job}", master=args.master)
    partitions = args.shuffle_partitions or shuffle_partitions_for(
        size_bytes(spark, table_path(args.root, "ticket_lines")))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    result = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        options = {"header": "true"} if args.format == "csv" else {}
        print(publish(result, args.output, fmt=args.format, **options))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
