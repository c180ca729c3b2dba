"""Run one job over a folder of landed tables and write its result.

    python -m shrinkscope benchmark_by_location /data/stocktake /out/benchmark
    python -m shrinkscope --list

The result is written as Parquet (or CSV / JSON with ``--format``) to the
output folder, replacing what was there.
"""

from __future__ import annotations

import argparse
import sys

from shrinkscope.plans import briefings, follow_up, reports, uploads, views

MODULES = (reports, uploads, follow_up, views, briefings)
HELPERS = {"enriched_lines", "enriched_lines_shared", "export_layout"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            job = getattr(module, name)
            if (not name.startswith("_") and callable(job) and name not in HELPERS
                    and getattr(job, "__module__", "") == module.__name__):
                found[name] = job
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shrinkscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.base_dir and args.out_dir) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2
    from shrinkscope.session import build_session

    spark = build_session(app_name=f"shrinkscope-{args.job}", master=args.master)
    result = available[args.job](spark, args.base_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.out_dir)
    else:
        getattr(writer, args.format)(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
