"""Run one job from the command line.

    python -m pricelake <job> <raw_folder> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``python -m pricelake --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricelake.plans import jobs


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "base"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.raw_folder:
        parser.error(f"unknown job {args.job!r} or missing raw folder; see --list")
    from pricelake.session import build_session

    spark = build_session(app=f"pricelake-{args.job}", master=args.master)
    result = found[args.job](spark, args.raw_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
