"""Run one job over a folder of Parquet tables and write its result.

    spark-submit --py-files ledgerframe.zip ledgerframe/__main__.py <job> <tables_dir> <output_path>
    python -m ledgerframe <job> <tables_dir> <output_path>

The job is any public function of the ``ledgerframe.plans`` modules, for
example ``transfer_replay_balances`` or ``holder_change_merge``. The result is
written as Parquet; ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerframe.plans import access, accounts, activity, books, customers, employees, holders, landed, loans, log, squads, streams

MODULES = [holders, accounts, books, access, activity, customers, landed, employees, loans, squads, streams, log]


def jobs() -> dict:
    found = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerframe-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
