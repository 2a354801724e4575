"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files shelfcast.zip -m shelfcast best_baseline_by_retailer /data/tables /out/best
    python -m shelfcast --list

The job names are the functions of ``shelfcast.plans`` and of the streaming
modules' table reports; each takes the session and the tables folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from shelfcast.plans import features, feeds, forecasting, hierarchy, insights, models, profiling, scoring, stress
from shelfcast.session import build_session

MODULES = (features, feeds, forecasting, hierarchy, insights, models, profiling, scoring, stress)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
                    and fn.__annotations__.get("return") in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in available:
        parser.error("give a known job, a tables folder and an output path (see --list)")
    spark = build_session(args.master, f"shelfcast-{args.job}", args.shuffle_partitions)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
