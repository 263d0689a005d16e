"""Run one job over a folder of tables and show or save its result.

    python -m clickweave daily_city_top_videos /data/tables --rows 20
    python -m clickweave access_log_clean /data/tables --output /warehouse/clean_copy
"""

from __future__ import annotations

import argparse
import inspect

from clickweave.plans import access, messages, models, relational, streams
from clickweave.session import build_session

PLAN_MODULES = (access, messages, streams, models, relational)


def jobs() -> dict:
    """Every job of the plan modules: public functions of ``(spark, tables)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m clickweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known), metavar="job", help="job name, e.g. daily_city_top_videos")
    parser.add_argument("tables", help="folder holding the input tables as NAME.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the session's own")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
