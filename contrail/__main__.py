"""Run one report over a folder of tables and write it as Parquet.

Usage::

    python -m contrail list
    python -m contrail <report> <tables_dir> <output_dir>

A report is any ``run_<report>(spark, tables_dir)`` function of the plan and
streaming modules.
"""

from __future__ import annotations

import sys

from contrail.plans import (checks, disruptions, estimates, gold, incremental, jobs, learning, network, planning, reports,
                            revisions, silver)
from contrail.streaming import flights as streams

MODULES = [silver, gold, reports, planning, disruptions, checks, jobs, incremental, revisions, network, estimates, learning, streams]


def available() -> dict:
    """Report name -> runner: the ``run_`` functions each module defines itself."""
    out = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                out[attr.removeprefix("run_")] = fn
    return out


def main(argv: list[str]) -> int:
    runners = available()
    if not argv or argv[0] == "list":
        print("\n".join(sorted(runners)))
        return 0
    if len(argv) != 3 or argv[0] not in runners:
        print(__doc__, file=sys.stderr)
        return 2
    from contrail.session import build_session

    name, tables_dir, output = argv
    spark = build_session(f"contrail-{name}")
    runners[name](spark, tables_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
