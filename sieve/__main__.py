"""Run one job from the command line.

    python -m sieve esg.compliance_report /data/tables --show 20
    python -m sieve register.audit_register /data/tables --out /data/out/audit
    python -m sieve --list

The job is ``<module>.<function>`` under ``sieve.plans``; ``root`` is the
folder holding the input tables. ``--out`` writes the result as Parquet
(replacing it); otherwise ``--show`` rows are printed. Under
``spark-submit`` the submitted session (and its cluster) is used; otherwise a
local session with ``--cores`` threads.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import pkgutil

from pyspark.sql import SparkSession

import sieve.plans
from sieve.session import local_session


def jobs() -> list[str]:
    """Every job in ``sieve.plans``: public functions taking (spark, root)."""
    names = []
    for mod in pkgutil.iter_modules(sieve.plans.__path__):
        module = importlib.import_module(f"sieve.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                names.append(f"{mod.name}.{name}")
    return sorted(names)


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="python -m sieve", description="Run one sieve job.")
    parser.add_argument("job", nargs="?", help="<module>.<function>, for example esg.compliance_report")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--work", help="folder for the job's own tables and stream progress; name it again to resume")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(jobs()))
        return
    module, _, name = args.job.rpartition(".")
    fn = getattr(importlib.import_module(f"sieve.plans.{module}"), name)
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        spark = SparkSession.builder.appName(f"sieve {args.job}").getOrCreate()
    else:
        spark = local_session(args.cores)
    own = [p for p in inspect.signature(fn).parameters if p in ("work", "out_root", "stage_root")]
    if args.work and not own:
        parser.error(f"{args.job} keeps no tables or progress of its own")
    result = fn(spark, args.root, **({own[0]: args.work} if args.work else {}))
    tables = result if isinstance(result, dict) else {"": result}
    for name, df in tables.items():
        if args.out:
            df.write.mode("overwrite").parquet(f"{args.out}/{name}" if name else args.out)
        else:
            if name:
                print(name)
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
