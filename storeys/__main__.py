"""Command-line runner: ``python -m storeys <job> <path> [--out DIR] [--format parquet|csv]``.

Runs one named job over the tables under ``path`` and writes its result to
``--out`` (or shows the first rows when no output is given).  ``--list``
prints the jobs.  ``--building``, ``--stage`` and ``--version`` narrow any job.
"""

from __future__ import annotations

import argparse
import inspect
from typing import get_type_hints

from pyspark.sql import DataFrame

from storeys.plans import bundles, catalog, changes, norms, premises, sales, snapshots, volumes
from storeys.plans.choice import ChosenTables
from storeys.session import local_session, tune
from storeys.sources import Tables

MODULES = (catalog, premises, sales, volumes, changes, snapshots, norms, bundles)


def jobs() -> dict[str, object]:
    """Every public job of the plan modules: functions that take (spark, path, ...)
    and return a DataFrame."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns = get_type_hints(fn).get("return")
            if named == ["spark", "path"] and rest_optional and returns is DataFrame:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, then write or show its result."""
    parser = argparse.ArgumentParser(prog="storeys", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("path", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="local[N] for a local run; omit on a cluster")
    parser.add_argument("--building", action="append", help="only this building id; may be repeated")
    parser.add_argument("--stage", action="append", help="only this design stage title; may be repeated")
    parser.add_argument("--version", type=int, help="version index of the premises models; the newest if omitted")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.path:
        parser.error(f"unknown job or missing path; jobs: {', '.join(sorted(available))}")
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        from pyspark.sql import SparkSession
        spark = tune(SparkSession.builder.appName(f"storeys-{args.job}").getOrCreate())
    df = available[args.job](spark, ChosenTables(Tables(spark, args.path), args.building, args.stage, args.version))
    if args.out:
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("sep", ";")
        writer.save(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
