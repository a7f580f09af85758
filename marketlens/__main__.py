"""Run any report or job from the command line (or through spark-submit).

    python -m marketlens annual_returns --data /lake --out /shared/out/annual_returns
    spark-submit marketlens/__main__.py insights_job --data /lake --stage-root /shared/stages/2024-06-30

A report's result is written to ``--out`` (Parquet by default, or CSV with
``--format csv``, as one file with ``--single-file``) or, without ``--out``, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens.plans import jobs, reports
from marketlens.session import build_session
from marketlens.sources.stages import write_csv, write_stage


def _catalogue() -> dict:
    names = {}
    for module in (reports, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                names[name] = fn
    return names


def main(argv: list[str] | None = None) -> int:
    catalogue = _catalogue()
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(catalogue), help="report or job to run")
    parser.add_argument("--data", required=True, help="folder holding adjusted_prices, fundamentals, securities")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--single-file", action="store_true", help="write CSV as one file, by one task")
    parser.add_argument("--replace", action="store_true", help="replace an existing output")
    parser.add_argument("--stage-root", help="stage folder for the staged jobs")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = catalogue[args.name]
    kwargs = {}
    if args.stage_root and "stage_root" in inspect.signature(fn).parameters:
        kwargs["stage_root"] = args.stage_root
    result = fn(spark, args.data, **kwargs)
    if isinstance(result, tuple):
        result = result[-1]
    if args.out:
        if args.format == "csv":
            write_csv(result.repartition(1) if args.single_file else result, args.out, replace=args.replace)
        else:
            write_stage(result, args.out, replace=args.replace)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
