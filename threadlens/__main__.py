"""Run one job from the command line.

    python -m threadlens --list
    python -m threadlens build_dataset /data/forum --out /data/out/dataset
    python -m threadlens network_features /data/forum --show 20

The input folder holds the raw tables (one Parquet table per name). The result is
written as Parquet to ``--out`` (replacing it), or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from threadlens.plans import dataset, history, ingest, maintenance, models, text, threads

MODULES = [ingest, threads, history, text, dataset, models, maintenance]


def jobs() -> dict:
    """Every job taking (spark, input folder): public functions of the plan modules with
    exactly those two required parameters that return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns = inspect.signature(fn).return_annotation
            if [p.name for p in required] == ["spark", "base"] and returns == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in registry or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    from threadlens.session import build_session
    spark = build_session(f"threadlens-{args.job}")
    result = registry[args.job](spark, args.input)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
