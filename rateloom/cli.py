"""Command line: run one job on an input folder.

    python -m rateloom JOB INPUT_DIR [--out PATH] [--master local[*]] [--show N]

The result is written as Parquet to ``--out`` when given, else its first
rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from rateloom.plans import catalogue, exploration, feed, ingest, modelling, recommendation, snapshots, splits
from rateloom.streaming import jobs as stream_jobs

MODULES = [splits, exploration, modelling, feed, catalogue, ingest, recommendation, snapshots, stream_jobs]


def job_table() -> dict:
    """Every public job function of the job modules, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (code is not None and not name.startswith("_") and fn.__module__ == module.__name__
                    and code.co_varnames[:2] == ("spark", "base_dir")
                    and fn.__annotations__.get("return") in ("DataFrame", DataFrame)):
                out[name] = fn
    return out


def main(argv=None) -> None:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="rateloom", description="Run a ratings job on an input folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input_dir")
    parser.add_argument("--out")
    parser.add_argument("--work-dir", help="folder in which a streaming or ingest job keeps its progress")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from rateloom.session import build_session
    spark = build_session(args.master)
    job = jobs[args.job]
    if args.work_dir and "work_dir" not in job.__code__.co_varnames[:job.__code__.co_argcount]:
        parser.error(f"{args.job} keeps no progress")
    result = job(spark, args.input_dir, *([args.work_dir] if args.work_dir else []))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
