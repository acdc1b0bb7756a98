"""Run one job over a folder of raw tables and store or show its result.

    python -m orderlens click_latency_histogram /data/retail --out /data/reports/latency
    spark-submit --py-files orderlens.zip orderlens/__main__.py delivery_ols /data/retail

JOB is the name of any job in ``orderlens.plans`` (see the README); DATA_DIR
holds the raw Parquet tables. With ``--out`` the result is written there,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import curated, customers, delivery, forum, jobs, latency, line_merge, membership, retail
from orderlens.session import build_session

PLAN_MODULES = (retail, latency, curated, customers, delivery, forum, jobs, line_merge, membership)


def _is_job(fn: object, module) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    return list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules: functions taking (spark, data_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn, module):
                found[name] = fn
    return dict(sorted(found.items()))


def run(spark: SparkSession, job: str, data_dir: str, out: str | None = None, fmt: str = "parquet",
        mode: str = "errorifexists", show: int = 20) -> DataFrame:
    """Run ``job`` on ``data_dir``; write the result to ``out`` or print its first ``show`` rows."""
    registry = available_jobs()
    if job not in registry:
        raise SystemExit(f"unknown job {job!r}; known jobs: {', '.join(registry)}")
    df = registry[job](spark, data_dir)
    if out:
        df.write.mode(mode).format(fmt).save(out)
    else:
        df.show(show, truncate=False)
    return df


def main(argv: Sequence[str] | None = None) -> DataFrame | None:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name; omit with --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master; default: the launcher's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return None
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    spark = build_session(args.master, "orderlens")
    return run(spark, args.job, args.data_dir, args.out, args.format, args.mode, args.show)


if __name__ == "__main__":
    main()
