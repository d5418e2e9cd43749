"""Command line: run the whole flow on a lake, or one job over a bronze folder.

    python -m strata flow --lake-root ROOT [--landing-root DIR] [--datasets sales,stores,...]
    python -m strata load DATASET --lake-root ROOT --landing-root DIR
    python -m strata dimensions --lake-root ROOT
    python -m strata job NAME --bronze-root DIR --output DIR
    python -m strata list
"""

from __future__ import annotations

import argparse
import importlib

from strata.session import build_session

JOB_MODULES = ("strata.jobs.layers", "strata.jobs.reports", "strata.jobs.loads", "strata.jobs.history", "strata.jobs.models")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            fn = getattr(module, attr)
            if callable(fn) and not attr.startswith("_") and getattr(fn, "__module__", "") == name:
                jobs[attr] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    flow_p = sub.add_parser("flow", help="landing files to the gold star schema")
    flow_p.add_argument("--lake-root", required=True)
    flow_p.add_argument("--landing-root")
    flow_p.add_argument("--datasets", default="category,stores,products,sales,warranty")
    flow_p.add_argument("--now", default=None, help="load time, UTC; the current time by default")
    load_p = sub.add_parser("load", help="one dataset's new landing files to its silver table")
    load_p.add_argument("dataset", nargs="?", default="products")
    load_p.add_argument("--lake-root", required=True)
    load_p.add_argument("--landing-root", required=True)
    dims_p = sub.add_parser("dimensions", help="stream new bronze rows into three dimensions")
    dims_p.add_argument("--lake-root", required=True)
    job_p = sub.add_parser("job", help="run one job and write its result as Parquet")
    job_p.add_argument("name")
    job_p.add_argument("--bronze-root", required=True)
    job_p.add_argument("--output", required=True)
    sub.add_parser("list", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return
    spark = build_session()
    if args.command == "flow":
        from strata.plans.flow import run_flow
        from strata.sources.tables import Lake

        counts = run_flow(
            spark,
            Lake(spark, args.lake_root),
            args.landing_root,
            [d for d in args.datasets.split(",") if d],
            args.now,
            mount_root=None,
        )
        counts.show(truncate=False)
    elif args.command == "load":
        from strata.plans.flow import load_dataset
        from strata.sources.tables import Lake

        load_dataset(spark, Lake(spark, args.lake_root), args.landing_root, args.dataset)
    elif args.command == "dimensions":
        from strata.plans.flow import bronze_root
        from strata.sources.tables import Lake
        from strata.streaming.dimensions import update_dimensions

        lake = Lake(spark, args.lake_root)
        update_dimensions(spark, lake, bronze_root(lake))
    else:
        available_jobs()[args.name](spark, args.bronze_root).write.mode("overwrite").parquet(
            args.output
        )


if __name__ == "__main__":
    main()
