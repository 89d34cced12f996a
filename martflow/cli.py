"""Run one job from the command line and write its result as Parquet.

    spark-submit -m martflow.cli revenue_by_month /data/warehouse /data/out/revenue_by_month

or, on a workstation, ``python -m martflow.cli JOB ROOT OUT``.  ROOT is the folder
holding the warehouse tables (``<table>.parquet``); OUT must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from martflow.plans import (approx, catalog_reports, customer_reports, fact_jobs, history_reports,
                            landing_reports, models, pipeline, sales_reports)
from martflow.session import build_session

MODULES = [fact_jobs, sales_reports, customer_reports, history_reports, catalog_reports,
           landing_reports, approx, models, pipeline]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a martflow job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding the warehouse tables")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"martflow-{args.job}")
    jobs()[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
