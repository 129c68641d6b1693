"""Run one job from the command line and write its result.

    spark-submit --py-files tidemark.zip -m tidemark JOB ROOT OUT
    python -m tidemark JOB ROOT OUT [--master local[8]]

JOB is the name of a ``*_job`` function (for example ``visitor_sessions``
or ``stream_ingest_web_events``), ROOT the folder holding the landed
``<table>.parquet`` inputs, OUT the table folder the result is written to
as a new version (see ``tidemark.sources.versioned``).
"""

from __future__ import annotations

import argparse
import importlib
import sys

from tidemark.session import build_session
from tidemark.sources.versioned import write_version

_MODULES = ["tidemark.plans.web_events", "tidemark.plans.shop_events",
            "tidemark.plans.sessions", "tidemark.plans.members",
            "tidemark.plans.access_log", "tidemark.plans.orders", "tidemark.plans.events",
            "tidemark.plans.documents", "tidemark.plans.checkout",
            "tidemark.plans.recommendations", "tidemark.streaming.web_events",
            "tidemark.streaming.access_log", "tidemark.streaming.events",
            "tidemark.streaming.members", "tidemark.streaming.visitors"]


def find_job(name: str):
    """The ``<name>_job`` function of the plans or streaming modules."""
    for module in _MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. visitor_sessions")
    parser.add_argument("root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("out", help="table folder; the result is added as a new version")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(master=args.master, app_name=f"tidemark-{args.job}")
    path = write_version(job(spark, args.root), args.out)
    print(path)


if __name__ == "__main__":
    main(sys.argv[1:])
