"""Run one named job from the command line and show or save its result.

    python -m crashflow top_vehicle_makes /data/tables
    python -m crashflow collisions_per_county /data/tables --output /data/reports/per_county
"""

from __future__ import annotations

import argparse

from crashflow.plans import casualties, locations, log, makes, quality, streams
from crashflow.session import build_session

MODULES = (makes, casualties, locations, quality, log, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="crashflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. top_vehicle_makes")
    parser.add_argument("tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args()
    spark = build_session()
    result = find_job(args.job)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
