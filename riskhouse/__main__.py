"""Run one query from the command line and print its first rows.

    python -m riskhouse mart_risk_analysis /data/raw
    python -m riskhouse daily_refresh /data/raw --rows 0
"""

from __future__ import annotations

import argparse

from riskhouse import jobs
from riskhouse.session import get_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="riskhouse", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="name of a function in riskhouse.jobs, e.g. warehouse_refresh")
    parser.add_argument("source_dir", help="folder holding the raw input tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (0: run without showing)")
    args = parser.parse_args()
    spark = get_session(f"riskhouse-{args.query}")
    result = getattr(jobs, args.query)(spark, args.source_dir)
    if args.rows:
        result.show(args.rows, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
