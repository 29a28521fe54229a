"""Command line for the scheduled jobs.

    python -m baobab full-build   --source DIR --warehouse DIR [--format csv] [--ignore-errors]
    python -m baobab incremental  --source DIR --warehouse DIR [--run-id ID] [--as-of TIME] [--ignore-errors]
    python -m baobab snapshots    --source DIR --warehouse DIR [--as-of TIME]
    python -m baobab vault-load   --source DIR --warehouse DIR [--as-of TIME]
    python -m baobab graph        --source DIR --warehouse DIR
    python -m baobab drift        --source DIR --warehouse DIR
    python -m baobab repair       --source DIR --warehouse DIR
    python -m baobab land         --source DIR --warehouse DIR [--format csv]

``--source`` holds one file per raw extract; the warehouse folder keeps every
table as committed versions. Changes are dated ``--as-of``, by default now. The
full build and the daily run (``incremental``) print their row counts and then
exit with status 2 if a check other than freshness fails at error level, unless
``--ignore-errors`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="baobab")
    parser.add_argument("job", choices=["full-build", "incremental", "snapshots", "vault-load", "graph", "drift", "repair", "land"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--run-id", default="next")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None)
    parser.add_argument("--ignore-errors", action="store_true")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from baobab.plans import drift, graph_refresh, history_jobs, jobs, vault_history
    from baobab.plans.quality_suite import QualityGateError
    from baobab.sources.warehouse import Warehouse

    # Order times carry no zone; UTC has no hour that daylight saving skips.
    spark = SparkSession.builder.appName(f"baobab-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    wh = Warehouse(spark, args.warehouse)
    as_of = args.as_of or dt.datetime.now().replace(microsecond=0)
    run = {
        "full-build": lambda: jobs.daily_full_build(spark, args.source, wh, fail_on_error=not args.ignore_errors, fmt=args.format),
        "incremental": lambda: jobs.daily_incremental_run(spark, args.source, wh, now=as_of, run_id=args.run_id, fail_on_error=not args.ignore_errors),
        "snapshots": lambda: history_jobs.snapshot_run(spark, args.source, wh, now=as_of, as_of=as_of),
        "vault-load": lambda: vault_history.load_next_extract(spark, args.source, wh, as_of),
        "graph": lambda: graph_refresh.graph_refresh(spark, args.source, warehouse=wh),
        "repair": lambda: drift.sales_fact_repair(spark, args.source, wh),
        "drift": lambda: drift.incremental_drift_audit(spark, args.source, wh),
        "land": lambda: jobs.land_raw_extracts(spark, args.source, wh, fmt=args.format),
    }[args.job]
    failure = None
    try:
        out = run()
    except QualityGateError as exc:
        failure, out = exc, exc.row_counts
    for row in out.toLocalIterator():
        print("\t".join(str(v) for v in row))
    if failure:
        print(f"quality gate failed: {failure}", file=sys.stderr)
    return 2 if failure else 0


if __name__ == "__main__":
    sys.exit(main())
