"""Command line: run a load or a report on a Spark session.

  python -m starloom full-load       --input DIR --warehouse DIR
  python -m starloom incremental-load --input DIR --warehouse DIR
  python -m starloom reload-facts    --input DIR --warehouse DIR
  python -m starloom load-delivery   --input DIR --warehouse DIR
  python -m starloom replace-delivery --input DIR --warehouse DIR
  python -m starloom backfill        --input DIR --warehouse DIR [--stop-after N]
  python -m starloom validate        --input DIR
  python -m starloom report NAME     --input DIR [--output DIR]

``--input`` is a folder holding invoice_lines.parquet, or a folder of CSV exports with
``--csv``.  Run it with spark-submit to use a cluster; ``spark.checkpoint.dir`` must name
a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import report_jobs, warehouse_jobs
from starloom.plans.backfill import monthly_backfill
from starloom.plans.delivery import load_delivery, replace_delivery
from starloom.plans.inputs import invoice_lines
from starloom.plans.warehouse import full_load, incremental_load, reload_facts

LOADS = {"full-load": full_load, "incremental-load": incremental_load, "reload-facts": reload_facts,
         "load-delivery": load_delivery, "replace-delivery": replace_delivery}


def _lines(spark: SparkSession, args) -> DataFrame:
    if args.csv:
        from starloom.sources.csv_exports import read_invoice_csv, with_source_order

        return with_source_order(read_invoice_csv(spark, args.input))
    return invoice_lines(spark, args.input)


def _report(name: str):
    job = getattr(report_jobs, name, None) or getattr(warehouse_jobs, name, None)
    if job is None or name.startswith("_"):
        raise SystemExit(f"unknown report: {name}")
    return job


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=sorted([*LOADS, "backfill", "validate", "report"]))
    parser.add_argument("name", nargs="?", help="report name (for the report command)")
    parser.add_argument("--input", required=True)
    parser.add_argument("--warehouse")
    parser.add_argument("--output", help="write the report as Parquet here instead of printing it")
    parser.add_argument("--csv", action="store_true", help="--input holds CSV exports")
    parser.add_argument("--stop-after", type=int, default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starloom {args.command}").getOrCreate()
    if args.command in LOADS or args.command == "backfill":
        if not args.warehouse:
            parser.error("--warehouse is required")
        lines = _lines(spark, args)
        if args.command == "backfill":
            result = monthly_backfill(spark, lines, args.warehouse, stop_after=args.stop_after)
        else:
            result = LOADS[args.command](spark, lines, args.warehouse)
    elif args.command == "validate":
        from starloom.operators.quality import validate_raw_lines

        result = validate_raw_lines(_lines(spark, args))
    else:
        if not args.name:
            parser.error("report needs a name")
        result = _report(args.name)(spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
