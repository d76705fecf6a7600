"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m``.

Examples::

    spark-submit workforce_reports/plans/cli.py reports --tables /data/extracts --output /data/reports
    python -m workforce_reports.plans.cli reports-from-csv --calls /in/calls_raw_*.csv \\
        --sales /in/sales_raw_*.csv --output /data/reports
    python -m workforce_reports.plans.cli validate --tables /data/extracts --output /data/validated
    python -m workforce_reports.plans.cli load-calls --tables /data/extracts --target /data/calls_load

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever the launcher configures.
A failed fatal gate exits with status 2.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT
from workforce_reports.operators.gates import GateFailed
from workforce_reports.plans import jobs
from workforce_reports.sources.extracts import CALLS_TABLE, SALES_TABLE, read_calls, read_sales


def _report_options(p: argparse.ArgumentParser) -> None:
    p.add_argument("--top-area", default="IT", help="department of the top-sellers report")
    p.add_argument("--top-n", type=int, default=100, help="rows in the top-sellers report")
    p.add_argument("--address-area", default="Marketing", help="department of the address list")
    p.add_argument("--top-k", type=int, default=3, help="ranks kept in the top-performers report")
    p.add_argument("--single-file", action="store_true", help="write each report as one file")


def _options(args: argparse.Namespace) -> dict:
    return {"top_area": args.top_area, "top_n": args.top_n, "address_area": args.address_area, "top_k": args.top_k, "single_file": args.single_file}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="workforce_reports")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("reports", help="validate the extract tables and write the four reports")
    r.add_argument("--tables", required=True)
    r.add_argument("--output", required=True)
    _report_options(r)
    c = sub.add_parser("reports-from-csv", help="the report job from delivered CSV files")
    c.add_argument("--calls", required=True, nargs="+")
    c.add_argument("--sales", required=True, nargs="+")
    c.add_argument("--output", required=True)
    _report_options(c)
    v = sub.add_parser("validate", help="split both extracts into clean and quarantine tables")
    v.add_argument("--tables", required=True)
    v.add_argument("--output", required=True)
    lc = sub.add_parser("load-calls", help="load new calls files into clean and quarantine tables")
    lc.add_argument("--tables", required=True)
    lc.add_argument("--target", required=True)
    lc.add_argument("--up-to", help="last file name to load, to load a backlog in steps")
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"workforce_reports {args.command}").getOrCreate()
    try:
        if args.command == "reports":
            out = jobs.run_reports(
                spark, read_calls(spark, args.tables), read_sales(spark, args.tables), args.output,
                calls_label=CALLS_TABLE, sales_label=SALES_TABLE,
                **_options(args),
            )
        elif args.command == "reports-from-csv":
            out = jobs.run_reports_from_csv(spark, args.calls, args.sales, args.output, **_options(args))
        elif args.command == "validate":
            root, keep = args.output.rstrip("/"), ("source_file", "extracted_at")
            calls = jobs.validate_job(spark, read_calls(spark, args.tables), CALLS_CONTRACT, f"{root}/calls", CALLS_TABLE, keep)
            sales = jobs.validate_job(spark, read_sales(spark, args.tables), SALES_CONTRACT, f"{root}/sales", SALES_TABLE, keep)
            out = calls.unionByName(sales)
        else:
            calls = read_calls(spark, args.tables)
            if args.up_to:
                calls = calls.where(calls["source_file"] <= args.up_to)
            out = jobs.load_incrementally(spark, calls, CALLS_CONTRACT, args.target)
        out.show(truncate=False)
    except GateFailed as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
