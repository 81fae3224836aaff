"""The report job as a program: settings in, Parquet report out, exit status.

    python -m orderpay.job --settings settings.yaml

Settings are loaded and checked before a session starts or any file is read.
The job reads the delivered order CSV files and payment JSON Lines files,
writes the names of rejected order files to the place the settings name and
logs how many there are, keeps orders only from accepted files, writes the
sorted report over the output path, shows the first 20 rows and prints one JSON status line:
``{"succeeded": true, "row_count": N, "exit_code": 0}``.  Any error (bad
settings, a missing input path, a failed read or write) gives
``succeeded: false``, a null row count and exit code 1.  Rejected order
files are not errors.  The session is stopped on success and on error.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from orderpay.plans.landing import write_rejected_files
from orderpay.plans.report import ReportRun, report_for_settings, write_report
from orderpay.settings import ReportSettings, SettingsError, load_settings
from orderpay.sources.lines import read_lines
from orderpay.sources.orders_csv import accepted_orders
from orderpay.sources.payments_json import payment_records

log = logging.getLogger("orderpay.job")


def run_report_job(spark: SparkSession, settings: ReportSettings) -> ReportRun:
    """Run the report described by ``settings`` on an existing session."""
    csv = {"sep": settings.orders_sep, "header": settings.orders_header}
    order_lines = read_lines(spark, settings.orders_path, spread=True)
    rejected = write_rejected_files(order_lines, settings.rejected_path, **csv)
    count = rejected.count()
    log.log(logging.WARNING if count else logging.INFO,
            "%d order files rejected; their names are in %s", count, settings.rejected_path)
    orders = accepted_orders(order_lines, provenance=True, rejected=rejected, **csv)
    payments = payment_records(read_lines(spark, settings.payments_path, numbered=False, spread=True),
                               provenance=True, field_names=settings.payment_keys)
    report = report_for_settings(orders, payments, settings)
    return write_report(report, settings.output_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderpay.job", description=__doc__.splitlines()[0])
    parser.add_argument("--settings", required=True, help="YAML or JSON settings file")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    status = {"succeeded": False, "row_count": None, "exit_code": 1}
    try:
        settings = load_settings(args.settings)
    except SettingsError as exc:
        log.error("invalid settings: %s", exc)
        print(json.dumps(status), flush=True)
        return 1
    spark = None
    try:
        spark = SparkSession.builder.appName(settings.app_name).getOrCreate()
        run = run_report_job(spark, settings)
        log.info("report written to %s with %d rows", run.path, run.row_count)
        run.preview.show(20, truncate=False)
        status = {"succeeded": True, "row_count": run.row_count, "exit_code": 0}
    except Exception:
        log.exception("report job failed")
    finally:
        if spark is not None:
            spark.stop()
    print(json.dumps(status), flush=True)
    return status["exit_code"]


if __name__ == "__main__":
    sys.exit(main())
