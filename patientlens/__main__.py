"""Command line for the batch jobs (``python -m patientlens`` or ``spark-submit``).

    python -m patientlens detect --intake PATH --results PATH [--csv PATH] [--jdbc-url URL]
    python -m patientlens load --data DIR --source-namespace NAME --warehouse-namespace NAME
    python -m patientlens run NAME --data DIR --output PATH

On a cluster, pass this file to ``spark-submit`` with the package on the
Python path (``--py-files``) and the same arguments.

``run`` executes any job of ``patientlens.queries`` over a data folder and
stores its result as Parquet at ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from patientlens import queries
from patientlens.plans import detection, loads
from patientlens.session import build_session
from patientlens.sources.intake import read_intake


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patientlens")
    jobs = parser.add_subparsers(dest="job", required=True)

    detect = jobs.add_parser("detect", help="intake to anomaly results, CSV export and database copy")
    detect.add_argument("--intake", required=True, help="intake table (Parquet, or CSV with --csv-intake)")
    detect.add_argument("--csv-intake", action="store_true")
    detect.add_argument("--results", required=True, help="location of the results table")
    detect.add_argument("--csv", help="folder for the CSV export")
    detect.add_argument("--jdbc-url")
    detect.add_argument("--jdbc-table", default="SparkAnomalyResults")
    detect.add_argument("--k", type=float, default=2.0, help="sigma multiplier of rules 5 and 7")

    load = jobs.add_parser("load", help="normalised tables, then the star schema")
    load.add_argument("--data", required=True, help="folder holding patient_records.parquet")
    load.add_argument("--source-namespace", required=True)
    load.add_argument("--warehouse-namespace", required=True)
    load.add_argument("--source-location")
    load.add_argument("--warehouse-location")

    run = jobs.add_parser("run", help="any job of patientlens.queries over a data folder")
    run.add_argument("name")
    run.add_argument("--data", required=True)
    run.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"patientlens-{args.job}")
    if args.job == "detect":
        run = detection.run_anomaly_detection(
            spark, args.intake, args.results, csv_path=args.csv, jdbc_url=args.jdbc_url,
            jdbc_table=args.jdbc_table, intake_format="csv" if args.csv_intake else "parquet",
            k=args.k)
        run.profile["rule_hit_counts"].show(truncate=False)
    elif args.job == "load":
        loads.source_schema_load(read_intake(spark, args.data), args.source_namespace,
                                 args.source_location).show()
        loads.star_schema_load(spark, args.source_namespace, args.warehouse_namespace,
                               args.warehouse_location).show()
    else:
        job = getattr(queries, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job {args.name}", file=sys.stderr)
            return 2
        job(spark, args.data).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
