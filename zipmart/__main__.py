"""Command line: run the warehouse refresh or one named job.

    python -m zipmart run-etl --sources DIR [--database solar_dwh] [--staging DIR] [--on-failure warn|raise]
    python -m zipmart job NAME --sources DIR [--output DIR]

The refresh reloads the four star tables and prints the quality report; a
job writes its result as Parquet to ``--output`` or prints its first rows.
"""

from __future__ import annotations

import argparse
import sys

from zipmart import jobs
from zipmart.plans import warehouse
from zipmart.session import build_session, work_path
from zipmart.sources.tables import read_sources


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zipmart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("run-etl", help="full refresh of the star tables")
    etl.add_argument("--sources", required=True, help="folder with one Parquet table per source")
    etl.add_argument("--database", default="solar_dwh")
    etl.add_argument("--staging", help="folder for the CSV export (default: under the checkpoint directory)")
    etl.add_argument("--on-failure", choices=["warn", "raise"], default="warn")
    job = sub.add_parser("job", help="run one named job")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--output", help="write the result here as Parquet")
    for command in (etl, job):
        command.add_argument("--master", help="Spark master (default: as configured)")
        command.add_argument("--checkpoint-dir", help="shared folder, used when the session has none")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "run-etl":
        result = warehouse.run_etl(
            spark,
            read_sources(spark, args.sources),
            database=args.database,
            staging_dir=args.staging or work_path(spark, "staged"),
            on_failure=args.on_failure,
        )
        for row in result.report + result.key_rules:
            print(row.asDict())
        return 1 if result.failed and args.on_failure == "raise" else 0
    function = getattr(jobs, args.name, None)
    if function is None or args.name.startswith("_"):
        print(f"unknown job {args.name!r}", file=sys.stderr)
        return 2
    result = function(spark, args.sources)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
