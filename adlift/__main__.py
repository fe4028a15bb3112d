"""Command line: run the daily measurement job or one report query.

    spark-submit --py-files adlift.zip adlift/__main__.py daily --raw /data/extracts --out /data/run
    python -m adlift query last_touch_attribution --raw /data/extracts --out /data/lt --format csv

The session comes from ``spark-submit`` (master, resources, and
``spark.checkpoint.dir``, which must name shared storage on a cluster).
"""

from __future__ import annotations

import argparse
import sys

from adlift.operators.quality import InputGateError
from adlift.plans import jobs, reports
from adlift.session import build_session


def _query_names() -> list[str]:
    return sorted(name for name in dir(reports)
                  if not name.startswith("_") and callable(getattr(reports, name))
                  and getattr(getattr(reports, name), "__module__", "") == reports.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adlift", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="gate, load the star schema, run the analyses, write five reports")
    daily.add_argument("--raw", required=True, help="folder with the four raw Parquet extracts")
    daily.add_argument("--out", required=True, help="output folder (star schema and reports)")
    daily.add_argument("--start", default="2024-01-01")
    daily.add_argument("--end", default="2024-12-31")
    query = sub.add_parser("query", help="run one report query and write its result")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--raw", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily":
        try:
            jobs.daily_measurement_run(spark, args.raw, args.out, start=args.start, end=args.end).show()
        except InputGateError as failure:
            print(failure, file=sys.stderr)
            return 2
        return 0
    result = getattr(reports, args.name)(spark, args.raw)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
