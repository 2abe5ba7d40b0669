"""Command line: ``python -m funnelkit <job> <input folder> [--show N] [--out PATH]``.

Runs one job over the raw tables in the input folder and shows its first
rows, or writes the whole result as Parquet to ``--out``. ``dashboard_report``
also takes the dashboard's controls, for example ``--product Team --city
Dallas --start 2024-01-01 --axis event --grain week``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from funnelkit.config import ReportParams


def add_controls(parser: argparse.ArgumentParser) -> None:
    """Options for the dashboard's controls; those not given keep their defaults."""
    group = parser.add_argument_group("controls of dashboard_report")
    add = lambda *names, **how: group.add_argument(*names, default=argparse.SUPPRESS, **how)
    day = dt.date.fromisoformat
    add("--as-of", type=day, help="the day to report on; today by default")
    add("--start", type=day, help="first day; a year before --as-of by default")
    add("--end", type=day, help="last day; the day before --as-of by default")
    add("--product", dest="products", action="append", help="may be repeated; all by default")
    add("--city", dest="cities", action="append", help="may be repeated; all by default")
    add("--axis", choices=["cohort", "event"], help="date rows by lead creation (default) or by event")
    add("--grain", choices=["week", "month", "quarter"])
    add("--to-date", action="store_true", help="keep each period only up to the day reached on --as-of")
    add("--attribution", choices=["blended", "explicit"])
    add("--tours", choices=["scheduled", "created"])


def controls(args: argparse.Namespace) -> ReportParams | None:
    """The dashboard's controls as given on the command line, or None without any."""
    given = {k: v for k, v in vars(args).items() if k in ReportParams.__dataclass_fields__}
    if not given:
        return None
    given |= {k: tuple(given[k]) for k in ("products", "cities") if k in given}
    return ReportParams.for_past_year(**{"axis": "cohort", **given})


def main(argv: list[str] | None = None) -> int:
    from funnelkit.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="funnelkit")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    add_controls(parser)
    args = parser.parse_args(argv)
    params = controls(args)
    if args.job == "dashboard_report":
        job = lambda spark, root: JOBS[args.job](spark, root, params or ReportParams.for_past_year(axis="cohort"))
    elif params:
        parser.error(f"{args.job} takes no controls")
    else:
        job = JOBS[args.job]
    spark = SparkSession.builder.appName(f"funnelkit {args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
