"""Run one report from the command line (or with ``spark-submit``) and write its result.

    python -m marquee tax_return /data/sales --start 2024-12-01 --end 2024-12-31 --out /reports/t --format csv
    python -m marquee legacy_daily_settlement /data/sales --event 101 --out /reports/s
    python -m marquee tax_return /data/chain --every-site --switch include_flat_price --out /reports/all

``--list`` prints the available reports. Without ``--out`` the first rows are
shown. Under ``spark-submit`` (with the package shipped by ``--py-files``)
``main()`` uses the submitted session's master and settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee import jobs, sites
from marquee.period import Period
from marquee.session import build_session
from marquee.sources import layout, sinks


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the report and write or show it."""
    parser = argparse.ArgumentParser(prog="marquee", description="Run one box-office report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the sales tables")
    parser.add_argument("--start", help="first day of the period, month or day (reports that take one)")
    parser.add_argument("--end", help="last day of the period")
    parser.add_argument("--film", help="film code to report on (reports that take one)")
    parser.add_argument("--event", type=int, help="film event to report on (reports that take one)")
    parser.add_argument("--site", help="run on one cinema's site=<name> partition of the tables")
    parser.add_argument("--every-site", action="store_true", help="run on each cinema's partition and write them all under --out")
    parser.add_argument("--switch", action="append", default=[], metavar="NAME", help="turn on an option such as include_flat_price")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument(
        "--prepare-layout",
        metavar="LAYOUT_DIR",
        help="write a bucketed copy of the folder's ticket-sized tables under LAYOUT_DIR and exit",
    )
    parser.add_argument("--buckets", type=int, default=256, help="buckets of the prepared layout")
    parser.add_argument("--layout", help="read the ticket-sized tables from a prepared LAYOUT_DIR")
    args = parser.parse_args(argv)

    reports = available()
    if args.prepare_layout:
        if not args.folder and args.report:
            args.folder = args.report
        spark = build_session(app_name="marquee-layout")
        folder = layout.folder_for(spark, args.prepare_layout, args.folder, args.buckets)
        layout.prepare(spark, args.folder, folder, args.buckets)
        print(folder)
        return 0
    if args.list or not args.report:
        for name, fn in sorted(reports.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.report not in reports:
        parser.error(f"unknown report {args.report!r}; see --list")
    if not args.folder:
        parser.error("the folder of sales tables is required")

    job = reports[args.report]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.start or args.end:
        taken = next((name for name in ("period", "month", "day", "months") if name in params), None)
        if taken is None:
            parser.error(f"{args.report} takes no period")
        period = Period.of(args.start or args.end, args.end or args.start)
        if taken in ("month", "months"):
            whole = Period.month(period.start.year, period.start.month)
            if period not in (whole, Period.of(str(period.start), str(period.start))):
                parser.error(f"{args.report} takes one month: give its first and last day, or any one day of it")
            period = whole
        kwargs[taken] = [period] if taken == "months" else period
    if args.film is not None:
        if "film_code" not in params:
            parser.error(f"{args.report} takes no film code")
        kwargs["film_code"] = args.film
    if args.event is not None:
        if "event_id" not in params:
            parser.error(f"{args.report} takes no film event")
        kwargs["event_id"] = args.event

    for name in args.switch:
        if name not in params or not isinstance(params[name].default, bool):
            parser.error(f"{args.report} has no switch {name}")
        kwargs[name] = True
    if args.every_site and (not args.out or args.site or args.format != "parquet"):
        parser.error("--every-site writes Parquet to --out and takes no --site")

    spark = build_session(app_name=f"marquee-{args.report}")
    if args.site:
        spark.conf.set(jobs.SITE_CONF, args.site)
    if args.layout:
        spark.conf.set(layout.LAYOUT_CONF, args.layout)
    if args.every_site:
        sites.run_every_site(spark, args.folder, lambda own, folder: job(own, folder, **kwargs), args.out)
        print(args.out)
        return 0
    result = job(spark, args.folder, **kwargs)
    if args.out:
        sinks.write_table(result, args.out, fmt=args.format)
        print(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
