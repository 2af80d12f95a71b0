"""Command line: list the jobs, or run one over a folder of tables.

    python -m fleetpulse list
    python -m fleetpulse run hourly_fleet_summary /data/fleet --show 20
    python -m fleetpulse run vehicle_daily_report /data/fleet --out /data/reports/daily

    python -m fleetpulse run live_status /data/fleet --set now=2026-03-04T12:00:00Z
    python -m fleetpulse ingest /data/telemetry --kafka broker:9092 --checkpoint /chk/telemetry

``--out`` writes the result as Parquet to a path that must not exist yet.
``ingest`` runs until it is stopped, and ends when one of its sinks fails.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from fleetpulse.plans import analytics, dashboards, ingest, streams
from fleetpulse.session import build_session
from fleetpulse.sources.streams import await_all, await_any, read_file_stream, read_kafka
from fleetpulse.sources.tables import SCHEMAS
from fleetpulse.streaming.ingest import start_telemetry_ingest

MODULES = (dashboards, analytics, ingest, streams)


def jobs() -> dict:
    """Every job function ``(spark, source_dir, ...)`` of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def summary(fn) -> str:
    """First sentence of the job's or its operator's description."""
    doc = fn.__doc__
    if not doc:
        for module_name in ("dashboards", "recent", "motion", "alerts", "rollups", "registry",
                            "quality", "routing", "records", "areas", "device_reports"):
            module = sys.modules.get(f"fleetpulse.operators.{module_name}")
            op = getattr(module, fn.__name__, None) if module else None
            if op is not None and op.__doc__:
                doc = op.__doc__
                break
    return " ".join((doc or "").split()).split(". ")[0]


def option(text: str) -> tuple[str, object]:
    """A job's parameter given as ``name=value``; numbers and lists may be
    written as in Python, anything else is text."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"not name=value: {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def run_ingest(args: argparse.Namespace) -> None:
    """Parse the telemetry stream into the table until stopped."""
    spark = build_session(app_name="fleetpulse-ingest", master=args.master)
    if args.kafka:
        records = read_kafka(spark, args.kafka, args.topic)
    else:
        records = read_file_stream(spark, args.folder, SCHEMAS["telemetry_records"])
    queries = start_telemetry_ingest(
        records, args.table, args.checkpoint, quarantine_path=args.quarantine,
        trigger=None if args.once else args.trigger, table_format=args.format,
        table_options=dict(args.options))
    (await_all if args.once else await_any)(spark, queries)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None)
    run.add_argument("--set", dest="options", metavar="NAME=VALUE", type=option, action="append", default=[],
                     help="a parameter of the job, such as now, start, end or vehicles")
    feed = sub.add_parser("ingest", help="run the continuous telemetry ingest")
    feed.add_argument("table", help="folder of the telemetry table")
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--folder", help="folder of stored stream records, as Parquet files")
    feed.add_argument("--topic", default="vehicle-telemetry")
    feed.add_argument("--checkpoint", required=True)
    feed.add_argument("--quarantine", help="folder for records that can't be read")
    feed.add_argument("--trigger", default="10 seconds")
    feed.add_argument("--once", action="store_true", help="stop when everything available is read")
    feed.add_argument("--format", default="parquet", help="sink format of the table")
    feed.add_argument("--set", dest="options", metavar="NAME=VALUE", type=option, action="append", default=[],
                      help="an option of the table's sink")
    feed.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(f"{name:32s} {summary(registry[name])}")
        return 0
    if args.command == "ingest":
        run_ingest(args)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(app_name=f"fleetpulse-{args.job}", master=args.master)
    result = registry[args.job](spark, args.source_dir, **dict(args.options))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
