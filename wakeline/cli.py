"""The command line: ``python -m wakeline <command>``, or the same file under ``spark-submit``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, replace

from pyspark.sql import SparkSession

from wakeline import errors
from wakeline.functions.geo import OPERATING_BOX, Box
from wakeline.functions.timestamps import RECEIVER_FORMATS
from wakeline.models.forecast import forecast_week
from wakeline.operators.cleaning import CleaningRules
from wakeline.plans import ingest, maintenance, publish, summaries
from wakeline.plans.ledger import LedgeredLoad
from wakeline.plans.verify import audit_table
from wakeline.queries.catalog import all_queries
from wakeline.schemas import LOAD_KEY, MESSAGE_SCHEMA, UNCHECKED_TRACK_SCHEMA
from wakeline.session import build_session, limit_listing_parallelism
from wakeline.sources.inputs import read_parquet
from wakeline.sources.json_feed import read_log_lines
from wakeline.sources.json_records import write_records
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.sources.versions import VersionedFolder, get_published_path, publishing
from wakeline.streaming.changes import record_changes
from wakeline.streaming.feeds import Feed
from wakeline.streaming.fleet import follow_density_grid
from wakeline.streaming.ingest import ingest_folder
from wakeline.streaming.sessions import follow_contact_sessions

EXIT_CODES = {
    errors.AuditFailedError: 3,
    errors.VesselNotFoundError: 4,
    errors.MissingTableError: 5,
    errors.MissingInputError: 6,
}

_EXTRA_FORMATS = {extra.name: extra for extra in RECEIVER_FORMATS}
_LIVE_VIEWS = {
    "changes": record_changes,
    "grid": follow_density_grid,
    "sessions": follow_contact_sessions,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its outcome as JSON, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with limit_listing_parallelism(spark):
            print(json.dumps(args.command(spark, args), indent=1))
    except errors.WakelineError as error:
        print(error, file=sys.stderr)
        if isinstance(error, errors.AuditFailedError):
            print(
                json.dumps(
                    _build_audit_summary(
                        error.total_rows, error.failed_checks, error.examples
                    ),
                    indent=1,
                )
            )
        return EXIT_CODES.get(type(error), 1)
    return 0


def _ingest_json(spark: SparkSession, args: Arguments) -> dict:
    """Load JSON array files of envelopes."""
    return asdict(
        ingest.ingest_json_files(
            spark, args.input, args.store, _rules(args), args.by_name
        )
    )


def _ingest_lines(spark: SparkSession, args: Arguments) -> dict:
    """Load a JSON Lines log as one batch."""
    return asdict(
        ingest.ingest_json_lines(
            read_log_lines(spark, args.input, args.by_name), args.store, _rules(args)
        )
    )


def _ingest_csv(spark: SparkSession, args: Arguments) -> dict:
    """Load CSV files of flat reports."""
    return asdict(
        ingest.ingest_csv_files(
            spark, args.input, args.store, _rules(args), args.by_name
        )
    )


def _ingest_messages(spark: SparkSession, args: Arguments) -> dict:
    """Load a Parquet table of decoded batches in one write."""
    messages = read_parquet(spark, args.input, MESSAGE_SCHEMA)
    return asdict(
        ingest.ingest_messages(messages, args.store, _rules(args), args.types)
    )


def _ingest_batches(spark: SparkSession, args: Arguments) -> dict:
    """Load a Parquet table of decoded batches, skipping those that the ledger lists as finished."""
    messages = read_parquet(spark, args.input, MESSAGE_SCHEMA)
    return {
        "finished_batches": LedgeredLoad(
            messages, args.store, args.ledger, _rules(args)
        )
        .run()
        .count()
    }


def _import_tracks(spark: SparkSession, args: Arguments) -> dict:
    """Start a store from a plain Parquet track table."""
    return {
        "rows_stored": TrackStore.create(
            read_tracks(spark, args.input), args.store
        ).row_count()
    }


def _watch(spark: SparkSession, args: Arguments) -> dict:
    """Load JSON array files as they arrive in a folder."""
    feed = Feed(args.folder, args.progress, args.interval, args.max_files)
    ingest_folder(spark, feed, args.store, _rules(args)).awaitTermination()
    return {"rows_stored": TrackStore(spark, args.store).row_count()}


def _reports(spark: SparkSession, args: Arguments) -> dict:
    """Publish the report of every batch and file that was loaded into a store."""
    with publishing(spark, args.output) as folder:
        write_records(
            ingest.read_load_reports(spark, args.store).orderBy("source", *LOAD_KEY),
            folder,
        )
    return {"published": folder}


def _follow(spark: SparkSession, args: Arguments) -> dict:
    """Keep a live table in step with the changes of a store."""
    _LIVE_VIEWS[args.view](
        spark, Feed(args.store, args.progress, args.interval), args.table
    ).awaitTermination()
    return {"table": args.table}


def _audit(spark: SparkSession, args: Arguments) -> dict:
    """Check a track table, show the evidence, and fail if it breaks a rule."""
    result = audit_table(spark, args.table, Box(*args.box))
    result.require_pass()
    return _build_audit_summary(
        result.total_rows, result.failed_checks, result.examples()
    )


def _build_audit_summary(
    total_rows: int, failed_checks: dict[str, int], examples: dict[str, list[dict]]
) -> dict:
    return {
        "passed": not failed_checks,
        "total_rows": total_rows,
        "failed_checks": failed_checks,
        **examples,
    }


def _snapshot(spark: SparkSession, args: Arguments) -> dict:
    """Publish every vessel's latest position."""
    publish.publish_active_vessels(
        spark, args.store, args.output, args.category, args.mmsi
    )
    return {"published": get_published_path(spark, args.output)}


def _history(spark: SparkSession, args: Arguments) -> dict:
    """Publish one vessel's track, or all tracks."""
    if args.mmsi is None:
        publish.export_track_histories(
            spark, args.store, args.output, args.first_date, args.last_date
        )
    else:
        publish.publish_vessel_history(
            spark, args.store, args.output, args.mmsi, args.first_date, args.last_date
        )
    return {"published": get_published_path(spark, args.output)}


def _stats(spark: SparkSession, args: Arguments) -> dict:
    """Publish the dashboard's statistics."""
    publish.publish_fleet_stats(spark, args.store, args.output)
    return {"published": get_published_path(spark, args.output)}


def _run(spark: SparkSession, args: Arguments) -> dict:
    """Load decoded batches, audit the store, and publish snapshot and statistics."""
    report, _ = publish.load_verify_publish(
        spark, args.input, args.store, args.output, _rules(args), args.types
    )
    return {
        **asdict(report),
        "published": get_published_path(spark, f"{args.output}/dashboard"),
    }


def _refresh_stats(spark: SparkSession, args: Arguments) -> dict:
    """Bring the daily summary table up to date."""
    return {
        "summary_rows": summaries.refresh_daily_stats(
            spark, args.store, args.summary
        ).count()
    }


def _recategorize(spark: SparkSession, args: Arguments) -> dict:
    """Replace the category Other wherever decoded batches or the vessel's history know better."""
    messages = read_parquet(spark, args.input, MESSAGE_SCHEMA)
    return {
        "rows_changed": maintenance.recategorize_store(messages, args.store).count()
    }


def _reprocess(spark: SparkSession, args: Arguments) -> dict:
    """Correct batches that were loaded with day and month the other way round."""
    messages = read_parquet(spark, args.input, MESSAGE_SCHEMA)
    intended = _rules(args)
    before_loads = TrackStore(spark, args.store, args.since_version).read_if_present()
    used = replace(intended, day_first=not intended.day_first)
    changes = maintenance.reprocess_store(
        before_loads, messages, args.store, used, intended
    )
    return dict(changes.groupBy("change_type").count().collect())


def _forecast(spark: SparkSession, args: Arguments) -> dict:
    """Publish next week's expected reports per cell and hour, as Parquet."""
    week = forecast_week(
        read_tracks(spark, args.store), backtest=False, as_of=args.as_of
    )
    with publishing(spark, args.output) as folder:
        week.drop("actual_count", "week_ago").write.parquet(folder)
    return {"published": folder}


def _thin(spark: SparkSession, args: Arguments) -> dict:
    """Cut old history to one report per vessel and 10 minutes."""
    return {
        "dates_thinned": maintenance.thin_old_tracks(
            spark, args.store, args.keep_days, as_of=args.as_of
        )
    }


def _repair(spark: SparkSession, args: Arguments) -> dict:
    """Turn an unchecked table into a new store that passes the audit."""
    unchecked = read_parquet(spark, args.input, UNCHECKED_TRACK_SCHEMA)
    repaired = maintenance.repair_tracks(
        unchecked, args.store, args.quarantine, _rules(args)
    )
    return {"rows_stored": repaired.count()}


def _superseded(spark: SparkSession, args: Arguments) -> dict:
    """List the folders of a table or published output that are no longer in use."""
    return {"superseded": VersionedFolder(spark, args.path).superseded()}


def _query(spark: SparkSession, args: Arguments) -> dict:
    """Run a ready-made query over a folder of tables and write its result to a new Parquet folder."""
    all_queries()[args.name](spark, args.data_dir).write.parquet(args.output)
    return {"written": args.output}


def _rules(args: Arguments) -> CleaningRules:
    extra_formats = tuple(_EXTRA_FORMATS[name] for name in args.time_format)
    return CleaningRules(Box(*args.box), args.day_first, extra_formats)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wakeline", description="Clean, store and analyse AIS ship telemetry."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[4]; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(command=run)
        for path in paths:
            command.add_argument(path)
        return command

    for loader in (_ingest_json, _ingest_lines, _ingest_csv):
        files = add(loader, "input", "store")
        files.add_argument(
            "--by-name",
            action="store_true",
            help="order files by name instead of modification time",
        )
        _add_cleaning_options(files, day_first=loader is _ingest_csv)
    for batches in (
        add(_ingest_messages, "input", "store"),
        add(_run, "input", "store", "output"),
    ):
        batches.add_argument(
            "--types",
            metavar="TABLE",
            help="remember vessel types between loads in this table",
        )
        _add_cleaning_options(batches)
    _add_cleaning_options(add(_ingest_batches, "input", "store", "ledger"))
    add(_import_tracks, "input", "store")
    watch = add(_watch, "folder", "store", "progress")
    follow = add(_follow, "store", "table", "progress")
    follow.add_argument("--view", choices=_LIVE_VIEWS, default="changes")
    for stream in (watch, follow):
        stream.add_argument(
            "--interval", help="keep running and look this often, such as '1 minute'"
        )
    watch.add_argument("--max-files", type=int, help="files per micro-batch")
    _add_cleaning_options(watch)
    add(_reports, "store", "output")
    _add_box_option(add(_audit, "table"))
    snapshot = add(_snapshot, "store", "output")
    snapshot.add_argument("--category")
    snapshot.add_argument("--mmsi", type=int)
    history = add(_history, "store", "output")
    history.add_argument("--mmsi", type=int)
    history.add_argument("--first-date", metavar="DATE")
    history.add_argument("--last-date", metavar="DATE")
    add(_stats, "store", "output")
    add(_forecast, "store", "output").add_argument(
        "--as-of", metavar="DATE", help="the day before the week"
    )
    reprocess = add(_reprocess, "input", "store")
    reprocess.add_argument(
        "--since-version",
        type=int,
        required=True,
        help="the store's version before these batches",
    )
    _add_cleaning_options(reprocess)
    add(_refresh_stats, "store", "summary")
    add(_recategorize, "input", "store")
    thin = add(_thin, "store")
    thin.add_argument("--keep-days", type=int, default=maintenance.KEEP_DAYS)
    thin.add_argument(
        "--as-of",
        metavar="DATE",
        help="count back from this date instead of the store's last",
    )
    _add_cleaning_options(add(_repair, "input", "store", "quarantine"))
    add(_superseded, "path")
    query = add(_query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("output")
    return parser


def _add_box_option(command: argparse.ArgumentParser) -> None:
    edges = ("LAT_MIN", "LAT_MAX", "LON_MIN", "LON_MAX")
    command.add_argument(
        "--box", type=float, nargs=4, metavar=edges, default=astuple(OPERATING_BOX)
    )


def _add_cleaning_options(
    command: argparse.ArgumentParser, day_first: bool = False
) -> None:
    _add_box_option(command)
    command.add_argument(
        "--day-first",
        action=argparse.BooleanOptionalAction,
        default=day_first,
        help="read 02/07 as 2 July",
    )
    command.add_argument(
        "--time-format",
        action="append",
        default=[],
        choices=_EXTRA_FORMATS,
        help="also accept this format",
    )
