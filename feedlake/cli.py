"""Command-line interface. Cluster, memory and object-store settings come from `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from feedlake.jobs.compaction import MAX_DATES, backfill, compact, parse_days
from feedlake.jobs.maintenance import (
    consolidate_log,
    repair_archive,
    upsert_late_events,
)
from feedlake.jobs.retention import retire_log_hours
from feedlake.operators.health import BAD_BATCH_LIMIT, DEFAULT_INTERVAL_SECONDS
from feedlake.plans.catalog import named_queries
from feedlake.schema import LOG_SCHEMA, MESSAGE_SCHEMA, RUN_SCHEMA, extend_schema
from feedlake.session import apply_default_tuning
from feedlake.sources.archive import Archive
from feedlake.sources.event_log import FILE_FORMATS, GRACE_HOURS, EventLog
from feedlake.sources.files import Location
from feedlake.sources.scratch import create_scratch_folder
from feedlake.sources.tables import stream_files
from feedlake.streaming.ingest import ingest_stream
from feedlake.streaming.merged import live_archive
from feedlake.streaming.recorder import DeadFeedPolicy, Recorder
from feedlake.streaming.replay import replay
from feedlake.streaming.sealing import DayFinalizer

logger = logging.getLogger(__name__)

EXIT_SUCCESS = 0
EXIT_NEEDS_ATTENTION = 1


def _log(spark: SparkSession, args: argparse.Namespace) -> EventLog:
    return EventLog(
        spark, args.log, file_format=args.log_format, added_fields=dict(args.field)
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> Archive:
    return Archive(spark, args.archive, added_fields=dict(args.field))


def _recorder(spark: SparkSession, args: argparse.Namespace) -> Recorder:
    return Recorder(
        Location(spark, args.checkpoint or create_scratch_folder(spark, "logger")),
        _log(spark, args),
        Location(spark, args.health_table) if args.health_table else None,
        args.on_dead_feed,
        args.bad_limit,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest a live feed into the log in micro-batches until a dead feed is detected."""
    recorder = _recorder(spark, args)
    messages = spark.readStream.format(args.source).options(**dict(args.option)).load()
    ingest_stream(messages, recorder, args.interval)
    return EXIT_NEEDS_ATTENTION if recorder.has_stopped_a_run() else EXIT_SUCCESS


def _replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replay a captured feed into the log, reproducing the original logger runs."""
    recorder = _recorder(spark, args)
    messages = stream_files(Location(spark, args.messages), MESSAGE_SCHEMA)
    replay(
        messages,
        spark.read.schema(RUN_SCHEMA).parquet(args.runs),
        recorder,
        args.interval,
    )
    return EXIT_NEEDS_ATTENTION if recorder.has_stopped_a_run() else EXIT_SUCCESS


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact finished days of the log into the archive."""
    log = _log(spark, args)
    archive = _archive(spark, args)
    result = compact(
        log, archive, args.days, replace=args.replace, grace_hours=args.grace_hours
    )
    logger.info(
        "compacted %d days, refused %d", len(result.compacted), len(result.refused)
    )
    return EXIT_NEEDS_ATTENTION if result.refused else EXIT_SUCCESS


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact the log incrementally as new data arrives."""
    log = _log(spark, args)
    archive = _archive(spark, args)
    checkpoint = Location(spark, args.checkpoint)
    if args.unfinished_day:
        query = live_archive().start(
            log.stream(), archive.root, checkpoint, args.interval
        )
        query.awaitTermination()
    elif args.interval:
        DayFinalizer(archive, checkpoint).start(
            log.stream(), args.interval
        ).awaitTermination()
    else:
        DayFinalizer(archive, checkpoint).catch_up(log.stream())
    return EXIT_SUCCESS


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact every finished day of the log that is missing from the archive."""
    result = backfill(_log(spark, args), _archive(spark, args))
    logger.info("added %d days", len(result.compacted))
    return EXIT_SUCCESS


def _upsert_late(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert late-arriving events into days that have already been compacted."""
    result = upsert_late_events(_log(spark, args), _archive(spark, args), args.days)
    logger.info("inserted or raised %d events", result.changes.count())
    return EXIT_SUCCESS


def _repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Deduplicate events in days that were appended more than once."""
    duplicates = repair_archive(_archive(spark, args), args.days)
    logger.info("repaired %d events", duplicates.count())
    return EXIT_SUCCESS


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy the log's per-batch partitions into hourly partitions."""
    consolidate_log(_log(spark, args), Location(spark, args.target))
    return EXIT_SUCCESS


def _retire(spark: SparkSession, args: argparse.Namespace) -> int:
    """Save unarchived rows from compacted log hours and print the partition paths to delete."""
    log = _log(spark, args)
    leftovers = Location(spark, args.leftovers)
    for partition in retire_log_hours(log, _archive(spark, args), leftovers):
        print(log.root / partition)
    return EXIT_SUCCESS


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named report, audit, model or job trial against a directory of tables."""
    result = named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return EXIT_SUCCESS


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def number(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return number


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("must be KEY=VALUE")
    return key, value


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="a Spark streaming format with a value column, e.g. kafka",
    )
    parser.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of the source; may be repeated",
    )
    _add_logger_options(parser)


def _add_logger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=_int_at_least(1),
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between commits (default: %(default)s)",
    )
    parser.add_argument(
        "--checkpoint", help="where to keep progress (default: start a new run)"
    )
    parser.add_argument("--health-table", help="where to write one row per batch")
    parser.add_argument("--log-format", choices=list(FILE_FORMATS), default="avro")
    parser.add_argument(
        "--bad-limit",
        type=_int_at_least(1),
        default=BAD_BATCH_LIMIT,
        help="bad batches in a row that mean a dead feed (default: %(default)s)",
    )
    parser.add_argument(
        "--on-dead-feed", choices=list(DeadFeedPolicy), default=DeadFeedPolicy.STOP
    )


def _add_date_option(parser: argparse.ArgumentParser, default_label: str) -> None:
    parser.add_argument(
        "--date",
        action="append",
        metavar="yyyy-MM-dd",
        help=f"a UTC day, up to {MAX_DATES} times (default: {default_label})",
    )


def _add_compact_options(parser: argparse.ArgumentParser) -> None:
    _add_date_option(parser, "yesterday")
    parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the days' stored rows instead of appending",
    )
    parser.add_argument(
        "--grace-hours",
        type=_int_at_least(0),
        default=GRACE_HOURS,
        help="how long after its day an event may have been logged (default: %(default)s)",
    )


def _add_follow_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=_int_at_least(1),
        help="seconds between looks at the log (default: catch up once and exit)",
    )
    parser.add_argument(
        "--unfinished-day",
        action="store_true",
        help="rewrite the running day at every look; needs an archive of its own",
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = named_queries()
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--output", help="a new folder for the result (default: show a few rows)"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlake")
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    parser.add_argument(
        "--field",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="a payload field that the feed has gained, to be logged and archived; may be repeated",
    )
    parser.set_defaults(date=None, days=None, log_format="avro", unfinished_day=False)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for location in locations:
            subparser.add_argument(
                location, help=f"Hadoop-compatible location of the {location}"
            )
        subparser.set_defaults(job=job)
        return subparser

    _add_stream_options(add_command("stream", _stream, "log"))
    _add_logger_options(add_command("replay", _replay, "messages", "runs", "log"))
    _add_compact_options(add_command("compact", _compact, "log", "archive"))
    _add_follow_options(add_command("follow", _follow, "log", "archive", "checkpoint"))
    add_command("backfill", _backfill, "log", "archive")
    _add_date_option(add_command("upsert-late", _upsert_late, "log", "archive"), "all")
    _add_date_option(add_command("repair", _repair, "archive"), "all")
    add_command("consolidate", _consolidate, "log", "target")
    add_command("retire", _retire, "log", "archive", "leftovers")
    _add_query_options(add_command("query", _query, "tables"))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse arguments and run the selected job. Returns 1 if a day was refused or the feed died."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.field and args.unfinished_day:
        parser.error("the unfinished day is kept without added fields")
    try:
        extend_schema(LOG_SCHEMA, dict(args.field))
        if args.date or args.job is _compact:
            args.days = parse_days(args.date, datetime.now(UTC).date())
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("feedlake").config(
        "spark.ui.enabled", args.spark_ui
    )
    return args.job(apply_default_tuning(builder.getOrCreate()), args)
