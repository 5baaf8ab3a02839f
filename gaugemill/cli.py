"""Summarise, roll up and analyse infrastructure metrics with Spark."""

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugemill.functions.epochs import epoch_seconds
from gaugemill.jobs import archive, recovery
from gaugemill.jobs.hourly_rollup import IncrementalRollup, publish_hourly_rollup
from gaugemill.jobs.indexing import backfill_index
from gaugemill.operators.ingest import TIME_UNITS, parse_flat_samples
from gaugemill.operators.samples import flatten
from gaugemill.operators.windows import (
    MIN_SAMPLES,
    WINDOW_SECONDS,
    compute_window_summaries,
)
from gaugemill.plans.catalog import all_plans
from gaugemill.reports.index import audit_summaries
from gaugemill.schemas import DOCUMENT_TYPE, INDEX_NAME, RESHARDED_RECORD_SCHEMA
from gaugemill.session import build_session
from gaugemill.sinks.bulk import BulkPolicy
from gaugemill.sinks.folders import MAX_ROWS_PER_FILE
from gaugemill.sinks.run_report import report_run_metrics
from gaugemill.sinks.search_index import FolderIndex, HttpIndex, SearchIndex, open_index
from gaugemill.sources.archive import FILE_FORMATS, read_archive, register_archive
from gaugemill.sources.feeds import (
    ShardSource,
    build_file_stream_reader,
    read_line_feed,
)
from gaugemill.streaming import live_tables, windowed
from gaugemill.streaming.alerts import ThresholdAlerts
from gaugemill.streaming.landing import start_archiving
from gaugemill.streaming.pressure import start_pressure_pairs
from gaugemill.streaming.resharding import ReshardedCapture
from gaugemill.streaming.run import StreamRun
from gaugemill.streaming.sessions import start_reporting_sessions
from gaugemill.streaming.shards import ShardLedger, start_capture
from gaugemill.streaming.summaries import (
    CLOCKS,
    LINE_WINDOW_SECONDS,
    SummaryOptions,
    start_summaries,
    stop_when_idle,
    wall_clock_batch_bytes,
)

LiveJob = Callable[[StreamRun, DataFrame, str], None]


def _make_table_job(table: type) -> LiveJob:
    return lambda run, records, path: table(run.spark, path).start(run, records)


# The streaming jobs that need nothing but the stream and one output.
LIVE_JOBS: dict[str, LiveJob] = {
    "capture": start_capture,
    "final-summaries": windowed.start_final_summaries,
    "sliding-figures": windowed.start_sliding_figures,
    "tag-cardinality": windowed.start_tag_cardinality,
    "pressure-pairs": start_pressure_pairs,
    "reporting-sessions": start_reporting_sessions,
    "ingest-counters": _make_table_job(live_tables.IngestCounters),
    "first-samples": _make_table_job(live_tables.FirstSamples),
    "field-summaries": _make_table_job(live_tables.FieldSummaries),
    "hourly-figures": _make_table_job(live_tables.LiveHourlyFigures),
    "latest-values": _make_table_job(live_tables.LatestValues),
    "alerts": _make_table_job(ThresholdAlerts),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Wrong or missing arguments print its usage before Spark is started."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugemill").setLevel(logging.INFO)
    arguments.command(arguments)


def summarize_stream(arguments: Namespace) -> None:
    """Summarise the sharded stream per metric and window into a search index."""
    run = _build_stream_run(arguments)
    _summarize(run, _attached_stream(run, arguments), arguments)


def summarize_lines(arguments: Namespace) -> None:
    """Summarise arriving files of JSON lines per metric and window into a search index."""
    run = _build_stream_run(arguments)
    number_lines = not arguments.large_files
    lines = read_line_feed(
        run.spark, arguments.input, _get_max_batch_bytes(arguments), number_lines
    )
    _summarize(run, lines, arguments)


def archive_stream(arguments: Namespace) -> None:
    """Land the sharded stream in the nested, hour-foldered archive."""
    run = _build_stream_run(arguments)
    records = _shard_records(run, arguments)
    start_archiving(
        run, records, arguments.output, arguments.quarantine, arguments.format
    )
    run.wait()


def follow(arguments: Namespace) -> None:
    """Run one of the other streaming jobs on the sharded stream."""
    if arguments.end_stream and not arguments.once:
        raise SystemExit("--end-stream needs --once")

    def run_job(run: StreamRun) -> None:
        job = LIVE_JOBS[arguments.job]
        # The capture keeps the run's ledger itself, and counts the backlog that it skips.
        records = _attached_stream if job is start_capture else _shard_records
        job(run, records(run, arguments), arguments.output)
        run.wait()

    run_job(_build_stream_run(arguments))
    if arguments.end_stream:
        last_run = _build_stream_run(arguments)
        last_run.mark_end()
        run_job(last_run)


def capture_resharded(arguments: Namespace) -> None:
    """Capture a stream whose shards split and merge, releasing children after their parents."""
    run = _build_stream_run(arguments)
    reader = build_file_stream_reader(run.spark, arguments.max_batch_bytes).schema(
        RESHARDED_RECORD_SCHEMA
    )
    lineage = partial(run.spark.read.parquet, arguments.lineage)
    ReshardedCapture(run.spark, arguments.output, lineage).start(
        run, reader.load(arguments.stream)
    )
    run.wait()


def ledger(arguments: Namespace) -> None:
    """Show where a running or stopped consumer stands in each shard, and what it has counted."""
    accounts = ShardLedger(_get_session(), arguments.checkpoint).accounts()
    accounts.orderBy("shard").show(arguments.rows, truncate=False)


def replay_late(arguments: Namespace) -> None:
    """Fold the late records of a stopped event-time job into the summaries it has published."""
    options = SummaryOptions(
        arguments.window_seconds,
        arguments.min_samples,
        "event",
        index_name=arguments.index_name,
    )
    places = arguments.checkpoint, arguments.quarantine
    recovery.replay_late_records(
        _get_session(), *places, _open_search_index(arguments), options
    )


def redrive(arguments: Namespace) -> None:
    """Recover the quarantined samples that had unknown members or another time unit."""
    places = arguments.quarantine, arguments.output
    recovery.redrive_quarantine(_get_session(), *places, arguments.time_unit)
    recovery.get_redrive_outcomes(_get_session(), *places).groupBy(
        "reason", "recovered"
    ).count().show()


def dump_index(arguments: Namespace) -> None:
    """Write all documents of a folder index as the table that the index reports read."""
    FolderIndex(arguments.index).dump(_get_session()).write.parquet(arguments.output)


def audit_index(arguments: Namespace) -> None:
    """Check a dump of arrival-clock summaries against the stream that is retained."""
    spark = _get_session()
    documents = spark.read.parquet(arguments.dump)
    documents = documents.filter(documents["index_name"] == arguments.index_name)
    samples = parse_flat_samples(ShardSource(arguments.stream).backlog(spark))
    due = compute_window_summaries(
        samples, "arrival_ts", arguments.window_seconds, arguments.min_samples
    )
    audit_summaries(documents, due).write.parquet(arguments.output)
    spark.read.parquet(arguments.output).groupBy("status").count().show()


def rollup_hourly(arguments: Namespace) -> None:
    """Publish the archive's hourly figures as JSON lines in hourly folders."""
    publish_hourly_rollup(
        _get_session_with_archive(arguments),
        arguments.table,
        arguments.output,
        arguments.quarantine,
        arguments.zone,
        arguments.append,
    )


def rollup_new_folders(arguments: Namespace) -> None:
    """Add the archive's new folders to a table of hourly figures."""
    spark = _get_session_with_archive(arguments)
    rollup = IncrementalRollup(spark, arguments.output)
    complete_until = int(time.time()) - arguments.settle_seconds
    rollup.catch_up(read_archive(spark, arguments.table), complete_until)


def flatten_archive(arguments: Namespace) -> None:
    """Append the archive as flat, compacted Parquet in hourly folders."""
    nested = _get_session_with_archive(arguments).table(arguments.table)
    archive.write_flat_archive(nested, arguments.output, arguments.max_rows_per_file)


def compact_archive(arguments: Namespace) -> None:
    """Write the archive without repeats, each sample under the hour in which it was measured."""
    archive.compact_archive(_samples(arguments), arguments.output, arguments.quarantine)


def repair_times(arguments: Namespace) -> None:
    """Write the archive with all times in seconds, and show which collectors send another unit."""
    units = archive.repair_epoch_units(
        _samples(arguments), arguments.output, arguments.quarantine
    )
    units.filter("unit <> 'seconds'").orderBy("n", ascending=False).show(truncate=40)


def shrink_archive(arguments: Namespace) -> None:
    """Write the archive in retention tiers: raw samples, hourly figures and daily figures."""
    retention = archive.Retention(arguments.daily_before, arguments.hourly_before)
    archive.write_retention_tiers(_samples(arguments), arguments.output, retention)


def backfill(arguments: Namespace) -> None:
    """Publish window summaries of the archive to a search index."""
    samples = _samples(arguments)
    index = _open_search_index(arguments)
    backfill_index(
        samples, index, arguments.index_name, arguments.window_seconds, arguments.table
    )


def create_index(arguments: Namespace) -> None:
    """Create the index for window summaries on a server."""
    policy = BulkPolicy(document_type=arguments.document_type or None)
    HttpIndex(arguments.index, policy).create(arguments.index_name)


def plan(arguments: Namespace) -> None:
    """Run a ready-made plan over a data folder, and show or store its result."""
    function = all_plans()[arguments.name]
    options = _parse_plan_options(function, arguments.set)
    result = function(_get_session(), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def plans(arguments: Namespace) -> None:
    """List the ready-made plans."""
    print(
        "\n".join(
            f"{name:28} {inspect.getdoc(each)}" for name, each in all_plans().items()
        )
    )


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("gaugemill")


def _get_session_with_archive(arguments: Namespace) -> SparkSession:
    spark = _get_session()
    if arguments.location:
        register_archive(spark, arguments.table, arguments.location, arguments.format)
    return spark


def _samples(arguments: Namespace) -> DataFrame:
    return flatten(read_archive(_get_session_with_archive(arguments), arguments.table))


def _build_stream_run(arguments: Namespace) -> StreamRun:
    # On the wall clock even a single run needs a timer, to close its last window.
    on_timer = not arguments.once or arguments.clock == "wall"
    return StreamRun(
        _get_session(),
        arguments.checkpoint,
        trigger_seconds=arguments.trigger_seconds if on_timer else None,
        shards=arguments.shards,
        max_disorder_seconds=arguments.max_disorder_seconds,
        max_lag_seconds=arguments.max_lag_seconds,
        side_tables=arguments.quarantine,
    )


def _get_max_batch_bytes(arguments: Namespace) -> int | None:
    if arguments.clock == "wall" and not arguments.max_batch_bytes:
        return wall_clock_batch_bytes(_get_session(), arguments.window_seconds)
    return arguments.max_batch_bytes


def _attached_stream(run: StreamRun, arguments: Namespace) -> DataFrame:
    """The whole stream, after its start has been settled in the run's ledger."""
    source = ShardSource(
        arguments.stream, arguments.source_format, dict(arguments.source_option)
    )
    start = arguments.start or ("latest" if arguments.clock == "wall" else "earliest")
    if start == "latest":
        ShardLedger(run.spark, run.checkpoint).attach_after(source.backlog(run.spark))
    return source.stream(run.spark, _get_max_batch_bytes(arguments), start)


def _shard_records(run: StreamRun, arguments: Namespace) -> DataFrame:
    records = _attached_stream(run, arguments)
    return ShardLedger(run.spark, run.checkpoint).after_start(records)


def _open_search_index(arguments: Namespace) -> SearchIndex:
    policy = BulkPolicy(
        max_documents=arguments.max_documents,
        max_bytes=arguments.max_bytes,
        max_attempts=arguments.max_attempts,
        pause_seconds=arguments.pause_seconds,
        strict=arguments.dead_letters is None,
        document_type=arguments.document_type or None,
    )
    return open_index(arguments.index, policy, arguments.dead_letters)


def _summarize(run: StreamRun, records: DataFrame, arguments: Namespace) -> None:
    options = SummaryOptions(
        window_seconds=arguments.window_seconds,
        min_samples=arguments.min_samples,
        clock=arguments.clock,
        allowed_delay=arguments.allowed_delay,
        strict=arguments.strict,
        time_unit=arguments.time_unit,
        index_name=arguments.index_name,
    )
    start_summaries(
        run, records, _open_search_index(arguments), arguments.quarantine, options
    )
    if options.clock == "wall" and arguments.once:
        stop_when_idle(run, options)
    run.wait()
    totals = ShardLedger(run.spark, run.checkpoint).totals()
    report_run_metrics(run.spark, run.checkpoint, "records", totals)


def _parse_plan_options(function: Callable, settings: Sequence[str]) -> dict:
    """``name=value`` texts as arguments, each of the type of its default."""
    parameters = list(inspect.signature(function).parameters.values())[2:]
    kinds = {parameter.name: type(parameter.default) for parameter in parameters}
    try:
        pairs = [setting.split("=", 1) for setting in settings]
        return {name: kinds[name](value) for name, value in pairs}
    except (KeyError, ValueError):
        known = (
            ", ".join(f"{each.name}={each.default}" for each in parameters) or "none"
        )
        raise SystemExit(f"The options of {function.__name__} are: {known}") from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None], *groups: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in groups:
            add_group(subparser)
        return subparser

    command = add(
        summarize_stream, _stream, _restart, _quarantine, _delivery, _summaries
    )
    command.add_argument("--clock", choices=CLOCKS, default="arrival")
    command.add_argument(
        "--allowed-delay", type=int, default=0, help="seconds, on the event clock"
    )
    command.add_argument("--time-unit", choices=TIME_UNITS, default="seconds")

    command = add(summarize_lines, _restart, _quarantine, _delivery, _summaries)
    command.add_argument(
        "--input", required=True, help="folder into which files are dropped"
    )
    command.add_argument(
        "--large-files", action="store_true", help="split files among tasks"
    )
    command.add_argument("--clock", choices=["arrival", "wall"], default="arrival")
    command.set_defaults(
        window_seconds=LINE_WINDOW_SECONDS, allowed_delay=0, time_unit="seconds"
    )

    command = add(archive_stream, _stream, _restart, _output, _quarantine)
    command.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    command = add(follow, _stream, _restart, _output)
    command.add_argument("job", choices=LIVE_JOBS)
    command.add_argument(
        "--shards", type=int, help="close no window until so many were heard"
    )
    command.add_argument(
        "--max-disorder-seconds", type=int, help="of arrivals within a shard"
    )
    command.add_argument(
        "--max-lag-seconds", type=int, help="wait no longer for a slow shard"
    )
    command.add_argument(
        "--quarantine", help="folder for records that are too late or unusable"
    )
    command.add_argument(
        "--end-stream", action="store_true", help="close all windows for good"
    )

    command = add(capture_resharded, _restart, _output)
    command.add_argument(
        "--stream", required=True, help="folder of the fetched Parquet segments"
    )
    command.add_argument(
        "--lineage", required=True, help="Parquet table of splits and merges"
    )

    command = add(ledger, _checkpoint)
    command.add_argument(
        "--rows", type=int, default=100, help="the most shards to show"
    )

    add(replay_late, _checkpoint, _quarantine, _delivery, _windows)

    command = add(redrive, _quarantine, _output)
    command.add_argument("--time-unit", choices=TIME_UNITS, default="by-size")

    command = add(dump_index, _output)
    command.add_argument(
        "--index", required=True, help="folder that stands in for the index"
    )

    command = add(audit_index, _output, _windows)
    command.add_argument("--dump", required=True, help="table written by dump-index")
    command.add_argument(
        "--stream", required=True, help="folder of the stream's Parquet segments"
    )
    command.add_argument("--index-name", default=INDEX_NAME)

    command = add(rollup_hourly, _archive, _output, _quarantine)
    command.add_argument("--zone", default="UTC", help="time zone of the hours")
    command.add_argument(
        "--append", action="store_true", help="keep the rows of earlier runs"
    )

    command = add(rollup_new_folders, _archive, _output)
    command.add_argument(
        "--settle-seconds",
        type=int,
        default=900,
        help="how long past its hour a folder may grow",
    )

    command = add(flatten_archive, _archive, _output)
    command.add_argument("--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE)

    add(compact_archive, _archive, _output, _quarantine)
    add(repair_times, _archive, _output, _quarantine)

    command = add(shrink_archive, _archive, _output)
    command.add_argument(
        "--daily-before", type=epoch_seconds, required=True, help="ISO time"
    )
    command.add_argument(
        "--hourly-before", type=epoch_seconds, required=True, help="ISO time"
    )

    command = add(backfill, _archive, _delivery)
    command.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)

    add(create_index, _index_location)

    command = add(plan)
    command.add_argument("name", choices=all_plans(), metavar="NAME")
    command.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    command.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    command.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")

    add(plans)
    return parser


def _stream(command: ArgumentParser) -> None:
    def option(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    command.add_argument(
        "--stream", required=True, help="folder of segments, or Kafka's topics"
    )
    command.add_argument(
        "--source-format", default="parquet", help="any source that Spark has"
    )
    command.add_argument(
        "--source-option",
        type=option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    command.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help="latest by default only on the wall clock",
    )


def _checkpoint(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="shared folder of the job's state"
    )


def _restart(command: ArgumentParser) -> None:
    _checkpoint(command)
    command.add_argument(
        "--trigger-seconds", type=float, default=1.0, help="poll interval"
    )
    command.add_argument(
        "--once", action="store_true", help="take what is there, then stop"
    )
    command.add_argument(
        "--max-batch-bytes", type=int, help="most input per micro-batch"
    )
    command.set_defaults(clock=None, quarantine=None, max_lag_seconds=None)
    command.set_defaults(
        shards=StreamRun.shards, max_disorder_seconds=StreamRun.max_disorder_seconds
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder to write to")


def _quarantine(command: ArgumentParser) -> None:
    command.add_argument(
        "--quarantine", required=True, help="folder for unusable records"
    )


def _archive(command: ArgumentParser) -> None:
    command.add_argument(
        "--table", required=True, help="the archive's name in the catalog"
    )
    command.add_argument(
        "--location", help="register the table over these hourly folders first"
    )
    command.add_argument("--format", choices=FILE_FORMATS, default="parquet")


def _index_location(command: ArgumentParser) -> None:
    command.add_argument(
        "--index", required=True, help="HTTP address, or a folder to stand in"
    )
    command.add_argument("--index-name", default=INDEX_NAME)
    command.add_argument(
        "--document-type", default=DOCUMENT_TYPE, help="empty for none"
    )


def _delivery(command: ArgumentParser) -> None:
    _index_location(command)
    command.add_argument("--max-documents", type=int, default=BulkPolicy.max_documents)
    command.add_argument("--max-bytes", type=int, default=BulkPolicy.max_bytes)
    command.add_argument("--max-attempts", type=int, default=BulkPolicy.max_attempts)
    command.add_argument(
        "--pause-seconds", type=float, default=BulkPolicy.pause_seconds
    )
    command.add_argument(
        "--dead-letters", help="keep refused documents here instead of failing"
    )


def _windows(command: ArgumentParser) -> None:
    command.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    command.add_argument("--min-samples", type=int, default=MIN_SAMPLES)


def _summaries(command: ArgumentParser) -> None:
    _windows(command)
    command.add_argument(
        "--strict", action="store_true", help="stop at an unusable record"
    )
