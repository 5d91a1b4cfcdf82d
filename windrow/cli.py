"""Ingest, store and analyse weather-station telemetry on Spark."""

import inspect
import json
import logging
import signal
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from windrow import catalog, schemas
from windrow.functions.weather import RAIN_HUMIDITY
from windrow.jobs import archive, dead_letters, index, repair, state
from windrow.session import build_session
from windrow.sources.archives import read_archive
from windrow.sources.tables import stream_files
from windrow.sources.topics import stream_topic
from windrow.stores.archive import Archive
from windrow.stores.csv_export import export_pairs
from windrow.stores.index import FLAT_DOCUMENT_SCHEMA, INDEX_NAME, LiveIndex
from windrow.stores.rejects import DeadLetters, Quarantine
from windrow.stores.state import StateTable
from windrow.stores.table import Table
from windrow.streaming.activity import SenderActivity
from windrow.streaming.alerts import RainOnsets, run_alerts
from windrow.streaming.dashboards import BatteryMix, HourlyDropRates
from windrow.streaming.feeds import POLL_INTERVAL_S, FeedAdapter
from windrow.streaming.ingest import (
    FLUSH_INTERVAL_S,
    StorePaths,
    build_bulk_ingest,
    build_central_ingest,
)
from windrow.streaming.redelivery import Redelivery
from windrow.streaming.runner import StreamRunner
from windrow.streaming.silence import SILENCE_THRESHOLD_INTERVALS, SilenceAlerts

_ALERT_INTERVAL_S = 0.5
_TOPIC_HELP = "a folder of Parquet records, or kafka://HOST:PORT/TOPIC"
_CHECKPOINT_HELP = "folder for saved progress"
_STORE_NAMES = [field.name for field in fields(StorePaths)]
_TOPIC_MONITORS = {"rain-onsets": RainOnsets, "sender-activity": SenderActivity}
_INDEX_MONITORS = {"drop-rates": HourlyDropRates, "battery-mix": BatteryMix}
_COMPACTABLE_STORES = {
    "index": LiveIndex,
    "quarantine": Quarantine,
    "dead-letters": DeadLetters,
}


class CommandError(Exception):
    """A failure that is reported as one line, without a traceback."""


def _create_runner(options: Namespace, checkpoint: str) -> StreamRunner:
    if options.once:
        return StreamRunner(checkpoint)
    runner = StreamRunner(checkpoint, options.interval)
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: runner.stop())
    return runner


def _store_paths(options: Namespace) -> StorePaths:
    return StorePaths.under(
        options.home, **{name: getattr(options, name) for name in _STORE_NAMES}
    )


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _print_retired_paths(table: Table) -> None:
    for path in table.retired_paths():
        print(path)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate and deduplicate a topic into the state table, the archive and the index."""
    topics = (options.invalid_topic, options.dead_letter_topic)
    ingest = build_central_ingest(
        spark, _store_paths(options), *topics, options.partitions
    )
    records = stream_topic(spark, options.source, options.batch_limit)
    ingest.run(
        records,
        _create_runner(options, f"{options.home}/progress"),
        flush=not options.no_flush,
    )
    print(json.dumps(ingest.totals.current()._asdict()))


def _replay_dead_letters(spark: SparkSession, options: Namespace) -> None:
    """Write the ingest's dead letters to the stores that missed them."""
    paths = _store_paths(options)
    topic = options.dead_letter_topic
    ingest = build_central_ingest(spark, paths, dead_letter_topic=topic)
    if topic or ingest.dead_letters.exists():
        runner = StreamRunner(
            f"{options.home}/progress/from-{'topic' if topic else 'table'}"
        )
        replay = Redelivery(
            ingest.courier, ingest.dead_letters, f"{paths.work}/replayed"
        )
        replay.run(stream_topic(spark, topic or paths.dead_letters), runner)


def _index_live(spark: SparkSession, options: Namespace) -> None:
    """Write a topic's accepted messages as bulk files for a search cluster."""
    records = stream_topic(spark, options.source, options.batch_limit)
    indexer = build_bulk_ingest(spark, options.home, options.index_name)
    indexer.run(records, _create_runner(options, f"{options.home}/progress"))


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table up to date from a topic or from landing index documents."""
    if options.name in _TOPIC_MONITORS:
        stream = stream_topic(spark, options.source, options.batch_limit)
    else:
        stream = stream_files(
            spark, options.source, schemas.INDEX_DOCUMENT_SCHEMA, options.batch_limit
        )
    monitor = (_TOPIC_MONITORS | _INDEX_MONITORS)[options.name](
        spark, f"{options.home}/tables"
    )
    monitor.run(stream, _create_runner(options, f"{options.home}/progress"))


def _alerts(spark: SparkSession, options: Namespace) -> None:
    """Publish an alert for every message with humidity above the threshold."""
    records = stream_topic(spark, options.source, options.batch_limit)
    runner = _create_runner(options, options.checkpoint)
    run_alerts(records, options.sink, runner, options.threshold, options.echo)


def _silence_alerts(spark: SparkSession, options: Namespace) -> None:
    """Keep a table of the spells in which a configured station was too quiet."""
    stations = spark.read.schema(schemas.STATION_SCHEMA).parquet(options.stations)
    alerts = SilenceAlerts(
        stations, options.sink, f"{options.checkpoint}/work", options.multiple
    )
    records = stream_topic(spark, options.source, options.batch_limit)
    alerts.run(records, _create_runner(options, options.checkpoint))


def _publish_feeds(spark: SparkSession, options: Namespace) -> None:
    """Publish landed weather-service responses as standard messages."""
    responses = stream_files(
        spark, options.source, schemas.FEED_RESPONSE_SCHEMA, options.batch_limit
    )
    adapter = FeedAdapter(spark, f"{options.checkpoint}/counters", options.sink)
    adapter.run(responses, _create_runner(options, options.checkpoint))
    print(json.dumps(adapter.outcomes, sort_keys=True))


def _index_backfill(spark: SparkSession, options: Namespace) -> None:
    """Replace a search index by the readings of an archive."""
    table = Table(
        spark, f"{options.indexes}/{options.index_name}", FLAT_DOCUMENT_SCHEMA
    )
    print(
        json.dumps(
            index.backfill(table, read_archive(spark, options.archive))._asdict()
        )
    )


def _index_export(spark: SparkSession, options: Namespace) -> None:
    """Export an archive as bulk files with their field mapping, and print where they are."""
    readings = read_archive(spark, options.archive)
    files = index.export_bulk(readings, options.output, options.index_name)
    print(files.folder.child(files.newest().name).path)


def _fold(spark: SparkSession, options: Namespace) -> None:
    """Merge the small commits of one of the ingest's tables, and print the retired folders."""
    table = _COMPACTABLE_STORES[options.kind](spark, options.table)
    table.fold()
    _print_retired_paths(table)


def _archive_catch_up(spark: SparkSession, options: Namespace) -> None:
    """Add the readings of recorded topic files that the archive lacks."""
    records = spark.read.schema(schemas.TOPIC_RECORD_SCHEMA).parquet(options.records)
    print(
        json.dumps(
            {
                "added": archive.catch_up(
                    Archive(spark, options.archive), records
                ).count()
            }
        )
    )


def _archive_compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the archive into few files without repeats, and print the retired folders."""
    table = Archive(spark, options.archive)
    archive.compact(table, recent_only=options.recent_only)
    _print_retired_paths(table)


def _archive_expire(spark: SparkSession, options: Namespace) -> None:
    """Expire old readings, except each station's newest, and print the retired folders."""
    table = Archive(spark, options.archive)
    archive.expire(table, options.cutoff)
    _print_retired_paths(table)


def _archive_republish(spark: SparkSession, options: Namespace) -> None:
    """Publish an archive's readings as keyed messages."""
    archive.republish(read_archive(spark, options.archive), options.sink)


def _import_dead_letters(spark: SparkSession, options: Namespace) -> None:
    """Add to the archive the readings that only an older system's dead letters hold."""
    envelopes = spark.read.schema(schemas.ENVELOPE_RECORD_SCHEMA).parquet(
        options.letters
    )
    outcomes = dead_letters.replay(
        dead_letters.parse_legacy_dead_letters(envelopes),
        Archive(spark, options.archive),
        Table(spark, options.unreadable, schemas.ENVELOPE_RECORD_SCHEMA),
    )
    print(
        json.dumps(dict(outcomes.groupBy("outcome").count().collect()), sort_keys=True)
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Ingest the quarantined messages that can be repaired in full and are not yet archived."""
    paths = _store_paths(options)
    repairs = repair.repair_messages(Quarantine(spark, paths.quarantine).read())
    repair.reingest_repairs(repairs, paths)
    if options.partial:
        repairs.filter("outcome = 'partial'").write.parquet(options.partial)
    print(
        json.dumps(dict(repairs.groupBy("outcome").count().collect()), sort_keys=True)
    )


def _state_get(spark: SparkSession, options: Namespace) -> None:
    """Print the latest value of one key."""
    value = StateTable(spark, options.state).get(options.key)
    if value is None:
        raise CommandError(f"No such key: {options.key}")
    print(value)


def _state_keys(spark: SparkSession, options: Namespace) -> None:
    """Print all keys, one per line."""
    for row in (
        StateTable(spark, options.state).read().select("entry_key").toLocalIterator()
    ):
        print(row.entry_key)


def _state_size(spark: SparkSession, options: Namespace) -> None:
    """Print whether the state table is readable, and how many keys it has."""
    print(
        json.dumps(
            {"status": "ok", "keys": StateTable(spark, options.state).read().count()}
        )
    )


def _state_export(spark: SparkSession, options: Namespace) -> None:
    """Export all keys and values as CSV, and print where to."""
    print(export_pairs(StateTable(spark, options.state).read(), options.output))


def _state_recover(spark: SparkSession, options: Namespace) -> None:
    """Replace the state table by the newest entries of a write log."""
    state.recover(StateTable(spark, options.state), state.read_log(spark, options.log))


def _state_rebuild(spark: SparkSession, options: Namespace) -> None:
    """Replace the state table by every station's latest archived reading."""
    state.rebuild(
        StateTable(spark, options.state), read_archive(spark, options.archive)
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a query over a folder of tables."""
    result = catalog.queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _add_stream_options(command: ArgumentParser, interval_s: float) -> None:
    command.add_argument(
        "--interval", type=float, default=interval_s, help="seconds per batch"
    )
    command.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    command.add_argument(
        "--batch-limit", type=int, help="most offsets or files in a batch"
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="windrow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], None], **required: str
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option, meaning in required.items():
            command.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=meaning
            )
        return command

    ingest = add(
        _ingest, source=_TOPIC_HELP, home="folder for saved progress and for the stores"
    )
    _add_stream_options(ingest, FLUSH_INTERVAL_S)
    ingest.add_argument(
        "--invalid-topic", help=f"also publish invalid messages to {_TOPIC_HELP}"
    )
    ingest.add_argument(
        "--partitions", type=int, help="of the source; lets a backlog flow through"
    )
    ingest.add_argument(
        "--no-flush", action="store_true", help="on stop, wait for slow partitions"
    )
    replay = add(_replay_dead_letters, home="the ingest's home folder")
    repairs = add(_repair, home="the ingest's home folder")
    repairs.add_argument("--partial", help="write the partial repairs here, as Parquet")
    for command in (ingest, replay):
        command.add_argument("--dead-letter-topic", help=_TOPIC_HELP)
    for command in (ingest, replay, repairs):
        for store in _STORE_NAMES:
            command.add_argument(
                f"--{store.replace('_', '-')}", help=f"instead of HOME/{store}"
            )

    live = add(
        _index_live,
        source=_TOPIC_HELP,
        home="folder for saved progress and for the bulk files",
    )
    _add_stream_options(live, FLUSH_INTERVAL_S)
    live.add_argument(
        "--index-name", default=INDEX_NAME, help="the index that the files name"
    )

    monitor = add(
        _monitor, source="what to follow", home="folder for saved progress and tables"
    )
    _add_stream_options(monitor, FLUSH_INTERVAL_S)
    monitor.add_argument("name", choices=_TOPIC_MONITORS | _INDEX_MONITORS)

    alerts = add(
        _alerts, source=_TOPIC_HELP, sink=_TOPIC_HELP, checkpoint=_CHECKPOINT_HELP
    )
    _add_stream_options(alerts, _ALERT_INTERVAL_S)
    alerts.add_argument(
        "--threshold", type=int, default=RAIN_HUMIDITY, help="percent humidity"
    )
    alerts.add_argument("--echo", action="store_true", help="also print each alert")

    silence = add(
        _silence_alerts,
        source=_TOPIC_HELP,
        stations="the configured stations, as Parquet",
        sink="table for the alerts",
        checkpoint=_CHECKPOINT_HELP,
    )
    _add_stream_options(silence, FLUSH_INTERVAL_S)
    silence.add_argument(
        "--multiple",
        type=int,
        default=SILENCE_THRESHOLD_INTERVALS,
        help="of the interval",
    )

    feeds = add(
        _publish_feeds,
        source="folder of landed polls",
        sink=_TOPIC_HELP,
        checkpoint=_CHECKPOINT_HELP,
    )
    _add_stream_options(feeds, POLL_INTERVAL_S)

    any_archive = "any folder of flat Parquet readings"
    own_archive = "the ingest's archive"
    backfill = add(
        _index_backfill, archive=any_archive, indexes="folder that holds the indexes"
    )
    backfill.add_argument(
        "--index-name", default=INDEX_NAME, help="the index to replace"
    )
    export = add(_index_export, archive=any_archive, output="folder for the export")
    export.add_argument(
        "--index-name", default=INDEX_NAME, help="the index that the files name"
    )
    add(_fold, table="the table's folder").add_argument(
        "kind", choices=_COMPACTABLE_STORES
    )
    expiry = add(_archive_expire, archive=own_archive)
    expiry.add_argument(
        "--cutoff", type=_instant, required=True, help="ISO date or time, in UTC"
    )
    add(_archive_catch_up, archive=own_archive, records="folder of Parquet records")
    compaction = add(_archive_compact, archive=own_archive)
    compaction.add_argument(
        "--recent-only", action="store_true", help="skip compacted files"
    )
    add(_archive_republish, archive=any_archive, sink=_TOPIC_HELP)
    add(
        _import_dead_letters,
        letters="folder of Parquet envelopes",
        archive=own_archive,
        unreadable="table for letters that hold no valid message",
    )

    table = "the latest-state table"
    add(_state_get, state=table, key="a station id")
    add(_state_keys, state=table)
    add(_state_size, state=table)
    add(_state_export, state=table, output="folder for exports")
    add(_state_recover, state=table, log="the write log")
    add(_state_rebuild, state=table, archive=any_archive)

    query = add(_query, tables="folder with the standard tables as NAME.parquet")
    query.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query.add_argument(
        "--output", help="write the result here as Parquet, instead of showing it"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{inspect.getdoc(function)}"
        for name, function in catalog.queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (CommandError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
