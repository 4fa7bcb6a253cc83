"""The command line: one sub-command per job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from celltide import plans
from celltide.jobs import behavior, cells, sensors
from celltide.operators.factorization import AlsSettings, retrain, train_implicit
from celltide.runtime import build_session
from celltide.schemas import RATING_SCHEMA, READING_SCHEMA
from celltide.sources.audit_store import DeliveryAudit
from celltide.sources.cell_store import CellStore
from celltide.sources.dataset import TABLE_SCHEMAS
from celltide.sources.filesystem import qualify_path
from celltide.sources.hbase import HBaseClient
from celltide.sources.jdbc import JdbcTable
from celltide.sources.models import load_factors, save_factors
from celltide.sources.puts import ClientFactory, SpoolClient, put_rows
from celltide.sources.replay import StoredTopics
from celltide.sources.topics import (
    FILES_PER_BATCH,
    MESSAGES_PER_BATCH,
    FolderTopics,
    KafkaTopics,
    Topics,
)
from celltide.streaming import (
    behavior_ingest,
    behavior_views,
    delivery_views,
    external_ingest,
    sensor_ingest,
    sensor_views,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 50

VIEWS = {
    "distinct-events": behavior_views.DistinctEvents,
    "user-activity": behavior_views.UserActivity,
    "user-item-totals": behavior_views.UserItemTotals,
    "daily-top-items": behavior_views.DailyTopItems,
    "heavy-hitters": behavior_views.HeavyHitters,
    "upload-progress": delivery_views.UploadProgress,
    "delivery-estimates": delivery_views.DeliveryEstimates,
    "latest-readings": sensor_views.LatestReadings,
    "channel-rollup": sensor_views.ChannelRollup,
}


def publish_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send every line of a folder of behaviour logs to a topic."""
    behavior.publish_log(_build_topics(spark, args), args.folder, args.topic)


def ingest_behavior(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream behaviour events into a table under sequential row keys."""
    given = (
        _build_topics(spark, args),
        args.topic,
        args.root,
        args.table,
        args.checkpoint,
    )
    if args.only_hbase:
        stream = external_ingest.ingest_behavior(
            *given, _hbase_client_factory(args.only_hbase), args.interval
        )
    else:
        mirror = _external_store_factory(spark, args)
        stream = behavior_ingest.ingest_behavior(*given, args.interval, mirror)
    stream.awaitTermination()


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the most active users and replace a database table with their recommendations."""
    target = _build_jdbc_table(spark, args)
    options = {
        "top_n": args.users,
        "k": args.items,
        "settings": _build_als_settings(args),
    }
    if args.scan:
        behavior.recommend_from_scan(spark, args.scan, args.root, target, **options)
    elif args.hbase:
        behavior.recommend_from_external_store(
            spark,
            _hbase_client_factory(args.hbase),
            args.table,
            args.root,
            target,
            args.range_rows,
            **options,
        )
    else:
        behavior.recommend_from_store(spark, args.root, args.table, target, **options)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on a Parquet table of ratings, afresh or from a saved model, and save it."""
    ratings = spark.read.schema(RATING_SCHEMA).parquet(args.ratings)
    settings = _build_als_settings(args)
    if args.start_from:
        model = retrain(ratings, load_factors(spark, args.start_from).items, settings)
    else:
        model = train_implicit(ratings, settings)
    save_factors(model, args.model)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a database table with a saved model's best items for each of its users."""
    model = load_factors(spark, args.model).usable(args.rank)
    behavior.export_from_model(model, _build_jdbc_table(spark, args), args.items)


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep each active user's list current from a saved model, as their events arrive."""
    model = load_factors(spark, args.model).usable(args.rank)
    job = behavior_views.RecommendationRefresh(spark, args.root, model, args.items)
    messages = _build_topics(spark, args).stream([args.topic])
    job.start(messages, args.checkpoint, args.interval).awaitTermination()
    return job.read()


def export_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack a Parquet table of wide readings into upload files."""
    sensors.export_readings(
        spark.read.schema(READING_SCHEMA).parquet(args.readings), args.folder
    )


def upload_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the row keys of a folder of sensor files and publish their lines."""
    return sensors.publish_files(
        _build_topics(spark, args),
        args.folder,
        args.topic,
        args.root,
        args.table,
        args.stop_at_blank,
    )


def resend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish again the lines of a folder whose rows the audit is still waiting for."""
    lines = sensors.read_upload_folder(
        spark, args.folder, args.table, args.stop_at_blank
    )
    pending = DeliveryAudit(spark, args.root).pending_rowkeys()
    resent = sensors.resend_pending(
        _build_topics(spark, args), lines, pending, args.topic
    )
    return resent.groupBy("filename").count()


def ingest_sensors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream sensor messages into the tables that they name, auditing every delivery."""
    given = (_build_topics(spark, args), args.topics, args.root, args.checkpoint)
    options = {"interval_seconds": args.interval, "keep_history": args.keep_history}
    if args.only_hbase:
        stream = external_ingest.ingest_envelopes(
            *given, _hbase_client_factory(args.only_hbase), **options
        )
    else:
        mirror = _external_store_factory(spark, args)
        stream = sensor_ingest.ingest_envelopes(*given, mirror=mirror, **options)
    stream.awaitTermination()


def audit_sensors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit sensor messages and announce complete files, without storing their cells."""
    given = (
        _build_topics(spark, args),
        args.topics,
        args.root,
        args.checkpoint,
        args.interval,
    )
    options = {"announce": True, "keep_history": args.keep_history}
    delivery_views.audit_deliveries(*given, **options).awaitTermination()


def import_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the audit a Parquet log of what earlier uploads have announced."""
    announced = spark.read.schema(TABLE_SCHEMAS["manifest_keys"]).parquet(args.path)
    return DeliveryAudit(spark, args.root).import_manifest(announced, args.more_from)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one of the live summaries current."""
    job = VIEWS[args.view](spark, args.root)
    messages = _build_topics(spark, args).stream(args.topics)
    job.start(messages, args.checkpoint, args.interval).awaitTermination()


def view(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a live summary as it is now."""
    return VIEWS[args.view](spark, args.root).read()


def compact_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a live summary, and print the paths that are no longer needed."""
    for path in VIEWS[args.view](spark, args.root).compact():
        print(path)


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the delivery status of every file or upload, or the keys that are still pending."""
    audit = DeliveryAudit(spark, args.root)
    if args.uploads:
        return audit.upload_accounts()
    return audit.pending_rowkeys() if args.pending else audit.file_status()


def load_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert text files of rowkey,family,qualifier,value lines into a table."""
    cells.load_cells(
        spark, args.path, args.root, args.table, _external_store_factory(spark, args)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Route all sensor messages that the topics hold to their tables, in one batch."""
    topics = _build_topics(spark, args)
    mirror = _external_store_factory(spark, args)
    return sensors.backfill_tables(topics, args.topics, args.root, mirror)


def scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current cells of a table, or of all."""
    return CellStore(spark, args.root).scan_cells(args.table)


def copy_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the current rows of a table, or of all, to an external store."""
    print(
        put_rows(scan(spark, args), _external_store_factory(spark, args)), "rows sent"
    )


def export_scans(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export every table of HBase in the scan format that the recommender reads."""
    exported = cells.export_scans(
        spark, _hbase_client_factory(args.hbase), args.target, args.range_rows
    )
    return exported.groupBy("tablename").count()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact store, audit, quarantine and reports, and print the paths no longer needed."""
    for path in cells.compact_root(spark, args.root, args.retention_time):
        print(path)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a dataset folder."""
    run = plans.catalog()[args.name]
    if args.save and "output" not in inspect.signature(run).parameters:
        raise SystemExit(f"{args.name} saves nothing besides its result; use --output")
    return run(spark, args.dataset, **({"output": args.save} if args.save else {}))


def _build_als_settings(args: argparse.Namespace) -> AlsSettings:
    return AlsSettings(**{name: getattr(args, name) for name in vars(AlsSettings())})


def _build_jdbc_table(spark: SparkSession, args: argparse.Namespace) -> JdbcTable:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return JdbcTable(spark, args.jdbc_url, args.jdbc_table, properties)


def _build_topics(spark: SparkSession, args: argparse.Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(
            spark, args.kafka, messages_per_batch=args.batch_limit or MESSAGES_PER_BATCH
        )
    if args.topic_table:
        limit = args.batch_limit or MESSAGES_PER_BATCH
        # Always the copy, so that a restart with another limit still reads the same files.
        replay = f"{args.checkpoint}/replay"
        return StoredTopics(spark, args.topic_table, replay, limit).as_folder()
    return FolderTopics(spark, args.topic_folder, args.batch_limit or FILES_PER_BATCH)


def _add_als_args(parser: argparse.ArgumentParser) -> None:
    for name, default in vars(AlsSettings()).items():
        parser.add_argument(f"--{name}", type=type(default), default=default)


def _add_jdbc_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument("--jdbc-table", required=True)
    parser.add_argument("--jdbc-properties", type=Path, help="JSON file with the login")


def _add_saved_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--model", required=True, help="folder of a saved model")
    parser.add_argument(
        "--rank", type=int, required=True, help="the length of its vectors"
    )
    parser.add_argument("--items", type=int, default=behavior.ITEMS_PER_USER)


def _hbase_client_factory(host: str) -> Callable[[], HBaseClient]:
    return partial(HBaseClient.connect, host)


def _external_store_factory(
    spark: SparkSession, args: argparse.Namespace
) -> ClientFactory | None:
    if args.hbase:
        return _hbase_client_factory(args.hbase)
    return partial(SpoolClient, qualify_path(spark, args.spool)) if args.spool else None


def _add_external_store_args(
    parser: argparse.ArgumentParser, required: bool = False, may_be_only: bool = False
) -> None:
    store = parser.add_mutually_exclusive_group(required=required)
    store.add_argument(
        "--hbase", metavar="HOST", help="put the rows to this HBase gateway"
    )
    store.add_argument(
        "--spool", metavar="PATH", help="put the rows to this folder as JSON lines"
    )
    if may_be_only:
        store.add_argument(
            "--only-hbase", metavar="HOST", help="keep the cells nowhere but there"
        )


def _add_broker_args(parser: argparse.ArgumentParser, may_replay: bool = False) -> None:
    broker = parser.add_mutually_exclusive_group(required=True)
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    broker.add_argument(
        "--topic-folder", metavar="PATH", help="a folder that holds the topics"
    )
    if may_replay:
        broker.add_argument(
            "--topic-table", metavar="PATH", help="past messages to replay"
        )


def _add_root_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="folder of the store, audit and quarantine"
    )


def _add_output_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )


def _add_streaming_args(parser: argparse.ArgumentParser, interval_seconds: int) -> None:
    _add_broker_args(parser, may_replay=True)
    _add_root_arg(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="most messages, or topic files, per batch",
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", type=float, default=interval_seconds, metavar="SECONDS"
    )
    pace.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="celltide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run, output=None, batch_limit=None, topic_table=None)
        return command

    command = add(publish_log)
    command.add_argument("folder")
    command.add_argument("--topic", required=True)
    _add_broker_args(command)

    command = add(ingest_behavior)
    command.add_argument("--topic", required=True)
    command.add_argument("--table", required=True)
    _add_streaming_args(command, behavior_ingest.DEFAULT_INTERVAL_SECONDS)
    _add_external_store_args(command, may_be_only=True)

    command = add(recommend)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="a behaviour table of the store")
    source.add_argument(
        "--scan", metavar="PATH", help="an exported scan of one, as Parquet"
    )
    _add_root_arg(command)
    _add_jdbc_args(command)
    command.add_argument(
        "--hbase", metavar="HOST", help="read --table from this HBase gateway"
    )
    command.add_argument(
        "--range-rows", type=int, help="most rows per range, instead of regions"
    )
    command.add_argument("--users", type=int, default=behavior.TOP_USERS)
    command.add_argument("--items", type=int, default=behavior.ITEMS_PER_USER)
    _add_als_args(command)

    command = add(train)
    command.add_argument("ratings")
    command.add_argument("--model", required=True, help="a new folder for the model")
    command.add_argument(
        "--start-from", metavar="PATH", help="a saved model of the same rank"
    )
    _add_als_args(command)

    command = add(score)
    _add_saved_model_args(command)
    _add_jdbc_args(command)

    command = add(refresh)
    command.add_argument("--topic", required=True)
    _add_saved_model_args(command)
    _add_streaming_args(command, behavior_ingest.DEFAULT_INTERVAL_SECONDS)
    _add_output_arg(command)

    command = add(export_readings)
    command.add_argument("readings")
    command.add_argument("folder")

    for run in (upload_files, resend):
        command = add(run)
        command.add_argument("folder")
        command.add_argument("--topic", required=True)
        command.add_argument(
            "--table", help="the table for all files; exported files name theirs"
        )
        command.add_argument(
            "--stop-at-blank", action="store_true", help="end files at a blank"
        )
        _add_broker_args(command)
        _add_root_arg(command)
        _add_output_arg(command)

    for run in (ingest_sensors, audit_sensors, follow):
        command = add(run)
        command.add_argument("--topics", nargs="+", required=True)
        _add_streaming_args(command, sensor_ingest.DEFAULT_INTERVAL_SECONDS)
        if run is ingest_sensors:
            _add_external_store_args(command, may_be_only=True)
        if run is follow:
            command.add_argument("view", choices=VIEWS)
        else:
            command.add_argument(
                "--keep-history", action="store_true", help="keep all receipts"
            )

    command = add(import_manifest)
    command.add_argument("path")
    command.add_argument(
        "--more-from",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="start of the next part",
    )
    _add_root_arg(command)

    command = add(view)
    command.add_argument("view", choices=VIEWS)
    _add_root_arg(command)
    _add_output_arg(command)

    command = add(compact_view)
    command.add_argument("view", choices=VIEWS)
    _add_root_arg(command)

    command = add(status)
    listing = command.add_mutually_exclusive_group()
    listing.add_argument(
        "--pending", action="store_true", help="list row keys instead of files"
    )
    listing.add_argument(
        "--uploads", action="store_true", help="list the record of every upload"
    )
    _add_root_arg(command)
    _add_output_arg(command)

    command = add(load_cells)
    command.add_argument("path")
    command.add_argument("--table", required=True)
    _add_root_arg(command)
    _add_external_store_args(command)

    command = add(backfill)
    command.add_argument("--topics", nargs="+", required=True)
    _add_broker_args(command)
    _add_root_arg(command)
    _add_external_store_args(command)
    _add_output_arg(command)

    command = add(scan)
    command.add_argument("--table")
    _add_root_arg(command)
    _add_output_arg(command)

    command = add(copy_rows)
    command.add_argument("--table")
    _add_root_arg(command)
    _add_external_store_args(command, required=True)

    command = add(export_scans)
    command.add_argument("target", help="a new folder")
    command.add_argument("--hbase", metavar="HOST", required=True)
    command.add_argument("--range-rows", type=int, default=cells.EXPORT_RANGE_ROWS)

    command = add(compact)
    command.add_argument("--retention-time", type=datetime.fromisoformat, required=True)
    _add_root_arg(command)

    command = add(query)
    command.add_argument(
        "name", choices=plans.catalog(), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("dataset")
    command.add_argument(
        "--save", metavar="PATH", help="where the query saves the model it learns"
    )
    _add_output_arg(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
