"""Command-line interface: `python -m tillflow <command> --lake <folder> ...`. Each command is one incremental run."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillflow.ingest import bronze, extract, landing
from tillflow.plans import (
    all_layers,
    feedback,
    finance,
    marketing,
    merges,
    operations,
    orders,
    products,
    quality,
    raw,
    silver,
)
from tillflow.plans.loaded_shop import CleanShop, LoadedShop
from tillflow.quality.scorecard import table_sizes
from tillflow.silver.changes import start_from_snapshot
from tillflow.sources import connectors
from tillflow.sources.feeds import FEEDS, Feed
from tillflow.sources.raw_zone import read_raw_records
from tillflow.sources.shop import Shop
from tillflow.sources.tables import DATABASE, schema_of
from tillflow.streaming.catalog import STREAM_JOBS
from tillflow.streaming.files import stream_feed_to_bronze
from tillflow.streaming.orders import sync_table
from tillflow.streaming.runner import (
    LIVE_TRIGGER_INTERVAL,
    StreamJob,
    read_parquet_stream,
)


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are `(spark, data)`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data"]
    }


REPORT_MODULES = (
    quality,
    silver,
    merges,
    orders,
    finance,
    products,
    marketing,
    operations,
    feedback,
)
REPORTS = discover_jobs(REPORT_MODULES)
STREAMS = {
    job.__name__: (table, job) for table, jobs in STREAM_JOBS.items() for job in jobs
}
LAYERS = {"bronze": LoadedShop, "silver": CleanShop}
EXTRACT_SOURCES = {
    "database": extract.DATABASE_TABLES,
    "catalog": extract.CATALOG_COLLECTIONS,
}

Command = Callable[[Shop, argparse.Namespace], DataFrame | str]


def run_extract(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Extract new rows from the order database or the catalog into the raw zone."""
    entities = [
        entity
        for entity in EXTRACT_SOURCES[args.source]
        if args.only in (None, entity.name)
    ]
    if not entities:
        raise SystemExit(f"{args.only} is not part of the {args.source}")

    def read_entity(entity: extract.Entity) -> DataFrame:
        if args.jdbc_url and not entity.is_collection:
            return connectors.read_database_table(
                shop.spark, args.jdbc_url, DATABASE[entity.name]
            )
        return extract.read_source_rows(shop, entity)

    sources = {entity: read_entity(entity) for entity in entities}
    if args.dry_run:
        return extract.plan_extract(shop.lake, sources, args.full_load)
    run = extract.extract(shop.lake, sources, shop.as_of.date(), args.full_load)
    return extract.read_extract_log(shop.lake, entities).where(
        f"run_no = {run['run_no']}"
    )


def run_land(shop: Shop, args: argparse.Namespace) -> DataFrame | str:
    """Copy new staged files into the raw zone."""
    staging = shop.staging.of_feeds(_get_feeds(args)) if args.feeds else shop.staging
    if args.dry_run:
        return landing.plan_landing(shop.lake, staging)
    if args.adopt:
        return f"{landing.record_as_landed(shop.lake, staging).notes['rows']} files entered in the manifest"
    metrics = landing.land_files(shop.lake, staging).notes
    return f"{metrics['rows']} files copied ({metrics['bytes']} bytes), {metrics['rejected']} failed"


def run_verify(shop: Shop, _: argparse.Namespace) -> DataFrame:
    """List landed files that are missing or have changed since they were copied."""
    return landing.verify_landing(shop.lake).where("verdict <> 'ok'")


def run_peek(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Show the records in a feed's raw files, without loading them."""
    return read_raw_records(
        shop.spark, shop.lake.raw.url, FEEDS[args.feed], args.first_day, args.last_day
    )


def run_bronze(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Load new data from the raw zone into Bronze, and show the load log."""
    names = args.only or [*FEEDS, *extract.ENTITIES]
    entities = [extract.ENTITIES[name] for name in names if name not in FEEDS]
    bronze.load_feeds(
        shop.lake,
        [FEEDS[name] for name in names if name in FEEDS],
        stragglers=not args.strict_mark,
    )
    bronze.load_extracts(shop.lake, entities, stragglers=not args.strict_mark)
    return bronze.read_load_log(shop.lake, names).orderBy("loaded_at", ascending=False)


def run_backfill(shop: Shop, args: argparse.Namespace) -> str:
    """Reprocess a range of raw date partitions into Bronze."""
    bronze.backfill(shop.lake, _get_feeds(args), args.first_day, args.last_day)
    return f"Replaced {args.first_day} to {args.last_day}"


def run_revenue(shop: Shop, _: argparse.Namespace) -> DataFrame:
    """Process new charge files through all layers to update daily revenue."""
    finance.run_revenue_flow(shop.lake, shop.staging, shop.as_of)
    return (
        shop.lake.table(finance.DAILY_REVENUE)
        .read()
        .orderBy("day", "currency", ascending=False)
    )


def run_stream(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on Kafka topics, or on the message archive in the data folder."""
    table, build_job = STREAMS[args.job]
    return _run_job(build_job(shop.lake, _read_messages(shop, args, table)), args)


def run_sync(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Keep the replica of a database table in sync with its CDC topic."""
    table = DATABASE[args.table]
    start_from_snapshot(shop.lake, table, shop.table(table.source_table))
    return _run_job(
        sync_table(shop.lake, _read_messages(shop, args, "topic_messages"), table), args
    )


def run_watch(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Load each file that appears in a feed's staging folder."""
    return _run_job(
        stream_feed_to_bronze(shop.lake, shop.list_staging, FEEDS[args.feed]), args
    )


def run_all(shop: Shop, _: argparse.Namespace) -> DataFrame:
    """Update every layer, or resume an interrupted run."""
    return all_layers.run_all_layers(shop.spark, shop).orderBy(
        "failure_rate", ascending=False
    )


def run_report(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Run one quality, Silver or Gold job."""
    job = REPORTS[args.name]
    lookup_tables = {}
    for name in {"rates", "lexicon"} & set(inspect.signature(job).parameters):
        if not getattr(args, name):
            raise SystemExit(f"{args.name} needs --{name}")
        lookup_tables[name] = shop.spark.read.parquet(getattr(args, name))
    return job(
        shop.spark, LAYERS[args.layer](shop) if args.layer else shop, **lookup_tables
    )


def run_export(shop: Shop, _: argparse.Namespace) -> DataFrame:
    """Export the clickstream as hourly JSON envelopes."""
    return raw.export_hourly_envelopes(shop.spark, shop)


def run_show(shop: Shop, args: argparse.Namespace) -> DataFrame:
    """Show a table's schema and first rows, or the size of every table if no name is given."""
    if not args.table:
        return table_sizes(shop.lake, all_layers.SCORED_LAYERS)
    table = shop.lake.table(args.table)
    df = table.read_quarantine() if args.quarantine else table.read()
    df.printSchema()
    return df


def run_compact(shop: Shop, args: argparse.Namespace) -> str:
    """Compact a table's batches into one, and list the unreferenced batch folders."""
    table = shop.lake.table(args.table)
    table.compact()
    return "\n".join(table.unused_batches())


def _get_feeds(args: argparse.Namespace) -> list[Feed]:
    return [FEEDS[name] for name in args.feeds]


def _read_messages(shop: Shop, args: argparse.Namespace, table: str) -> DataFrame:
    if not args.kafka:
        return read_parquet_stream(shop.spark, shop.location(table), schema_of(table))
    servers, *topics = args.kafka
    messages_df = connectors.read_kafka(shop.spark, servers, topics)
    return (
        messages_df
        if table == "topic_messages"
        else connectors.parse_messages(messages_df, table)
    )


def _run_job(job: StreamJob, args: argparse.Namespace) -> DataFrame:
    job.run(every=LIVE_TRIGGER_INTERVAL if args.live else None)
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Load, clean and analyse an online shop's data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, streaming: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--lake",
            required=True,
            help="the folder that holds all results and progress",
        )
        command.add_argument(
            "--data", default=".", help="the folder of the source tables"
        )
        command.add_argument(
            "--input-folder",
            help="the staging folder, if files are not staged in a table",
        )
        command.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the reporting time in UTC; default now",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        if streaming:
            command.add_argument(
                "--live",
                action="store_true",
                help="run on with a batch every 30 seconds",
            )
        return command

    command = add_command("extract", run_extract)
    command.add_argument("source", choices=EXTRACT_SOURCES)
    command.add_argument(
        "--only", choices=extract.ENTITIES, help="a single table or collection"
    )
    command.add_argument(
        "--full-load", action="store_true", help="ignore the stored cursors"
    )
    command.add_argument("--dry-run", action="store_true")
    command.add_argument(
        "--jdbc-url", help="read the live database instead of the data folder"
    )

    command = add_command("land", run_land)
    command.add_argument("--feeds", nargs="+", choices=FEEDS)
    command.add_argument(
        "--adopt",
        action="store_true",
        help="copy nothing: another tool has landed these files",
    )
    command.add_argument("--dry-run", action="store_true")

    add_command("verify", run_verify)

    command = add_command("peek", run_peek)
    command.add_argument("feed", choices=FEEDS)
    command.add_argument("--first-day", type=date.fromisoformat)
    command.add_argument("--last-day", type=date.fromisoformat)

    command = add_command("bronze", run_bronze)
    command.add_argument("--only", nargs="+", choices=[*FEEDS, *extract.ENTITIES])
    command.add_argument(
        "--strict-mark",
        action="store_true",
        help="skip files that landed after a later one",
    )

    command = add_command("backfill", run_backfill)
    command.add_argument("first_day", type=date.fromisoformat)
    command.add_argument("last_day", type=date.fromisoformat)
    command.add_argument("--feeds", nargs="+", choices=FEEDS, required=True)

    add_command("revenue", run_revenue)

    stream_command = add_command("stream", run_stream, streaming=True)
    sync_command = add_command("sync", run_sync, streaming=True)
    stream_command.add_argument("job", choices=STREAMS)
    sync_command.add_argument("table", choices=DATABASE)
    for command in (stream_command, sync_command):
        command.add_argument("--kafka", nargs="+", metavar=("SERVERS", "TOPIC"))

    add_command("watch", run_watch, streaming=True).add_argument("feed", choices=FEEDS)
    add_command("run-all", run_all)

    command = add_command("report", run_report)
    command.add_argument("name", choices=sorted(REPORTS))
    command.add_argument(
        "--layer",
        choices=LAYERS,
        help="read this layer of the lake instead of the sources",
    )
    command.add_argument(
        "--rates", help="a Parquet table of currency, valid_from and rate"
    )
    command.add_argument("--lexicon", help="a Parquet table of word and weight")

    add_command("export", run_export)

    command = add_command("show", run_show)
    command.add_argument("table", nargs="?", help="such as bronze/charges")
    command.add_argument("--quarantine", action="store_true")

    add_command("compact", run_compact).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("tillflow").getOrCreate()
    as_of = args.as_of or datetime.now(UTC)
    as_of = as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    result = args.run(Shop(spark, args.data, args.lake, as_of, args.input_folder), args)
    if isinstance(result, str):
        print(result)
    else:
        result.show(args.rows, truncate=60)
