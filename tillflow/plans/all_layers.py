"""One run that takes every source through the raw zone, Bronze, Silver and Gold.

The raw zone, Bronze, the streams and the merges are incremental. Silver is built from them, and Gold from the rows
that Silver accepted; such a job runs only if one of its tables or the reporting time has changed. Every step is safe
to repeat. A journal notes each finished stage, so a run that was stopped goes on where it left off.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tillflow.ingest.bronze import bronze_table, load_extracts, load_feeds
from tillflow.ingest.extract import (
    CATALOG_COLLECTIONS,
    DATABASE_TABLES,
    ENTITIES,
    extract,
    read_source_rows,
)
from tillflow.ingest.landing import land_files
from tillflow.operators.schemas import union_all
from tillflow.plans import (
    finance,
    marketing,
    merges,
    operations,
    orders,
    products,
    quality,
    silver,
)
from tillflow.plans.loaded_shop import CleanShop, LoadedShop
from tillflow.quality.scorecard import input_totals, score_run
from tillflow.session import run_concurrently
from tillflow.silver.changes import as_snapshot, current_table, merge_changes
from tillflow.sources.shop import Shop, ShopData, open_shop
from tillflow.sources.tables import DATABASE, DatabaseTable, schema_of
from tillflow.storage.lake import Lake
from tillflow.streaming.catalog import STREAM_JOBS
from tillflow.streaming.runner import (
    StreamJob,
    append_stream,
    read_parquet_stream,
    sized_for_archive,
)

Step = Callable[[], object]
Job = Callable[[SparkSession, Shop], DataFrame]

SILVER_JOBS = (
    silver.silver_clickstream,
    silver.silver_web_events,
    silver.silver_customers,
    silver.silver_order_tables,
    silver.silver_charges,
    silver.silver_shipments,
    silver.silver_supplier_catalog,
    silver.silver_partner_sales,
    silver.silver_invoices,
    silver.silver_competitor_prices,
    silver.silver_email_events,
    silver.silver_image_events,
    silver.silver_catalog_variants,
    silver.silver_store_variants,
    silver.silver_feedback_text,
    merges.upsert_catalog_changes,
    quality.check_database_constraints,
    quality.quality_scorecard,
)
GOLD_JOBS = (
    marketing.identity_clusters,
    marketing.attribute_revenue,
    marketing.campaign_revenue,
    marketing.email_engagement,
    marketing.web_sessions,
    orders.order_fact_table,
    finance.revenue_summary,
    finance.reconcile_charges,
    finance.reconcile_invoices,
    finance.attribute_partner_sales,
    products.product_sales,
    products.competitor_price_position,
    operations.service_health,
    operations.sensor_outlier_model,
)
# Gold jobs that only return their result, which is then stored under their name.
GOLD_REPORTS = (
    marketing.purchase_funnel,
    orders.order_lifecycle,
    operations.carrier_performance,
    products.inventory_position,
    products.storefront_vs_sales,
    products.supplier_margin,
    products.image_coverage,
    products.expired_active_discounts,
)
# These come whole and without a cursor, so a run takes a new copy whenever their files have changed.
SNAPSHOT_TABLES = ("partner_sales", "catalog_changes")
SCORED_LAYERS = ("control", "bronze", "current", "windows", "silver", "gold")
SCORES = "quality/table_scores"
ALERTS = "quality/table_alerts"


def raw_steps(shop: Shop) -> list[Step]:
    extracts = [
        partial(
            extract,
            shop.lake,
            {entity: read_source_rows(shop, entity) for entity in entities},
            shop.as_of.date(),
        )
        for entities in (DATABASE_TABLES, CATALOG_COLLECTIONS)
    ]
    return [partial(land_files, shop.lake, shop.staging), *extracts]


def stream_steps(shop: Shop) -> list[Step]:
    """Drain what the message archives have gained, into Bronze and through every streaming job."""
    steps = []
    for table, definitions in STREAM_JOBS.items():
        stream, name = (
            read_parquet_stream(shop.spark, shop.location(table), schema_of(table)),
            f"bronze/{table}",
        )
        jobs = [define(shop.lake, stream) for define in definitions]
        jobs.append(
            StreamJob(
                [append_stream(shop.lake, name, stream)], shop.lake.table(name).read
            )
        )
        steps.extend(
            partial(
                job.run, starting=sized_for_archive(shop.spark, shop.location(table))
            )
            for job in jobs
        )
    return steps


def bronze_steps(shop: Shop) -> list[Step]:
    return [
        partial(load_feeds, shop.lake, stragglers=True),
        partial(load_extracts, shop.lake, ENTITIES.values(), stragglers=True),
        *(partial(_copy_if_changed, shop, name) for name in SNAPSHOT_TABLES),
    ]


def merge_steps(shop: Shop) -> list[Step]:
    tables = [
        partial(_update_current_table, shop.lake, table) for table in DATABASE.values()
    ]
    return [partial(finance.update_daily_revenue, shop.lake, shop.as_of), *tables]


def silver_steps(shop: Shop) -> list[Step]:
    return [partial(_run_if_stale, job, LoadedShop(shop)) for job in SILVER_JOBS]


def gold_steps(shop: Shop) -> list[Step]:
    return [
        partial(_run_if_stale, job, CleanShop(shop)) for job in GOLD_JOBS + GOLD_REPORTS
    ]


STAGES: dict[str, Callable[[Shop], list[Step]]] = {
    "raw": raw_steps,
    "streams": stream_steps,
    "bronze": bronze_steps,
    "merges": merge_steps,
    "silver": silver_steps,
    "gold": gold_steps,
}


def run_all_layers(spark: SparkSession, data: ShopData) -> DataFrame:
    """Bring the whole lake up to date, and return how much of this run's input each table failed. Above 5% alerts."""
    shop = open_shop(spark, data)
    lake = shop.lake
    journal = shop.lake.journal("all_layers")
    scores = lake.table(SCORES)
    run_no = scores.head().state.get("run_no", 0) + 1
    last = journal.last()
    finished = last["finished"] if last and last["run_no"] == run_no else []
    for stage, steps in STAGES.items():
        if stage not in finished:
            run_concurrently(spark, operator.call, steps(shop))
            finished.append(stage)
            journal.write(len(journal) + 1, {"run_no": run_no, "finished": finished})

    # Storing its scores is what completes a run.
    before = scores.head()
    totals = input_totals(lake, SCORED_LAYERS)
    of_this_run = score_run(lake, before.state.get("totals", {}), totals).withColumn(
        "run_no", lit(run_no)
    )
    scores.append(of_this_run.hint("rebalance"), {"run_no": run_no, "totals": totals})
    lake.publish(ALERTS, scores.read().where("alert"))
    return scores.read_since(before.last_batch)[0]


def _run_if_stale(job: Job, shop: Shop) -> None:
    """Run a job, unless the reporting time and all tables that it read or wrote last time are still the same."""
    lake = shop.lake
    journal = shop.lake.journal(f"jobs/{job.__name__}")

    def circumstances(tables: Iterable[str]) -> dict:
        marks = {name: lake.table(name).head().content_mark for name in sorted(tables)}
        return {"as_of": shop.as_of.isoformat(), "tables": marks}

    last_run = journal.last()
    if last_run and last_run == circumstances(last_run["tables"]):
        return
    result = job(shop.spark, shop)
    if job in GOLD_REPORTS:
        lake.publish(f"gold/{job.__name__}", result)
    journal.write(len(journal) + 1, circumstances(lake.opened))


def _copy_if_changed(shop: Shop, name: str) -> None:
    rows = shop.table(name)
    copy = bronze_table(shop.lake, name)
    files = rows.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    state = {"source_files": files.agg(bit_xor(xxhash64(*files.columns))).first()[0]}
    if copy.head().state != state:
        copy.replace(rows, state)


def _update_current_table(lake: Lake, table: DatabaseTable) -> None:
    """Merge the extracts and the changes that Bronze has gained into a database table's current copy."""
    followed = current_table(lake, table).head().state
    updates, progress = [], {}
    for name in (table.name, f"{table.name}_changes"):
        bronze = bronze_table(lake, name)
        if bronze.head().last_batch > followed.get(name, 0):
            rows, progress[name] = bronze.read_since(followed.get(name, 0))
            updates.append(
                rows
                if "lsn" in rows.columns
                else as_snapshot(rows.select(*table.schema.names))
            )
    if updates:
        merge_changes(lake, table, union_all(updates), progress)
