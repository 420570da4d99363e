"""Keep a lasting warehouse up to date from source extracts and a log of delivered lines.

Each run adds to bronze what has arrived since the last one, then brings silver and gold
up to date. Nothing is rewritten that did not change: delivered order lines are cleaned
once and join the silver sales table as a new folder, and a layer newer than the one it
is built from is left alone. Every layer is published by one commit, so a run that fails
leaves its unfinished layers as they were, and the next run goes on from there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.conform import conform, limit_text, stamp_load_time
from tessera.plans.deliveries import (
    CUSTOMER_UPSERT_SQL,
    FEED_LINES_SQL,
    SALES_INCREMENTAL_APPEND_SQL,
    can_be_typed,
    create_layers,
    customer_upsert,
    usable_customers,
)
from tessera.plans.gold import GOLD_SQL, publish_gold
from tessera.plans.silver import LOAD_INSTANT, SILVER_BUILDERS, SILVER_SQL, clean_sales_columns
from tessera.schemas import schema
from tessera.sources.bronze import BRONZE_TABLES, FEED_COLUMNS, bronze_ddl, folder_state, read_bronze, read_table
from tessera.sources.csv import type_bronze
from tessera.sources.feeds import FEED_FIELD_COUNTS, as_feed_rows, classify, latest_copies
from tessera.storage.layers import Warehouse, report
from tessera.storage.workspace import job_folder

#: Bronze table of every delivered line: when it last arrived, and why it was quarantined.
LINES = "delivered_lines"
LINES_DDL = (
    "feed STRING, file_name STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING, fields ARRAY<STRING>, "
    "status STRING, reason STRING, is_new BOOLEAN"
)
RELATIONS = {
    "bronze": list(BRONZE_TABLES), "silver": list(SILVER_BUILDERS), "gold": list(GOLD_SQL),
}


def _run_of(path: str) -> str:
    """The run that wrote a table folder; runs sort by time."""
    return path.split("/")[-2]


def land_extracts(warehouse: Warehouse, extracts: dict[str, DataFrame], state: str) -> None:
    """Land the six source extracts, unless bronze holds them in this ``state``. Lines
    delivered before stay in their tables."""
    label, held = f"extract-{state}", warehouse.tables("bronze")
    if any(_run_of(path).endswith(label) for path in held[BRONZE_TABLES[0]][0]):
        return
    typed = {name: conform(df, StructType.fromDDL(bronze_ddl(name))) for name, df in extracts.items()}
    delivered = {
        feed: warehouse.spark.read.schema(bronze_ddl(feed)).parquet(*paths)
        for feed in FEED_FIELD_COUNTS
        if (paths := [path for path in held[feed][0] if _run_of(path).endswith("-lines")])
    }
    run = warehouse.new_run(label)
    counts = warehouse.write_tables("bronze", run, typed)
    for feed, rows in delivered.items():
        paths = [path for path in held[feed][0] if _run_of(path).endswith("-lines")]
        held[feed] = ([*paths, warehouse.table_path("bronze", run, feed)], rows.count() + counts.pop(feed))
    warehouse.commit("bronze", run, label, counts, carried=held)


def land_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add delivered lines that bronze does not hold: good ones to the table of their feed,
    all of them with status and reason to ``delivered_lines``. A line that arrives again
    only gets a later arrival there."""
    keys = ["file_name", "line_no"]
    known = warehouse.read("bronze", LINES, schema=LINES_DDL).groupBy(*keys).agg(F.max("arrived_at").alias("known"))
    arrived = classify(latest_copies(lines).join(known, keys, "left").where("known is null or arrived_at > known"))
    run = warehouse.new_run("lines")
    rows = conform(arrived.withColumn("is_new", F.col("known").isNull()), StructType.fromDDL(LINES_DDL))
    added = {LINES: warehouse.write_table("bronze", run, LINES, rows)}
    if not added[LINES]:
        return
    new = warehouse.read_written("bronze", run, LINES).where("is_new")
    feeds = {feed: type_bronze(as_feed_rows(new, feed), feed) for feed in FEED_FIELD_COUNTS}
    added |= warehouse.write_tables("bronze", run, feeds)
    held = warehouse.tables("bronze")
    for name, count in added.items():
        paths, before = held.get(name, ([], 0))
        held[name] = ([*paths, warehouse.table_path("bronze", run, name)], before + count)
    warehouse.commit("bronze", run, "lines", {}, carried=held)


def _delivered_sales(warehouse: Warehouse, paths: list[str], as_of: dt.datetime) -> DataFrame:
    """Delivered order lines of some bronze folders, cleaned; those that the rules cannot
    type are left out."""
    rows = warehouse.spark.read.schema(bronze_ddl("crm_sales_details")).parquet(*paths).where(can_be_typed())
    return conform(stamp_load_time(clean_sales_columns(rows), as_of), schema("silver.crm_sales_details"))


def refresh_silver(warehouse: Warehouse, as_of: dt.datetime = LOAD_INSTANT) -> None:
    """Bring the six silver tables up to date with bronze, all or none. Text over the
    column limit fails the load."""
    spark, bronze = warehouse.spark, warehouse.tables("bronze")
    label = as_of.strftime("%Y%m%dT%H%M%S")
    built = warehouse.current_run("silver")[0]
    built = built if built.endswith(label) else ""

    def folders(table: str, delivered: bool) -> list[str]:
        return [path for path in bronze[table][0] if _run_of(path).endswith("-lines") == delivered]

    def extract(table: str) -> DataFrame:
        return spark.read.schema(bronze_ddl(table)).parquet(*folders(table, delivered=False))

    changed = [path for table in bronze for path in bronze[table][0] if _run_of(path) > built]
    if not changed:
        return
    whole = any(not _run_of(path).endswith("-lines") for path in changed)
    lines = latest_copies(warehouse.read("bronze", LINES, schema=LINES_DDL))
    customers = customer_upsert(extract("crm_cust_info"), usable_customers(lines), as_of).drop("source")
    paths = [path for path in folders("crm_sales_details", delivered=True) if whole or _run_of(path) > built]
    sales = [_delivered_sales(warehouse, paths, as_of)] if paths else []
    replaced, appended = {"crm_cust_info": customers}, {}
    if whole:
        replaced = {name: build(extract(name), as_of) for name, build in SILVER_BUILDERS.items()} | replaced
        replaced["crm_sales_details"] = reduce(DataFrame.unionByName, sales, replaced["crm_sales_details"])
    elif sales:
        appended["crm_sales_details"] = sales[0]
    warehouse.update_tables(
        "silver", label, *({name: limit_text(df) for name, df in frames.items()} for frames in (replaced, appended))
    )


def load_deliveries(
    warehouse: Warehouse, extracts: dict[str, DataFrame], lines: DataFrame, as_of: dt.datetime = LOAD_INSTANT,
    state: str = "",
) -> DataFrame:
    """Bring all layers up to date and report the rows of their fifteen relations.

    ``state`` identifies the content of the extracts; they are landed again when it
    changes. ``lines`` may hold the whole log or only what is new."""
    create_layers(warehouse)
    land_extracts(warehouse, extracts, state)
    land_lines(warehouse, lines)
    refresh_silver(warehouse, as_of)
    if warehouse.current_run("gold")[0] < warehouse.current_run("silver")[0]:
        publish_gold(warehouse, {name: warehouse.read("silver", name) for name in SILVER_BUILDERS}, "deliveries")
    held = {layer: warehouse.tables(layer) for layer in RELATIONS}
    reports = [
        report(warehouse.spark, layer, {name: held[layer][name][1] for name in names})
        for layer, names in RELATIONS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def delivery_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse that deliveries keep up to date, apart from the one that other jobs
    rebuild from the extracts alone."""
    return Warehouse(spark, job_folder(spark, "delivery_warehouse"))


def warehouse_delivery_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add newly delivered lines to the bronze layer of a lasting warehouse, then refresh
    silver and publish gold; returns the rows of every relation."""
    extracts, lines = read_bronze(spark, folder), read_table(spark, folder, "feed_lines")
    return load_deliveries(delivery_warehouse(spark), extracts, lines, state=folder_state(spark, folder))


# Reference SQL (DuckDB dialect): the warehouse relations once all deliveries are loaded.
_SALES_COLUMNS = ", ".join([*FEED_COLUMNS["crm_sales_details"], "dwh_create_date"])
DELIVERED_SQL = {
    **SILVER_SQL,
    "silver_customers": f"SELECT * EXCLUDE (source) FROM ({CUSTOMER_UPSERT_SQL}) u",
    "silver_sales": f"""SELECT {_SALES_COLUMNS} FROM ({SILVER_SQL["silver_sales"]}) s
UNION ALL SELECT {_SALES_COLUMNS} FROM ({SALES_INCREMENTAL_APPEND_SQL}) a""",
    **GOLD_SQL,
}


def delivered_sql(body: str) -> str:
    """Reference SQL for a query over these relations."""
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in DELIVERED_SQL.items()) + body


def _counts_sql() -> str:
    loaded = f"(SELECT count(*) FROM ({FEED_LINES_SQL} SELECT feed FROM r WHERE reason IS NULL) l WHERE feed = '{{}}')"
    rows = [
        ("bronze", name, f"(SELECT count(*) FROM {name})" + (f" + {loaded.format(name)}" if name in FEED_FIELD_COUNTS else ""))
        for name in BRONZE_TABLES
    ]
    silver = [name for name in SILVER_SQL]
    rows += [("silver", name, f"(SELECT count(*) FROM {view})") for name, view in zip(SILVER_BUILDERS, silver)]
    rows += [("gold", name, f"(SELECT count(*) FROM {name})") for name in GOLD_SQL]
    return "\nUNION ALL ".join(f"SELECT '{layer}' AS layer, '{name}' AS table_name, {n} AS rows" for layer, name, n in rows)


WAREHOUSE_DELIVERY_LOAD_SQL = delivered_sql("\n" + _counts_sql())
