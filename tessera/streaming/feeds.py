"""Streaming jobs over delivered CSV lines.

The landing log is read as a file stream. Every job is exactly once across restarts:
progress and operator state live in the query's checkpoint, and each micro-batch is
written to a folder named after its batch id with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it. Final results are read back
from those folders and do not depend on where batch boundaries fell.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.keys import KeyedFrame
from tessera.plans.deliveries import (
    DELIVERED_CUSTOMERS_SQL,
    INGEST_DELIVERY_QUARANTINE_SQL,
    SALES_INCREMENTAL_APPEND_SQL,
    delivered_customers,
    sales_incremental_append,
)
from tessera.plans.gold import dim_customers, dim_products, fact_sales, warehouse_sql
from tessera.plans.silver import LOAD_INSTANT, clean_customer_columns, read_silver
from tessera.operators.conform import conform, stamp_load_time
from tessera.schemas import schema
from tessera.sources.feeds import classify
from tessera.storage.workspace import job_folder

FEED_LINES_SCHEMA = "feed STRING, file_name STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP"


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing log as a stream of Parquet files in ``folder`` matching ``file_glob``. If
    that names a folder, as for a table of many part files, its files are streamed."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, file_glob)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in file_glob and files.exists(path) and files.getFileStatus(path).isDirectory():
        folder = f"{folder}/{file_glob}"
    else:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def unique_lines(stream: DataFrame) -> DataFrame:
    """Each (file, line) once, however late a copy of it arrives. The state holds one key
    for each delivered line and is spread over all tasks by its hash."""
    return stream.dropDuplicates(["file_name", "line_no"])


def _per_batch(sinks: dict[str, Callable[[DataFrame], DataFrame]], root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, shape in sinks.items():
            shape(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
        batch.unpersist()

    return write


def _run(query_df: DataFrame, writer, checkpoint: str, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    w = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def _batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(path)


# --- delivery ingest -----------------------------------------------------------------

INGEST_DDL = "feed STRING, file_name STRING, line_no BIGINT, status STRING, reason STRING, line STRING"


def start_delivery_ingest(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Classify every newly delivered data line once; loaded and quarantined lines go to
    separate sinks under ``root``."""
    cols = ["feed", "file_name", "line_no", "status", "reason", "line"]

    def loaded(b):
        return classify(b).where(F.col("status") == F.lit("loaded")).select(*cols)

    def quarantined(b):
        return classify(b).where(F.col("status") == F.lit("quarantined")).select(*cols)

    writer = _per_batch({"loaded": loaded, "quarantined": quarantined}, root)
    return _run(unique_lines(stream), writer, f"{root}/_checkpoint", once=once)


def delivery_ingest_result(spark: SparkSession, root: str) -> DataFrame:
    parts = [_batches(spark, f"{root}/{name}", INGEST_DDL) for name in ("loaded", "quarantined")]
    return parts[0].unionByName(parts[1]).drop("batch_id")


# --- sales enrichment ----------------------------------------------------------------

ENRICHED_DDL = (
    "file_name STRING, line_no BIGINT, sls_order_nm STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
    "sls_ship_dt DATE, sls_due_dt DATE, sls_sales BIGINT, sls_quantity INT, sls_price BIGINT"
)


def start_sales_enrichment(
    stream: DataFrame, root: str, as_of: dt.datetime = LOAD_INSTANT, once: bool = True
) -> StreamingQuery:
    """Clean each newly delivered order line once and append it to a sink under ``root``,
    with the customer id and product number it came with. Surrogate keys are renumbered
    when dimensions are built again, so they are looked up on read."""

    def facts(b):
        return sales_incremental_append(b, as_of, deduplicated=True)

    return _run(unique_lines(stream), _per_batch({"sales": facts}, root), f"{root}/_checkpoint", once=once)


def sales_enrichment_result(spark: SparkSession, root: str, customers: KeyedFrame, products: KeyedFrame) -> DataFrame:
    """The streamed fact rows, keyed against the dimensions given."""
    return fact_sales(_batches(spark, f"{root}/sales", ENRICHED_DDL), customers, products, carry=("file_name", "line_no"))


# --- daily order revenue -------------------------------------------------------------

DAY_DDL = "order_date DATE, lines BIGINT, orders BIGINT, revenue BIGINT"


def start_daily_order_revenue(stream: DataFrame, root: str, as_of: dt.datetime = LOAD_INSTANT, once: bool = True) -> StreamingQuery:
    """Maintain lines, distinct orders and revenue per order date as order lines stream
    in; every batch emits the changes of the days it touched, late lines included.

    Distinct orders are counted from a stream of first sightings of each (day, order)
    pair, deduplicated by Spark's state store (one small entry per pair, spread by
    hash), unioned with the stream of lines; no per-day set is ever held in one place."""
    sales = sales_incremental_append(unique_lines(stream), as_of, deduplicated=True)
    days = sales.where(F.col("sls_order_dt").isNotNull()).select(
        F.col("sls_order_dt").alias("order_date"), "sls_order_nm", "sls_sales"
    )
    lines = days.select("order_date", F.lit(1).alias("line"), "sls_sales", F.lit(0).alias("first_order"))
    firsts = (
        days.where(F.col("sls_order_nm").isNotNull())
        .dropDuplicates(["order_date", "sls_order_nm"])
        .select("order_date", F.lit(0).alias("line"), F.lit(None).cast("bigint").alias("sls_sales"), F.lit(1).alias("first_order"))
    )

    def changes(b):
        return b.groupBy("order_date").agg(
            F.sum("line").cast("bigint").alias("lines"),
            F.sum("first_order").cast("bigint").alias("orders"),
            F.sum("sls_sales").cast("bigint").alias("revenue"),
        )

    return _run(lines.unionByName(firsts), _per_batch({"days": changes}, root), f"{root}/_checkpoint", "append", once)


def daily_order_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    """Every day's totals: the sum of the changes emitted for it."""
    b = _batches(spark, f"{root}/days", DAY_DDL)
    return b.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    ).where(F.col("lines") > 0)


# --- latest customer record ----------------------------------------------------------

def start_customer_latest(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep the newest delivered record per customer id (latest create date, then later
    arrival, then larger line number) in the query's state store."""
    records = delivered_customers(stream, deduplicated=True)
    best = F.max(
        F.struct(
            "cst_create_date", "arrived_at", "line_no", "cst_key", "cst_firstname", "cst_lastname",
            "cst_marital_status", "cst_gndr",
        )
    )
    latest = records.groupBy("cst_id").agg(best.alias("r")).select("cst_id", "r.*")
    return _run(latest, _per_batch({"customers": lambda b: b}, root), f"{root}/_checkpoint", "update", once)


def customer_latest_result(spark: SparkSession, root: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    ddl = (
        "cst_id BIGINT, cst_create_date DATE, arrived_at TIMESTAMP, line_no BIGINT, cst_key STRING, "
        "cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, cst_gndr STRING"
    )
    b = _batches(spark, f"{root}/customers", ddl)
    w = Window.partitionBy("cst_id").orderBy(F.col("batch_id").desc())
    newest = b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return conform(stamp_load_time(clean_customer_columns(newest), as_of), schema("silver.crm_cust_info"))


# --- arrival monitor -----------------------------------------------------------------

ARRIVALS_DDL = "feed STRING, file_name STRING, line_no BIGINT, arrived_at TIMESTAMP"


def start_arrival_monitor(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Store when each delivered line arrived; ``arrival_monitor_result`` counts them."""
    arrivals = stream.select("feed", "file_name", "line_no", "arrived_at")
    return _run(arrivals, _per_batch({"arrivals": lambda b: b}, root), f"{root}/_checkpoint", once=once)


def arrival_monitor_result(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per feed and hour. One is repeated if its line had arrived before, and
    late if it comes over a day after the first arrival of its file's header. Equal
    arrivals are counted first, so a line delivered very often is a few rows."""
    arrivals = _batches(spark, f"{root}/arrivals", ARRIVALS_DDL).groupBy(
        "feed", "file_name", "line_no", "arrived_at"
    ).agg(F.count(F.lit(1)).alias("lines"))
    first = arrivals.groupBy(F.col("file_name").alias("_file"), F.col("line_no").alias("_line")).agg(
        F.min("arrived_at").alias("_first")
    )
    header = first.where(F.col("_line") == F.lit(1)).select(F.col("_file").alias("_of"), F.col("_first").alias("_header"))
    timed = arrivals.join(
        first, F.col("file_name").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line")), "left"
    ).join(header, F.col("file_name").eqNullSafe(F.col("_of")), "left")
    repeated = F.col("arrived_at") > F.col("_first")
    late = (F.col("line_no") > F.lit(1)) & (F.col("arrived_at") > F.col("_header") + F.expr("INTERVAL 24 HOURS"))
    return timed.groupBy("feed", F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(repeated, F.col("lines")).otherwise(0)).alias("repeated_lines"),
        F.sum(F.when(late, F.col("lines")).otherwise(0)).alias("late_lines"),
    )


# --- jobs over a folder of landing-log files ------------------------------------------

def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_delivery_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing log in the folder once through the line ingest and return every classified line."""
    root = job_folder(spark, "streams/delivery_ingest")
    _finish(start_delivery_ingest(read_feed_stream(spark, folder, "feed_lines.parquet"), root))
    return delivery_ingest_result(spark, root)


def stream_sales_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivered order lines once through enrichment against dimensions built from the folder's bronze tables."""
    silver = read_silver(spark, folder)
    customers, products = dim_customers(silver), dim_products(silver)
    root = job_folder(spark, "streams/sales_enrichment")
    _finish(start_sales_enrichment(read_feed_stream(spark, folder, "feed_lines.parquet"), root))
    return sales_enrichment_result(spark, root, customers, products)


def stream_daily_order_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivered order lines once and return lines, orders and revenue per order date."""
    root = job_folder(spark, "streams/daily_order_revenue")
    _finish(start_daily_order_revenue(read_feed_stream(spark, folder, "feed_lines.parquet"), root))
    return daily_order_revenue_result(spark, root)


def stream_customer_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream delivered customer records once and return the newest record per customer id."""
    root = job_folder(spark, "streams/customer_latest")
    _finish(start_customer_latest(read_feed_stream(spark, folder, "feed_lines.parquet"), root))
    return customer_latest_result(spark, root)


def stream_arrival_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing log once and return arrivals, repeats and late lines per feed and hour."""
    root = job_folder(spark, "streams/arrival_monitor")
    _finish(start_arrival_monitor(read_feed_stream(spark, folder, "feed_lines.parquet"), root))
    return arrival_monitor_result(spark, root)


# Reference SQL (DuckDB dialect) for the final results: each equals its batch definition
# over the whole landing log, whatever the batch boundaries.
STREAM_DELIVERY_INGEST_SQL = INGEST_DELIVERY_QUARANTINE_SQL

STREAM_SALES_ENRICHMENT_SQL = warehouse_sql(f"""
, app AS ({SALES_INCREMENTAL_APPEND_SQL})
SELECT a.file_name, a.line_no, a.sls_order_nm AS order_number, p.product_key, c.customer_key, a.sls_order_dt AS order_date,
  a.sls_ship_dt AS shipping_date, a.sls_due_dt AS due_date, a.sls_sales AS sales_amount, a.sls_quantity AS quantity,
  a.sls_price AS price
FROM app a LEFT JOIN dim_products p ON a.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON a.sls_cust_id = c.customer_id""")

STREAM_DAILY_ORDER_REVENUE_SQL = f"""
SELECT sls_order_dt AS order_date, count(*) AS lines, count(DISTINCT sls_order_nm) AS orders, sum(sls_sales) AS revenue
FROM ({SALES_INCREMENTAL_APPEND_SQL}) a WHERE sls_order_dt IS NOT NULL GROUP BY 1"""

STREAM_CUSTOMER_LATEST_SQL = f"""
SELECT * FROM ({DELIVERED_CUSTOMERS_SQL}
SELECT cst_id, cst_key,
  CASE WHEN coalesce(trim(cst_firstname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_firstname, ' ') END AS cst_firstname,
  CASE WHEN coalesce(trim(cst_lastname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_lastname, ' ') END AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
    AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC, arrived_at DESC, line_no DESC) AS rn
  FROM dc) t WHERE rn = 1) x"""

STREAM_ARRIVAL_MONITOR_SQL = """
WITH f AS (SELECT *, min(arrived_at) OVER (PARTITION BY file_name, line_no) AS first_copy,
    min(arrived_at) FILTER (WHERE line_no = 1) OVER (PARTITION BY file_name) AS header_first FROM feed_lines)
SELECT feed, CAST(date_trunc('hour', arrived_at) AS TIMESTAMP) AS hour, count(*) AS lines,
  count(*) FILTER (WHERE arrived_at > first_copy) AS repeated_lines,
  count(*) FILTER (WHERE line_no > 1 AND arrived_at > header_first + INTERVAL 24 HOUR) AS late_lines
FROM f GROUP BY 1, 2"""
