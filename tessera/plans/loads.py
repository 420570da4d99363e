"""Warehouse loads: refresh silver from bronze, publish gold from silver, run both end
to end, and export the fact partitioned by month.

Each layer is written under a fresh run folder and committed only when every table
of it is written (see ``tessera.storage.layers``), so readers never mix tables of two
loads and a failed load changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.conform import limit_text
from tessera.plans.gold import gold_from_bronze, publish_gold, warehouse_sql
from tessera.plans.silver import LOAD_INSTANT, SILVER_BUILDERS, build_silver
from tessera.sources.bronze import folder_state, read_bronze
from tessera.storage.layers import Warehouse, job_warehouse, report
from tessera.storage.workspace import fresh_folder


def _label(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def _silver_to_write(bronze: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    return {name: limit_text(frame) for name, frame in build_silver(bronze, as_of).items()}


def load_silver(warehouse: Warehouse, bronze: dict[str, DataFrame], as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Refresh all six silver tables from bronze with one load instant; publish all six
    or none. Text over the column limit fails the load. Returns rows written per table."""
    run, counts = warehouse.write_layer("silver", _label(as_of), _silver_to_write(bronze, as_of))
    warehouse.publish_views("silver", run, list(counts))
    return report(warehouse.spark, "silver", counts)


def load_gold(warehouse: Warehouse, silver: dict[str, DataFrame], label: str) -> DataFrame:
    """Publish the two dimensions and the fact together and report the rows written."""
    gold = publish_gold(warehouse, silver, label)
    counts = (gold.customer_rows, gold.product_rows, gold.fact_rows)
    return report(warehouse.spark, "gold", dict(zip(("dim_customers", "dim_products", "fact_sales"), counts)))


def warehouse_refresh(
    warehouse: Warehouse, bronze: dict[str, DataFrame], as_of: dt.datetime = LOAD_INSTANT, state: str = ""
) -> DataFrame:
    """Silver refresh then gold publish for one load instant. If the last refresh of the
    same instant and bronze ``state`` stopped between the two, it resumes at gold; in all
    other cases silver is built anew."""
    label = _label(as_of) + state
    current, published = warehouse.current_run("silver", label), warehouse.current_run("gold", label)
    if current is None or (published is not None and published[0] >= current[0]):
        run, silver_counts = warehouse.write_layer("silver", label, _silver_to_write(bronze, as_of))
    else:
        run, silver_counts = current
    warehouse.publish_views("silver", run, list(silver_counts))
    silver = {name: warehouse.read("silver", name, run) for name in SILVER_BUILDERS}
    gold_report = load_gold(warehouse, silver, label)
    return report(warehouse.spark, "silver", silver_counts).unionByName(gold_report)


def load_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all six silver tables from bronze with one load instant; publish all six or
    none."""
    return load_silver(job_warehouse(spark), read_bronze(spark, folder))


def load_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key and store both dimensions, then build the fact from the stored dimensions so it
    carries exactly their keys; publish the three relations together."""
    warehouse = job_warehouse(spark)
    return load_gold(warehouse, build_silver(read_bronze(spark, folder)), _label(LOAD_INSTANT))


def warehouse_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver refresh then gold publish for one load instant."""
    warehouse = job_warehouse(spark)
    return warehouse_refresh(warehouse, read_bronze(spark, folder), state=folder_state(spark, folder))


def export_fact_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by order year and month (undated lines in one NULL
    partition), replacing only the partitions present in this export. Rows are range
    partitioned on (year, month, order number) so each task writes one or two months and
    a busy month is spread over several tasks. Returns rows per written partition, read
    back from the folder."""
    dated = fact.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        dated.repartitionByRange(n, F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), "order_number")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )
    written = fact.sparkSession.read.parquet(path)
    return written.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def export_fact_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by order year and month (undated lines in one NULL
    partition), replacing only the partitions present in this export."""
    return export_fact_by_month(gold_from_bronze(spark, folder).fact_sales, fresh_folder(spark, "fact_by_month"))




# Reference SQL (DuckDB dialect) for the load reports.

LOAD_SILVER_SQL = warehouse_sql("""
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS rows
UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)""")

LOAD_GOLD_SQL = warehouse_sql("""
SELECT 'gold' AS layer, 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows
UNION ALL SELECT 'gold', 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)""")

WAREHOUSE_REFRESH_SQL = warehouse_sql("""
SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS rows
UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'gold', 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)""")

EXPORT_FACT_BY_MONTH_SQL = warehouse_sql("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, count(*) AS rows
FROM fact_sales GROUP BY 1, 2""")


def load_bronze_files(
    warehouse: Warehouse, files: dict[str, str], label: str = "csv", line_breaks: bool = False
) -> DataFrame:
    """Land one CSV file (or folder of files) per bronze table and publish the six
    tables together; a malformed row, a bad integer or an over-long value in any file
    fails the load and leaves the bronze layer as it was. ``line_breaks`` allows them
    inside quotes. Returns rows per table."""
    from tessera.sources.csv import read_feed_csv, type_bronze

    spark = warehouse.spark
    frames = {table: type_bronze(read_feed_csv(spark, path, table, line_breaks), table) for table, path in files.items()}
    run, counts = warehouse.write_layer("bronze", label, frames)
    warehouse.publish_views("bronze", run, list(counts))
    return report(spark, "bronze", counts)
