"""Estimates with stated error bounds, for questions where exact answers cost a full
shuffle of every distinct value: distinct buyers per month (HyperLogLog), order value
percentiles (approximate quantile summaries) and products on at least 1% of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.gold import Gold, gold_from_bronze, warehouse_sql
from tessera.plans.sales_reports import order_summary
from tessera.plans.silver import silver_sales
from tessera.sources.bronze import read_table

# Base-2 logarithm of the registers per month; the standard error is about 0.8%.
DISTINCT_SKETCH_SIZE = 14


def approx_distinct_customers_by_month(sales: DataFrame) -> DataFrame:
    """Per order month: estimated distinct buying customers (a HyperLogLog sketch, which
    holds small sets exactly) and the exact line count, in one pass."""
    lines = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    sketch = F.hll_sketch_agg("sls_cust_id", DISTINCT_SKETCH_SIZE)
    return lines.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.hll_sketch_estimate(sketch).alias("approx_customers"), F.count(F.lit(1)).alias("lines")
    )


# Percentile summary accuracy: rank error at most 1/ACCURACY of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Per order year: orders and the 50th, 90th and 99th percentile order value, each a
    real order value within 1/PERCENTILE_ACCURACY of the exact rank."""
    dated = orders.where(F.col("order_date").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = dated.groupBy(F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select(
        "year", "orders", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitter_products(sales_bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers on at least ``share`` of all order lines with a product number,
    with their line counts. Counts are combined map-side, so a best-seller costs one
    partial row per task; the reported counts are exact, well within the error bound."""
    lines = sales_bronze.where(F.col("sls_prd_key").isNotNull())
    counts = lines.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.count()
    return counts.where(F.col("approx_lines") >= F.lit(share * total))


HEAVY_HITTER_PRODUCTS_SQL = """
SELECT sls_prd_key, count(*) AS approx_lines FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL)"""

# Exact answers the estimates are tested against.
EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = warehouse_sql("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(DISTINCT sls_cust_id) AS customers,
  count(*) AS lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1""")

EXACT_ORDER_VALUES_BY_YEAR_SQL = warehouse_sql("""
SELECT CAST(year(order_date) AS INTEGER) AS year, amount FROM (
  SELECT order_number, min(order_date) AS order_date, sum(sales_amount) AS amount FROM fact_sales GROUP BY 1) o
WHERE order_date IS NOT NULL""")


def approx_distinct_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: estimated distinct buying customers (HyperLogLog) and the exact
    line count."""
    return approx_distinct_customers_by_month(silver_sales(read_table(spark, folder, "crm_sales_details")))


def approx_order_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year: orders and the 50th, 90th and 99th percentile order value, each a real
    order value within 1/PERCENTILE_ACCURACY of the exact rank."""
    g: Gold = gold_from_bronze(spark, folder)
    return approx_order_value_quantiles(order_summary(g))


def heavy_hitter_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product numbers on at least ``share`` of all order lines with a product number, with
    their line counts."""
    return heavy_hitter_products(read_table(spark, folder, "crm_sales_details"))
