"""A registry of customer keys that never change.

The dimension numbers its customers anew in every build. The registry instead only grows:
a customer gets the next free number when first seen and keeps it, so facts stored with a
key stay right when later deliveries add customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import assign_dense_keys
from tessera.plans.deliveries import DELIVERED_CUSTOMERS_SQL, usable_customers
from tessera.sources.bronze import read_table
from tessera.sources.feeds import classify
from tessera.storage.layers import Warehouse
from tessera.storage.workspace import job_folder

LAYER, TABLE = "registry", "customer_keys"
KEYS_DDL = "customer_id BIGINT, customer_key BIGINT, first_seen TIMESTAMP"


def register_customers(warehouse: Warehouse, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Give every customer without a key the next ones and return the whole registry.

    Customers of the master table ``customers`` come first, by id and without
    ``first_seen``; then those only in delivered ``lines``, by first arrival, then id.
    New keys follow the registry's row count and are published in one commit, so keys
    have no gaps, also after a failed run."""
    known = customers.select(F.col("cst_id").alias("customer_id"), F.lit(None).cast("timestamp").alias("arrived_at"))
    delivered = usable_customers(classify(lines)).select(F.col("cst_id").alias("customer_id"), "arrived_at")
    first = F.when(F.count("*") == F.count("arrived_at"), F.min("arrived_at"))
    seen = known.union(delivered).where("customer_id is not null").groupBy("customer_id").agg(first.alias("first_seen"))

    held = warehouse.tables(LAYER).get(TABLE, ([], 0))[1]
    registry = warehouse.read(LAYER, TABLE, schema=KEYS_DDL)
    new = seen.join(registry.select("customer_id"), "customer_id", "left_anti")
    order = [F.col("first_seen").asc_nulls_first(), F.col("customer_id")]
    numbered = assign_dense_keys(new, order, "customer_key")
    if numbered.rows:
        rows = numbered.frame.select("customer_id", (F.col("customer_key") + held).alias("customer_key"), "first_seen")
        warehouse.append_to_table(LAYER, "customers", TABLE, rows)
    return warehouse.read(LAYER, TABLE, schema=KEYS_DDL)


def stable_customer_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys that customers keep when later deliveries add others: new customers
    get the next numbers in order of arrival."""
    registry = Warehouse(spark, job_folder(spark, "key_registry"))
    return register_customers(registry, read_table(spark, folder, "crm_cust_info"), read_table(spark, folder, "feed_lines"))


# Reference SQL (DuckDB dialect). Every arrival of a line counts, so the lines are read
# once more for the arrivals of those that are taken.
STABLE_CUSTOMER_KEYS_SQL = DELIVERED_CUSTOMERS_SQL + """
, seen AS (
  SELECT cst_id, NULL::TIMESTAMPTZ AS first_seen FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT dc.cst_id, min(f.arrived_at) FROM dc JOIN feed_lines f ON f.file_name = dc.file_name AND f.line_no = dc.line_no
  WHERE dc.cst_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL) GROUP BY 1)
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY first_seen NULLS FIRST, cst_id) AS customer_key, first_seen
FROM seen"""
