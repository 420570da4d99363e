"""The bronze layer: raw CRM and ERP extracts as delivered, one Parquet table each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Source feeds in load order: three CRM feeds, then three ERP feeds.
BRONZE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

# Column layout of each feed, in file order (files bind to these by position).
FEED_COLUMNS = {
    "crm_cust_info": (
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
    ),
    "crm_prd_info": ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"),
    "crm_sales_details": (
        "sls_order_nm", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        "sls_sales", "sls_quantity", "sls_price",
    ),
    "erp_cust_az12": ("cid", "bdate", "gen"),
    "erp_loc_a101": ("cid", "cntry"),
    "erp_px_cat_g1v2": ("id", "cat", "subcat", "maintenance"),
}

# Bronze column types; everything not listed is text.
BRONZE_TYPES = {"cst_id": "BIGINT", "prd_id": "BIGINT", "prd_cost": "INT"}


def bronze_ddl(table: str) -> str:
    """Spark DDL of a bronze table."""
    return ", ".join(f"{c} {BRONZE_TYPES.get(c, 'STRING')}" for c in FEED_COLUMNS[table])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six bronze tables of a folder, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in BRONZE_TABLES}


def folder_state(spark: SparkSession, folder: str) -> str:
    """A digest of the sizes, file counts and change times of the bronze tables in a
    folder, which changes when one of them is written again."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for table in BRONZE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
        files = path.getFileSystem(conf)
        if files.exists(path):
            held = files.getContentSummary(path)
            changed = files.getFileStatus(path).getModificationTime()
            found.append((table, held.getLength(), held.getFileCount(), changed))
    return hashlib.sha256(repr(found).encode()).hexdigest()[:12]
