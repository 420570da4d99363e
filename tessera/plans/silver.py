"""Silver layer: the six bronze feeds cleaned into typed tables.

Each builder is a lazy DataFrame over one bronze table. All of them share one load
instant ``as_of``, stamped into ``dwh_create_date`` and used as the upper bound for
birth dates. Only the customer and product builders shuffle (one keyed window each);
the other four are a single projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.dates import bound_date, compact_number, parse_compact_date, parse_iso_date
from tessera.functions.measures import repair_amount, repair_price, strict_int
from tessera.functions.text import (
    blank_to_default,
    decode_codes,
    decode_country,
    remove_chars,
    replace_prefix,
    strip_prefix,
    substring_from,
    trim_spaces,
)
from tessera.operators.conform import conform, limit_text, stamp_load_time
from tessera.operators.dedup import latest_per_key
from tessera.operators.intervals import close_intervals, number_versions
from tessera.schemas import schema
from tessera.storage.layers import job_warehouse
from tessera.sources.bronze import read_table

# Load instant of the bundled warehouse jobs.
LOAD_INSTANT = dt.datetime(2025, 1, 1, 0, 0, 0)

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
CUSTOMER_TIE_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_record_order():
    """Newest record first, an undated record counting as newest; ties go to the
    smallest remaining raw values (NULLs last)."""
    return [F.col("cst_create_date").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in CUSTOMER_TIE_COLUMNS
    ]


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Apply the customer cleaning rules to raw customer columns, keeping the others."""
    return df.withColumns(
        {
            "cst_firstname": blank_to_default("cst_firstname"),
            "cst_lastname": blank_to_default("cst_lastname"),
            "cst_marital_status": decode_codes("cst_marital_status", codes.MARITAL_STATUS),
            "cst_gndr": decode_codes("cst_gndr", codes.CRM_GENDER),
        }
    )


def silver_customers(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """One current row per customer id: records without an id are dropped, the newest
    record per id wins (an undated record counts as newest), names are trimmed with
    blanks as 'n/a', and marital status and gender codes are decoded."""
    raw = bronze.where(F.col("cst_id").isNotNull()).withColumn(
        "cst_create_date", parse_iso_date("cst_create_date")
    )
    latest = latest_per_key(raw, ["cst_id"], customer_record_order())
    return conform(stamp_load_time(clean_customer_columns(latest), as_of), schema("silver.crm_cust_info"))


def product_version_order():
    """Versions of one raw product key: start ascending, undated last, then id."""
    return [F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last()]


def product_versions(bronze: DataFrame) -> DataFrame:
    """Product versions with silver columns plus ``raw_prd_key`` (the key before it is
    split) and ``version`` (1-based position within the raw key). The interval end and
    the version come from the same window, so Spark evaluates them in one pass."""
    typed = bronze.withColumn("prd_start_dt", parse_iso_date("prd_start_dt"))
    closed = close_intervals(typed, ["prd_key"], product_version_order(), "prd_start_dt", "prd_end_dt_derived")
    numbered = number_versions(closed, ["prd_key"], product_version_order(), "version")
    return numbered.select(
        "prd_id",
        replace_prefix("prd_key", 5, "-", "_").alias("cat_id"),
        substring_from("prd_key", 7).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_codes("prd_line", codes.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.col("prd_end_dt_derived").alias("prd_end_dt"),
        F.col("prd_key").alias("raw_prd_key"),
        "version",
    )


def silver_products(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Every product version with its key split into category id and product number,
    cost defaulted to 0, line decoded and an end date derived from the next version
    of the same raw key (the source's own end date is unreliable and ignored)."""
    return conform(stamp_load_time(product_versions(bronze), as_of), schema("silver.crm_prd_info"))


def clean_sales_columns(df: DataFrame) -> DataFrame:
    """Type raw order-line text and repair measures, both repairs from the raw values.

    Text becomes numbers in a projection of its own. Each number is used several times, and
    with its parsing repeated at every use the generated code is too long to be compiled."""
    numbers = {f"_{c}": compact_number(c) for c in SALES_DATES}
    typed = df.withColumns(
        {
            "sls_cust_id": strict_int("sls_cust_id", "bigint", "customer id"),
            "sls_sales": strict_int("sls_sales", "bigint", "sales amount"),
            "sls_quantity": strict_int("sls_quantity", "int", "quantity"),
            "sls_price": strict_int("sls_price", "bigint", "price"),
            **numbers,
        }
    )
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    dates = {c: parse_compact_date(c, number=F.col(f"_{c}")) for c in SALES_DATES}
    repaired = {"sls_sales": repair_amount(s, q, p), "sls_price": repair_price(s, q, p)}
    return typed.withColumns({**dates, **repaired}).drop(*numbers)


def silver_sales(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """Every order line typed: compact dates checked, amount and price repaired."""
    return conform(stamp_load_time(clean_sales_columns(bronze), as_of), schema("silver.crm_sales_details"))


def silver_demographics(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """ERP demographics: id prefix stripped, implausible birth dates nulled, gender decoded."""
    cleaned = bronze.select(
        strip_prefix("cid", codes.DEMOGRAPHIC_ID_PREFIX, codes.DEMOGRAPHIC_ID_STRIP).alias("cid"),
        bound_date(parse_iso_date("bdate"), codes.MIN_BIRTH_DATE, as_of).alias("bdate"),
        decode_codes("gen", codes.ERP_GENDER).alias("gen"),
    )
    return conform(stamp_load_time(cleaned, as_of), schema("silver.erp_cust_az12"))


def silver_locations(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """ERP locations: dashes removed from the id, country codes normalised."""
    cleaned = bronze.select(
        remove_chars("cid", "-").alias("cid"),
        decode_country("cntry", codes.COUNTRY).alias("cntry"),
    )
    return conform(stamp_load_time(cleaned, as_of), schema("silver.erp_loc_a101"))


def silver_categories(bronze: DataFrame, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """ERP category lookup with names trimmed; the id is kept as delivered."""
    cleaned = bronze.select(
        "id", trim_spaces("cat").alias("cat"), trim_spaces("subcat").alias("subcat"),
        trim_spaces("maintenance").alias("maintenance"),
    )
    return conform(stamp_load_time(cleaned, as_of), schema("silver.erp_px_cat_g1v2"))


# Silver builder per bronze table, in load order.
SILVER_BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(bronze: dict[str, DataFrame], as_of: dt.datetime = LOAD_INSTANT) -> dict[str, DataFrame]:
    """All six silver tables (lazy), keyed by source table name."""
    return {name: build(bronze[name], as_of) for name, build in SILVER_BUILDERS.items()}


def read_silver(spark: SparkSession, folder: str, as_of: dt.datetime = LOAD_INSTANT) -> dict[str, DataFrame]:
    """Silver tables computed from the bronze tables of ``folder``."""
    return {name: build(read_table(spark, folder, name), as_of) for name, build in SILVER_BUILDERS.items()}


def _refreshed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Build one silver table, replace the published one by it and return it."""
    built = SILVER_BUILDERS[table](read_table(spark, folder, table), LOAD_INSTANT)
    return job_warehouse(spark).refresh_table("silver", table, limit_text(built))


def silver_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per customer id: records without an id are dropped, the newest record
    per id wins (an undated record counts as newest), names are trimmed with blanks as 'n/a',
    and marital status and gender codes are decoded."""
    return _refreshed(spark, folder, "crm_cust_info")


def silver_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version with its key split into category id and product number, cost
    defaulted to 0, line decoded and an end date derived from the next version of the same raw
    key (the source's own end date is unreliable and ignored)."""
    return _refreshed(spark, folder, "crm_prd_info")


def silver_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line typed: compact dates checked, amount and price repaired."""
    return _refreshed(spark, folder, "crm_sales_details")


def silver_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    """ERP demographics: id prefix stripped, implausible birth dates nulled, gender decoded."""
    return _refreshed(spark, folder, "erp_cust_az12")


def silver_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """ERP locations: dashes removed from the id, country codes normalised."""
    return _refreshed(spark, folder, "erp_loc_a101")


def silver_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """ERP category lookup with names trimmed; the id is kept as delivered."""
    return _refreshed(spark, folder, "erp_px_cat_g1v2")


# Reference SQL (DuckDB dialect) for each silver table over the bronze tables, used by
# the tests to state independently what the builders return.
SILVER_SQL = {
    "silver_customers": """
SELECT cst_id, cst_key,
  CASE WHEN coalesce(trim(cst_firstname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_firstname, ' ') END AS cst_firstname,
  CASE WHEN coalesce(trim(cst_lastname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_lastname, ' ') END AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
  cst_create_date,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT b.* REPLACE (CAST(strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE) AS cst_create_date),
    row_number() OVER (PARTITION BY cst_id ORDER BY CAST(strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE) DESC NULLS FIRST,
      cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
      cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM crm_cust_info b WHERE cst_id IS NOT NULL) t
WHERE rn = 1""",
    "silver_products": """
SELECT prd_id,
  replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  substring(prd_key, 7) AS prd_key,
  prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
    WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  start_dt AS prd_start_dt,
  CAST(lead(start_dt) OVER (PARTITION BY prd_key ORDER BY start_dt ASC NULLS LAST, prd_id) - 1 AS DATE) AS prd_end_dt,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, CAST(strptime(trim(prd_start_dt, ' '), '%Y-%m-%d') AS DATE) AS start_dt FROM crm_prd_info) p""",
    "silver_sales": """
SELECT sls_order_nm, sls_prd_key, CAST(trim(sls_cust_id, ' ') AS BIGINT) AS sls_cust_id,
  CASE WHEN sls_order_dt IS NULL OR CAST(trim(sls_order_dt, ' ') AS BIGINT) = 0 OR length(sls_order_dt) <> 8 THEN NULL
    ELSE CAST(strptime(sls_order_dt, '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN sls_ship_dt IS NULL OR CAST(trim(sls_ship_dt, ' ') AS BIGINT) = 0 OR length(sls_ship_dt) <> 8 THEN NULL
    ELSE CAST(strptime(sls_ship_dt, '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN sls_due_dt IS NULL OR CAST(trim(sls_due_dt, ' ') AS BIGINT) = 0 OR length(sls_due_dt) <> 8 THEN NULL
    ELSE CAST(strptime(sls_due_dt, '%Y%m%d') AS DATE) END AS sls_due_dt,
  CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END AS sls_sales,
  CAST(q AS INTEGER) AS sls_quantity,
  CASE WHEN p IS NULL OR p <= 0 THEN s // nullif(q, 0) ELSE p END AS sls_price,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, CAST(trim(sls_sales, ' ') AS BIGINT) AS s, CAST(trim(sls_quantity, ' ') AS BIGINT) AS q,
  CAST(trim(sls_price, ' ') AS BIGINT) AS p FROM crm_sales_details) r""",
    "silver_demographics": """
SELECT CASE WHEN cid LIKE 'NA%' THEN substring(cid, 4) ELSE cid END AS cid,
  CASE WHEN b < DATE '1924-01-01' OR b > TIMESTAMP '2025-01-01 00:00:00' THEN NULL ELSE b END AS bdate,
  CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
    ELSE 'n/a' END AS gen,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, CAST(strptime(trim(bdate, ' '), '%Y-%m-%d') AS DATE) AS b FROM erp_cust_az12) d""",
    "silver_locations": """
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN trim(cntry, ' ') = 'DE' THEN 'GERMANY' WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
    WHEN coalesce(trim(cntry, ' '), '') = '' THEN 'n/a' ELSE trim(cntry, ' ') END AS cntry,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101""",
    "silver_categories": """
SELECT id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2""",
}
