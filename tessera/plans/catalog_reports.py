"""Product catalogue and history jobs: version history, cost changes, costing each
order line at the product version valid on its order date, interval anomalies, the
type-2 customer history and generic dense keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_iso_date
from tessera.operators.keys import assign_dense_keys
from tessera.plans.gold import Gold, gold_from_bronze, warehouse_sql
from tessera.plans.silver import (
    LOAD_INSTANT,
    clean_customer_columns,
    product_version_order,
    product_versions,
    silver_categories,
    silver_sales,
)
from tessera.sources.bronze import read_table


def product_catalog_summary(g: Gold) -> DataFrame:
    """Current catalogue per category, sub-category and product line: products, zero
    cost products, cost range and mean, oldest and newest start."""
    return g.dim_products.groupBy("category", "sub_category", "product_line").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("cost") == F.lit(0), F.lit(1))).alias("zero_cost"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.avg("cost").alias("avg_cost"),
        F.min("start_date").alias("oldest_start"),
        F.max("start_date").alias("newest_start"),
    )


PRODUCT_CATALOG_SUMMARY_SQL = warehouse_sql("""
SELECT category, sub_category, product_line, count(*) AS products, count(*) FILTER (WHERE cost = 0) AS zero_cost,
  min(cost) AS min_cost, max(cost) AS max_cost, avg(cost) AS avg_cost, min(start_date) AS oldest_start,
  max(start_date) AS newest_start
FROM dim_products GROUP BY 1, 2, 3""")


def product_version_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity interval, category, current flag and
    version number within its raw key. ``products`` comes from ``product_versions``."""
    cat = categories.select(F.col("id").alias("_id"), "cat", "subcat")
    joined = products.join(cat, F.col("cat_id") == F.col("_id"), "left")
    return joined.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        "cat_id",
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
        F.col("version").cast("int").alias("version"),
    )


PRODUCT_VERSION_HISTORY_SQL = warehouse_sql("""
, raw AS (SELECT prd_id, CAST(row_number() OVER (PARTITION BY prd_key ORDER BY
    CAST(strptime(trim(prd_start_dt, ' '), '%Y-%m-%d') AS DATE) ASC NULLS LAST, prd_id) AS INTEGER) AS version
  FROM crm_prd_info)
SELECT p.prd_id, p.prd_key AS product_number, p.cat_id, c.cat AS category, c.subcat AS sub_category,
  p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to,
  p.prd_end_dt IS NULL AS is_current, r.version
FROM silver_products p JOIN raw r USING (prd_id) LEFT JOIN silver_categories c ON p.cat_id = c.id""")


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Cost change of each product version against the previous version of the same
    raw key: old and new cost, difference and relative change."""
    w = Window.partitionBy("raw_prd_key").orderBy(*product_version_order())
    with_prev = products.withColumn("old_cost", F.lag("prd_cost").over(w)).where(F.col("version") > 1)
    change = (F.col("prd_cost") - F.col("old_cost")).cast("int")
    return with_prev.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        F.col("prd_start_dt").alias("valid_from"),
        "old_cost",
        F.col("prd_cost").alias("new_cost"),
        change.alias("change"),
        F.when(F.col("old_cost") != F.lit(0), change.cast("double") / F.col("old_cost")).alias("change_rate"),
    )


PRODUCT_COST_CHANGES_SQL = warehouse_sql("""
, raw AS (SELECT prd_id, prd_key AS raw_key, CAST(strptime(trim(prd_start_dt, ' '), '%Y-%m-%d') AS DATE) AS s
  FROM crm_prd_info),
v AS (SELECT p.prd_id, p.prd_key, p.prd_start_dt, p.prd_cost,
  lag(p.prd_cost) OVER (PARTITION BY r.raw_key ORDER BY r.s ASC NULLS LAST, p.prd_id) AS old_cost,
  row_number() OVER (PARTITION BY r.raw_key ORDER BY r.s ASC NULLS LAST, p.prd_id) AS version
  FROM silver_products p JOIN raw r USING (prd_id))
SELECT prd_id, prd_key AS product_number, prd_start_dt AS valid_from, old_cost, prd_cost AS new_cost,
  CAST(prd_cost - old_cost AS INTEGER) AS change,
  CASE WHEN old_cost <> 0 THEN (prd_cost - old_cost)::DOUBLE / old_cost END AS change_rate
FROM v WHERE version > 1""")


def version_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each distinct (product number, order date) of ``sales``, the product version
    valid on that date: start on or before it, end on or after it or open; the latest
    start, then the largest id, wins.

    The choice depends only on the pair, so it is made once per pair (a range join on
    the product number) rather than once per order line."""
    pairs = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_prd_key").alias("_pn"), F.col("sls_order_dt").alias("_d")
    ).distinct()
    v = products.select(
        F.col("prd_key").alias("_vpn"), "prd_id", "prd_cost", "cat_id", "prd_start_dt", "prd_end_dt"
    )
    cond = (
        (F.col("_pn") == F.col("_vpn"))
        & (F.col("prd_start_dt") <= F.col("_d"))
        & (F.col("prd_end_dt").isNull() | (F.col("_d") <= F.col("prd_end_dt")))
    )
    matched = pairs.join(v, cond)
    w = Window.partitionBy("_pn", "_d").orderBy(F.col("prd_start_dt").desc(), F.col("prd_id").desc())
    return matched.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "_pn", "_d", "prd_id", "prd_cost", "cat_id"
    )


def sales_at_version_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned order line with the product version valid on its order date, the
    unit cost of that version and the line margin (NULL when no version matches)."""
    chosen = version_at_order_date(sales, products)
    joined = sales.join(
        chosen, (F.col("sls_prd_key") == F.col("_pn")) & (F.col("sls_order_dt") == F.col("_d")), "left"
    )
    margin = F.col("sls_sales") - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint")
    return joined.select(
        F.col("sls_order_nm").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        "prd_id",
        F.col("prd_cost").alias("unit_cost"),
        margin.alias("margin"),
        "cat_id",
    )


VERSION_COST_SQL = """
, matched AS (SELECT s.sls_prd_key AS pn, s.sls_order_dt AS d, p.prd_id, p.prd_cost, p.cat_id,
    row_number() OVER (PARTITION BY s.sls_prd_key, s.sls_order_dt ORDER BY p.prd_start_dt DESC, p.prd_id DESC) AS rn
  FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM silver_sales) s
  JOIN silver_products p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
    AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)),
costed AS (SELECT s.sls_order_nm AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
  s.sls_sales AS sales_amount, s.sls_quantity AS quantity, m.prd_id, m.prd_cost AS unit_cost,
  s.sls_sales - s.sls_quantity * m.prd_cost AS margin, m.cat_id
  FROM silver_sales s LEFT JOIN (SELECT * FROM matched WHERE rn = 1) m ON s.sls_prd_key = m.pn AND s.sls_order_dt = m.d)"""

SALES_AT_VERSION_COST_SQL = warehouse_sql(VERSION_COST_SQL + """
SELECT order_number, product_number, order_date, sales_amount, quantity, prd_id, unit_cost, margin FROM costed""")


def margin_by_category_month(costed: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines, revenue, cost at the version valid on the order date, margin and margin
    rate per category and order month. A category id listed twice takes the first
    category name alphabetically."""
    names = categories.groupBy(F.col("id").alias("_id")).agg(F.min("cat").alias("category"))
    matched = costed.where(F.col("prd_id").isNotNull())
    joined = matched.join(names, F.col("cat_id") == F.col("_id"), "left")
    agg = joined.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint") * F.col("unit_cost")).alias("cost"),
    )
    margin = F.col("revenue") - F.col("cost")
    return agg.select(
        "category", "month", "lines", "revenue", "cost", margin.alias("margin"),
        F.when(F.col("revenue") != F.lit(0), margin.cast("double") / F.col("revenue")).alias("margin_rate"),
    )


MARGIN_BY_CATEGORY_MONTH_SQL = warehouse_sql(VERSION_COST_SQL + """
, names AS (SELECT id, min(cat) AS category FROM silver_categories GROUP BY 1),
agg AS (SELECT n.category, CAST(date_trunc('month', c.order_date) AS DATE) AS month, count(*) AS lines,
  sum(c.sales_amount) AS revenue, sum(c.quantity * c.unit_cost) AS cost
  FROM costed c LEFT JOIN names n ON c.cat_id = n.id WHERE c.prd_id IS NOT NULL GROUP BY 1, 2)
SELECT category, month, lines, revenue, cost, revenue - cost AS margin,
  CASE WHEN revenue <> 0 THEN (revenue - cost)::DOUBLE / revenue END AS margin_rate FROM agg""")


def product_interval_anomalies(products: DataFrame) -> DataFrame:
    """Product versions whose derived validity is odd: an end before the start
    ('inverted'), no start ('null_start'), or one of several current versions of the
    same product number ('multi_current'); the first that applies is reported."""
    current = F.col("prd_end_dt").isNull()
    per_number = products.groupBy(F.col("prd_key").alias("_pk")).agg(
        F.count(F.when(current, F.lit(1))).alias("_current")
    )
    joined = products.join(per_number, products["prd_key"].eqNullSafe(per_number["_pk"]))
    problem = (
        F.when(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit("inverted"))
        .when(F.col("prd_start_dt").isNull(), F.lit("null_start"))
        .when(current & (F.col("_current") > 1), F.lit("multi_current"))
    )
    return joined.select("prd_id", "prd_key", problem.alias("problem")).where(F.col("problem").isNotNull())


PRODUCT_INTERVAL_ANOMALIES_SQL = warehouse_sql("""
, c AS (SELECT prd_key, count(*) FILTER (WHERE prd_end_dt IS NULL) AS cur FROM silver_products GROUP BY 1)
SELECT * FROM (SELECT p.prd_id, p.prd_key,
  CASE WHEN p.prd_end_dt < p.prd_start_dt THEN 'inverted' WHEN p.prd_start_dt IS NULL THEN 'null_start'
    WHEN p.prd_end_dt IS NULL AND c.cur > 1 THEN 'multi_current' END AS problem
  FROM silver_products p JOIN c ON p.prd_key IS NOT DISTINCT FROM c.prd_key) t WHERE problem IS NOT NULL""")

STATE_COLUMNS = ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_history(records: DataFrame) -> DataFrame:
    """Type-2 history from dated customer records (``cst_create_date`` a DATE, raw name
    and code columns, and a ``_rank`` struct ordering records of the same id and date,
    smallest first): one row per run of consecutive records with the same cleaned names,
    marital status and gender, with validity dates.

    Windows are per customer id over that customer's distinct record dates only."""
    cleaned = clean_customer_columns(records.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull()))
    tie = [F.col("_rank").asc()] + [F.col(c).asc_nulls_last() for c in ("cst_key",) + STATE_COLUMNS]
    once = cleaned.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("cst_id", "cst_create_date").orderBy(*tie))
    ).where(F.col("_rn") == 1)
    by_date = Window.partitionBy("cst_id").orderBy("cst_create_date")
    state = F.struct(*STATE_COLUMNS)
    starts = once.withColumn("_prev", F.lag(state).over(by_date)).where(
        F.col("_prev").isNull() | (F.col("_prev") != state)
    )
    nxt = F.lead("cst_create_date").over(by_date)
    return starts.select(
        "cst_id",
        F.row_number().over(by_date).alias("version"),
        "cst_key",
        *STATE_COLUMNS,
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def _bronze_records(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "cst_id", "cst_key", *STATE_COLUMNS, parse_iso_date("cst_create_date").alias("cst_create_date"),
        F.struct(F.lit(1).alias("source"), F.lit(0).alias("arrival"), F.lit(0).alias("line")).alias("_rank"),
    )


def customer_history_scd2(bronze: DataFrame) -> DataFrame:
    """Type-2 history of each customer from the CRM records: one row per run of
    consecutive dated records with the same cleaned names, marital status and gender,
    with validity dates. Records of the same id and date count once (the smallest)."""
    return customer_history(_bronze_records(bronze))


def customer_history_merge(bronze: DataFrame, delivered: DataFrame) -> DataFrame:
    """Type-2 customer history with the delivered customer records folded in. On the
    same id and date a delivered record replaces the CRM one, and among delivered ones
    the later arrival (then the larger line number) wins, as in the upsert."""
    new = delivered.select(
        "cst_id", "cst_key", *STATE_COLUMNS, "cst_create_date",
        F.struct(
            F.lit(0).alias("source"),
            (-F.unix_micros(F.col("arrived_at"))).alias("arrival"),
            (-F.col("line_no")).alias("line"),
        ).alias("_rank"),
    )
    return customer_history(_bronze_records(bronze).unionByName(new))


CUSTOMER_HISTORY_SCD2_SQL = """
WITH c AS (
  SELECT cst_id, cst_key,
    CASE WHEN coalesce(trim(cst_firstname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_firstname, ' ') END AS cst_firstname,
    CASE WHEN coalesce(trim(cst_lastname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_lastname, ' ') END AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
      AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    CAST(strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE) AS d
  FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, d ORDER BY cst_key NULLS LAST,
  cst_firstname NULLS LAST, cst_lastname NULLS LAST, cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS rn FROM c) t
  WHERE rn = 1),
l AS (SELECT *, lag(cst_firstname) OVER w AS pf, lag(cst_lastname) OVER w AS pl, lag(cst_marital_status) OVER w AS pm,
  lag(cst_gndr) OVER w AS pg, lag(d) OVER w AS pd FROM o WINDOW w AS (PARTITION BY cst_id ORDER BY d)),
s AS (SELECT * FROM l WHERE pd IS NULL OR pf <> cst_firstname OR pl <> cst_lastname OR pm <> cst_marital_status
  OR pg <> cst_gndr)
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname, cst_lastname,
  cst_marital_status, cst_gndr, d AS valid_from, CAST(lead(d) OVER w - 1 AS DATE) AS valid_to,
  lead(d) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY cst_id ORDER BY d)"""


def dense_key_assignment(sales_bronze: DataFrame) -> DataFrame:
    """Distinct trimmed product numbers of the order lines keyed 1..N in binary string
    order, identical under any partitioning."""
    values = sales_bronze.select(F.trim("sls_prd_key").alias("sls_prd_key")).where(
        F.col("sls_prd_key").isNotNull()
    ).distinct()
    return assign_dense_keys(values, [F.col("sls_prd_key").asc()], "row_key").frame


DENSE_KEY_ASSIGNMENT_SQL = """
SELECT sls_prd_key, row_number() OVER (ORDER BY sls_prd_key) AS row_key
FROM (SELECT DISTINCT trim(sls_prd_key, ' ') AS sls_prd_key FROM crm_sales_details WHERE sls_prd_key IS NOT NULL) t"""


def product_catalog_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalogue per category, sub-category and product line: products, zero cost
    products, cost range and mean, oldest and newest start."""
    return product_catalog_summary(gold_from_bronze(spark, folder))


def product_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version with its validity interval, category, current flag and version
    number within its raw key."""
    products = product_versions(read_table(spark, folder, "crm_prd_info"))
    return product_version_history(products, silver_categories(read_table(spark, folder, "erp_px_cat_g1v2")))


def product_cost_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cost change of each product version against the previous version of the same raw key:
    old and new cost, difference and relative change."""
    return product_cost_changes(product_versions(read_table(spark, folder, "crm_prd_info")))


def _costed(spark: SparkSession, folder: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    sales = silver_sales(read_table(spark, folder, "crm_sales_details"), as_of)
    return sales_at_version_cost(sales, product_versions(read_table(spark, folder, "crm_prd_info")))


def sales_at_version_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned order line with the product version valid on its order date, the unit cost
    of that version and the line margin (NULL when no version matches)."""
    return _costed(spark, folder).drop("cat_id")


def margin_by_category_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue, cost at the version valid on the order date, margin and margin rate per
    category and order month."""
    categories = silver_categories(read_table(spark, folder, "erp_px_cat_g1v2"))
    return margin_by_category_month(_costed(spark, folder), categories)


def product_interval_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions whose derived validity is odd: an end before the start ('inverted'), no
    start ('null_start'), or one of several current versions of the same product number
    ('multi_current'); the first that applies is reported."""
    return product_interval_anomalies(product_versions(read_table(spark, folder, "crm_prd_info")))


def customer_history_scd2_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each customer: one row per run of consecutive dated records with the
    same cleaned names, marital status and gender, with validity dates."""
    return customer_history_scd2(read_table(spark, folder, "crm_cust_info"))


def dense_key_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed product numbers of the order lines keyed 1..N in binary string order,
    identical under any partitioning."""
    return dense_key_assignment(read_table(spark, folder, "crm_sales_details"))


def customer_history_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 customer history with the delivered customer records folded in."""
    from tessera.plans.deliveries import delivered_customers

    return customer_history_merge(
        read_table(spark, folder, "crm_cust_info"), delivered_customers(read_table(spark, folder, "feed_lines"))
    )


def _merge_history_sql() -> str:
    from tessera.plans.deliveries import DELIVERED_CUSTOMERS_SQL

    return DELIVERED_CUSTOMERS_SQL + """
, recs AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    CAST(strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE) AS d, 1 AS src, 0 AS arr, 0 AS ln
  FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
    0, -epoch_us(arrived_at), -line_no FROM dc),
c AS (SELECT cst_id, cst_key,
    CASE WHEN coalesce(trim(cst_firstname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_firstname, ' ') END AS cst_firstname,
    CASE WHEN coalesce(trim(cst_lastname, ' '), '') = '' THEN 'n/a' ELSE trim(cst_lastname, ' ') END AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
      AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    d, src, arr, ln FROM recs),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, d ORDER BY src, arr, ln, cst_key NULLS LAST,
  cst_firstname NULLS LAST, cst_lastname NULLS LAST, cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS rn FROM c) t
  WHERE rn = 1),
l AS (SELECT *, lag(cst_firstname) OVER w AS pf, lag(cst_lastname) OVER w AS pl, lag(cst_marital_status) OVER w AS pm,
  lag(cst_gndr) OVER w AS pg, lag(d) OVER w AS pd FROM o WINDOW w AS (PARTITION BY cst_id ORDER BY d)),
s AS (SELECT * FROM l WHERE pd IS NULL OR pf <> cst_firstname OR pl <> cst_lastname OR pm <> cst_marital_status
  OR pg <> cst_gndr)
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname, cst_lastname,
  cst_marital_status, cst_gndr, d AS valid_from, CAST(lead(d) OVER w - 1 AS DATE) AS valid_to,
  lead(d) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY cst_id ORDER BY d)"""


CUSTOMER_HISTORY_MERGE_SQL = _merge_history_sql()
