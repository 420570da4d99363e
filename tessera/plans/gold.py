"""Gold layer: the star schema.

``dim_customers`` joins CRM customers with ERP demographics and location;
``dim_products`` is the current product catalogue with categories; ``fact_sales``
links every cleaned order line to both dimensions through their surrogate keys.

Surrogate keys are dense 1..N in a total order. They are assigned once per build by
the distributed key assigner (checkpointed), and the fact is joined against those
same keyed frames, so fact and dimensions always agree.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codes import UNKNOWN
from tessera.operators.conform import conform
from tessera.operators.keys import KeyedFrame, assign_dense_keys
from tessera.operators.lookup import left_lookup
from tessera.plans.silver import LOAD_INSTANT, SILVER_SQL, read_silver
from tessera.schemas import schema
from tessera.sources.bronze import folder_state
from tessera.storage.layers import Warehouse, job_warehouse

CUSTOMER_KEY_ORDER = (
    "customer_id", "customer_number", "first_name", "last_name", "gender", "birth_date", "country",
    "marital_status", "create_date",
)
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "category", "sub_category", "maintenance")


@dataclass(frozen=True)
class Gold:
    """The three gold relations of one build, with the dimensions' row counts."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int
    product_rows: int
    fact_rows: int | None = None


def customer_rows(silver: dict[str, DataFrame]) -> DataFrame:
    """Customer dimension rows before keys: each customer with its ERP demographics and
    country (left joins on the customer number; repeated ERP ids multiply rows)."""
    c = silver["crm_cust_info"]
    d = silver["erp_cust_az12"].select(F.col("cid").alias("d_cid"), "bdate", "gen")
    loc = silver["erp_loc_a101"].select(F.col("cid").alias("l_cid"), "cntry")
    with_demographics = left_lookup(c, d, "cst_key", "d_cid", d.count())
    joined = left_lookup(with_demographics, loc, "cst_key", "l_cid", loc.count())
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.when(F.col("cst_gndr") != F.lit(UNKNOWN), F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("gen"), F.lit(UNKNOWN)))
        .alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_rows(silver: dict[str, DataFrame]) -> DataFrame:
    """Product dimension rows before keys: the latest version of each raw product key
    with its category (a repeated category id multiplies rows)."""
    p = silver["crm_prd_info"].where(F.col("prd_end_dt").isNull())
    cat = silver["erp_px_cat_g1v2"].select("id", "cat", "subcat", "maintenance")
    # The category lookup is a fixed list (a few dozen rows); Spark's size
    # check on the scanned file decides whether it is broadcast.
    joined = p.join(cat, p["cat_id"] == cat["id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("sub_category"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        "prd_line",
        F.col("prd_start_dt").alias("start_date"),
    ).withColumnRenamed("prd_line", "product_line")


def dim_customers(silver: dict[str, DataFrame]) -> KeyedFrame:
    """Customer dimension keyed 1..N by customer id, ties by the other columns."""
    keyed = assign_dense_keys(
        customer_rows(silver), [F.col(c).asc_nulls_last() for c in CUSTOMER_KEY_ORDER], "customer_key"
    )
    return KeyedFrame(conform(keyed.frame, schema("gold.dim_customers")), keyed.rows)


def dim_products(silver: dict[str, DataFrame]) -> KeyedFrame:
    """Product dimension keyed 1..N by start date (undated last), product number, id."""
    keyed = assign_dense_keys(
        product_rows(silver), [F.col(c).asc_nulls_last() for c in PRODUCT_KEY_ORDER], "product_key"
    )
    return KeyedFrame(conform(keyed.frame, schema("gold.dim_products")), keyed.rows)


def fact_sales(
    sales: DataFrame,
    customers: KeyedFrame,
    products: KeyedFrame,
    keep_natural_keys: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every cleaned order line with its product and customer surrogate keys. Lines link
    to the current product version; unmatched lookups leave a NULL key. With
    ``keep_natural_keys`` the raw customer id and product number are kept too; columns
    named in ``carry`` are passed through in front."""
    p = products.frame.select(F.col("product_number").alias("_pn"), "product_key")
    c = customers.frame.select(F.col("customer_id").alias("_cid"), "customer_key")
    with_product = left_lookup(sales, p, "sls_prd_key", "_pn", products.rows)
    with_both = left_lookup(with_product, c, "sls_cust_id", "_cid", customers.rows)
    return with_both.select(
        *carry,
        F.col("sls_order_nm").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *([F.col("sls_cust_id"), F.col("sls_prd_key")] if keep_natural_keys else []),
    )


def build_gold(silver: dict[str, DataFrame]) -> Gold:
    """Key both dimensions once, then derive the fact from those keyed frames."""
    customers = dim_customers(silver)
    products = dim_products(silver)
    fact = fact_sales(silver["crm_sales_details"], customers, products)
    return Gold(customers.frame, products.frame, fact, customers.rows, products.rows)


def publish_gold(warehouse: Warehouse, silver: dict[str, DataFrame], label: str) -> Gold:
    """Key and store both dimensions, then build the fact from the stored dimensions so
    it carries exactly their keys; publish the three relations together."""
    run = warehouse.new_run(label)

    def stored(name: str, frame: DataFrame) -> KeyedFrame:
        rows = warehouse.write_table("gold", run, name, frame)
        return KeyedFrame(warehouse.read_written("gold", run, name), rows)

    customers = stored("dim_customers", dim_customers(silver).frame)
    products = stored("dim_products", dim_products(silver).frame)
    fact = stored("fact_sales", fact_sales(silver["crm_sales_details"], customers, products))
    counts = {"dim_customers": customers.rows, "dim_products": products.rows, "fact_sales": fact.rows}
    warehouse.commit("gold", run, label, counts)
    warehouse.publish_views("gold", run, list(counts))
    return Gold(customers.frame, products.frame, fact.frame, customers.rows, products.rows, fact.rows)


_BUILDS: dict[tuple[str, str, dt.datetime], tuple[str, Gold]] = {}


def gold_from_bronze(spark: SparkSession, folder: str, as_of: dt.datetime = LOAD_INSTANT) -> Gold:
    """Gold relations built from the bronze tables of ``folder`` through silver.

    They are published once per Spark application, folder and load instant, and every
    report of the session reads the columns it needs from them. They are built again
    when the bronze tables have changed."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), as_of)
    state = folder_state(spark, folder)
    if key not in _BUILDS or _BUILDS[key][0] != state:
        _BUILDS[key] = state, publish_gold(job_warehouse(spark), read_silver(spark, folder, as_of), "reports")
    return _BUILDS[key][1]


def forget_gold_builds() -> None:
    """Drop remembered gold builds so the next report rebuilds from bronze."""
    _BUILDS.clear()


def dim_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension keyed 1..N by customer id, ties by the other columns."""
    built = dim_customers(read_silver(spark, folder)).frame
    return job_warehouse(spark).refresh_table("gold", "dim_customers", built)


def dim_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension keyed 1..N by start date (undated last), product number, id."""
    built = dim_products(read_silver(spark, folder)).frame
    return job_warehouse(spark).refresh_table("gold", "dim_products", built)


def fact_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned order line with its product and customer surrogate keys."""
    return gold_from_bronze(spark, folder).fact_sales


# Reference SQL (DuckDB dialect) for the gold relations, on top of SILVER_SQL.
GOLD_SQL = {
    "dim_customers": """
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, customer_number NULLS LAST, first_name NULLS LAST,
    last_name NULLS LAST, gender NULLS LAST, birth_date NULLS LAST, country NULLS LAST, marital_status NULLS LAST,
    create_date NULLS LAST) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name,
    CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
    d.bdate AS birth_date, l.cntry AS country, c.cst_marital_status AS marital_status,
    c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid) base""",
    "dim_products": """
SELECT row_number() OVER (ORDER BY start_date NULLS LAST, product_number NULLS LAST, product_id NULLS LAST,
    category NULLS LAST, sub_category NULLS LAST, maintenance NULLS LAST) AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
    c.cat AS category, c.subcat AS sub_category, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
    p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
  WHERE p.prd_end_dt IS NULL) base""",
    "fact_sales": """
SELECT s.sls_order_nm AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
  s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id""",
}

# Every silver and gold relation as common table expressions, to prefix report SQL.
WAREHOUSE_SQL = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in {**SILVER_SQL, **GOLD_SQL}.items())


def warehouse_sql(body: str) -> str:
    """Reference SQL for a query over the warehouse relations: ``body`` is either a
    SELECT or further ``, name AS (...)`` definitions followed by a SELECT."""
    body = body.strip()
    return WAREHOUSE_SQL + ("\n" if body.startswith(",") else "\n") + body


def relation_sql(name: str) -> str:
    """Reference SQL returning one silver or gold relation."""
    return warehouse_sql(f"SELECT * FROM {name}")


DIM_CUSTOMERS_SQL = relation_sql("dim_customers")
DIM_PRODUCTS_SQL = relation_sql("dim_products")
FACT_SALES_SQL = relation_sql("fact_sales")
SILVER_CUSTOMERS_SQL = relation_sql("silver_customers")
SILVER_PRODUCTS_SQL = relation_sql("silver_products")
SILVER_SALES_SQL = relation_sql("silver_sales")
SILVER_DEMOGRAPHICS_SQL = relation_sql("silver_demographics")
SILVER_LOCATIONS_SQL = relation_sql("silver_locations")
SILVER_CATEGORIES_SQL = relation_sql("silver_categories")
