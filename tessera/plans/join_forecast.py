"""Forecast how many rows the joins behind the gold tables give, before running them.

A left join gives one row for each left row, and more only where a key is repeated on the
right. So the forecast counts rows per key: on the right to find the repeated keys, which
are few, and on the left for just those. It never makes the joined rows, and a key that is
very frequent on both sides is one pair of numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.gold import customer_rows, product_rows, warehouse_sql
from tessera.plans.silver import read_silver


@dataclass(frozen=True)
class Lookup:
    """A left join that is planned: two relations and the columns to be equal."""

    name: str
    left: DataFrame
    left_on: str
    right: DataFrame
    right_on: str


def forecast_join(lookup: Lookup) -> DataFrame:
    """One row: exact row counts of both sides, and bounds of the joined row count. The
    counts per key are exact, so both bounds are the count itself."""
    right = lookup.right.groupBy(F.col(lookup.right_on).alias("_key")).agg(F.count("*").alias("_right"))
    repeated = right.where("_right > 1 and _key is not null")
    left = lookup.left.select(F.col(lookup.left_on).alias("_key")).join(repeated.select("_key"), "_key", "left_semi")
    both = left.groupBy("_key").agg(F.count("*").alias("_left")).join(repeated, "_key")
    sums = {
        "left_rows": lookup.left.agg(F.count("*").alias("n")), "right_rows": right.agg(F.sum("_right").alias("n")),
        "_more": both.agg(F.sum(F.col("_left") * (F.col("_right") - 1)).alias("n")),
    }
    named = reduce(DataFrame.union, (frame.select(F.lit(name).alias("name"), "n") for name, frame in sums.items()))
    row = named.agg(*(F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name) for name in sums))
    rows = F.col("left_rows") + F.col("_more")
    return row.select(
        F.lit(lookup.name).alias("join_name"), "left_rows", "right_rows", rows.alias("low_rows"), rows.alias("high_rows")
    )


def gold_lookups(silver: dict[str, DataFrame]) -> list[Lookup]:
    """The joins that build the dimensions and the fact from the silver tables."""
    customers, products, sales = (silver[name] for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details"))
    current = products.where("prd_end_dt is null")
    return [
        Lookup("demographics", customers, "cst_key", silver["erp_cust_az12"], "cid"),
        Lookup("location", customers, "cst_key", silver["erp_loc_a101"], "cid"),
        Lookup("category", current, "cat_id", silver["erp_px_cat_g1v2"], "id"),
        Lookup("customer", sales, "sls_cust_id", customer_rows(silver), "customer_id"),
        Lookup("product", sales, "sls_prd_key", product_rows(silver), "product_number"),
    ]


def join_fanout_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each join behind the gold tables will give, to catch joins that
    multiply rows before they run."""
    return reduce(DataFrame.union, map(forecast_join, gold_lookups(read_silver(spark, folder))))


# Reference SQL (DuckDB dialect): the joins themselves.
_JOINS = {
    "demographics": ("silver_customers", "cst_key", "silver_demographics", "cid"),
    "location": ("silver_customers", "cst_key", "silver_locations", "cid"),
    "category": ("(SELECT * FROM silver_products WHERE prd_end_dt IS NULL)", "cat_id", "silver_categories", "id"),
    "customer": ("silver_sales", "sls_cust_id", "dim_customers", "customer_id"),
    "product": ("silver_sales", "sls_prd_key", "dim_products", "product_number"),
}
JOIN_FANOUT_FORECAST_SQL = warehouse_sql(", x AS (" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS join_name, (SELECT count(*) FROM {left} l) AS left_rows, (SELECT count(*) FROM {right}) AS right_rows,
  (SELECT count(*) FROM {left} l LEFT JOIN {right} r ON l.{left_on} = r.{right_on}) AS n"""
    for name, (left, left_on, right, right_on) in _JOINS.items()
) + ")\nSELECT join_name, left_rows, right_rows, n AS low_rows, n AS high_rows FROM x")
