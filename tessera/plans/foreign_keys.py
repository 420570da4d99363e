"""Find which columns could serve as foreign keys of a warehouse that declares none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.silver import SILVER_SQL, read_silver

#: Columns can be compared when their types are of one kind.
KINDS = {"int": "number", "bigint": "number", "date": "date", "string": "text"}


def _values(table: str, frame: DataFrame) -> DataFrame:
    """(kind, value, table_name, column_name, n): how often each column holds each value."""
    cells = [
        F.struct(
            F.lit(KINDS[kind]).alias("kind"), F.col(name).cast("string").alias("value"), F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
        )
        for name, kind in frame.dtypes
        if kind in KINDS
    ]
    cells = frame.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("value is not null")
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("n"))


def foreign_key_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """For each pair of comparable columns of two tables that share a value: how many of
    the first column's values occur in the second, and whether those are unique there.

    All columns are read in one pass. Values are counted per column, then brought together:
    a value meets the columns that hold it, never the rows, so a very common value costs no
    more than a rare one. Whole numbers, dates and text are compared among themselves."""
    counts = reduce(DataFrame.union, (_values(name, frame) for name, frame in tables.items()))
    holder = F.struct("table_name", "column_name", "n")
    held = counts.groupBy("kind", "value").agg(F.collect_list(holder).alias("holders"))
    # A column that holds a value more than once is no unique key; it is listed with itself.
    pairs = held.select(F.explode("holders").alias("one"), "holders").select("one", F.explode("holders").alias("two"))
    same_table = F.col("one.table_name") == F.col("two.table_name")
    same = same_table & (F.col("one.column_name") == F.col("two.column_name"))
    found = pairs.where(~same_table | same).groupBy(
        F.col("one.table_name").alias("table_name"), F.col("one.column_name").alias("column_name"),
        F.col("two.table_name").alias("ref_table"), F.col("two.column_name").alias("ref_column"),
    ).agg(F.sum("one.n").alias("matched"), F.max("two.n").alias("most"))
    # One row for each pair of columns, however much data there is.
    own = found.where("table_name = ref_table")
    filled = own.select("table_name", "column_name", F.col("matched").alias("filled"))
    unique = own.select("ref_table", "ref_column", (F.col("most") == 1).alias("ref_unique"))
    joined = found.where("table_name != ref_table").join(filled, ["table_name", "column_name"]).join(
        unique, ["ref_table", "ref_column"]
    )
    return joined.select(
        "table_name", "column_name", "ref_table", "ref_column", "filled", "matched",
        (F.col("matched") / F.col("filled")).alias("coverage"), "ref_unique",
    )


def foreign_key_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the cleaned tables could serve as foreign keys: how far the values
    of each occur in columns of other tables."""
    return foreign_key_candidates(read_silver(spark, folder))


# Reference SQL (DuckDB dialect): every pair of columns joined on its values.
_COLUMNS = {
    "crm_cust_info": "n cst_id,t cst_key,t cst_firstname,t cst_lastname,t cst_marital_status,t cst_gndr,d cst_create_date",
    "crm_prd_info": "n prd_id,t cat_id,t prd_key,t prd_nm,n prd_cost,t prd_line,d prd_start_dt,d prd_end_dt",
    "crm_sales_details": "t sls_order_nm,t sls_prd_key,n sls_cust_id,d sls_order_dt,d sls_ship_dt,d sls_due_dt,n sls_sales,"
    "n sls_quantity,n sls_price",
    "erp_cust_az12": "t cid,d bdate,t gen",
    "erp_loc_a101": "t cid,t cntry",
    "erp_px_cat_g1v2": "t id,t cat,t subcat,t maintenance",
}
_CELLS = "\nUNION ALL ".join(
    f"SELECT '{kind}' AS k, '{table}' AS t, '{column}' AS c, CAST({column} AS VARCHAR) AS v FROM {view} WHERE {column} IS NOT NULL"
    for (table, columns), view in zip(_COLUMNS.items(), SILVER_SQL)
    for kind, column in (entry.split() for entry in columns.split(","))
)
FOREIGN_KEY_CANDIDATES_SQL = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in SILVER_SQL.items()) + f"""
, cells AS ({_CELLS}),
n AS (SELECT k, t, c, v, count(*) AS n FROM cells GROUP BY ALL),
f AS (SELECT t, c, sum(n) AS filled, max(n) = 1 AS single FROM n GROUP BY ALL),
m AS (SELECT a.t, a.c, b.t AS rt, b.c AS rc, sum(a.n) AS matched FROM n a JOIN n b ON a.k = b.k AND a.v = b.v AND a.t <> b.t GROUP BY ALL)
SELECT m.t AS table_name, m.c AS column_name, rt AS ref_table, rc AS ref_column, CAST(f.filled AS BIGINT) AS filled,
  CAST(matched AS BIGINT) AS matched, CAST(matched / f.filled AS DOUBLE) AS coverage, r.single AS ref_unique
FROM m JOIN f ON f.t = m.t AND f.c = m.c JOIN f r ON r.t = rt AND r.c = rc"""
