"""Update the stored sales fact by the rows that a delivery changes.

A delivery brings new order lines, and customers that older lines may now link to. Only
those lines are linked again, once as before and once as after; all other fact rows stay.
Changes carry the number of copies that a row gains or loses, so changes of several
deliveries add up. The stored fact keeps them beside its rows and applies them on read.

Dimension keys are numbered anew in every build, so rows carry the ids of the linked
customer and product instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import left_lookup
from tessera.plans.deliveries import customer_upsert, delivered_customers, sales_incremental_append
from tessera.plans.delivery_load import delivered_sql
from tessera.plans.gold import customer_rows, product_rows, warehouse_sql
from tessera.plans.silver import LOAD_INSTANT, read_silver
from tessera.sources.bronze import folder_state, read_table
from tessera.storage.layers import Warehouse
from tessera.storage.workspace import job_folder

#: The fact's own columns, by their names in the cleaned order lines.
_LINE = {
    "order_number": "sls_order_nm", "order_date": "sls_order_dt", "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt", "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price",
}
ROW = (
    "order_number", "product_id", "customer_id", "order_date", "shipping_date", "due_date", "sales_amount", "quantity",
    "price",
)


@dataclass(frozen=True)
class Matches:
    """How many dimension rows each key of an order line finds, by the id they carry; and
    the sizes of both tables, if known."""

    customers: DataFrame
    products: DataFrame
    customer_rows: int | None = None
    product_rows: int | None = None

    @classmethod
    def of(cls, silver: dict[str, DataFrame]) -> Matches:
        customers = customer_rows(silver).where("customer_id is not null")
        products = product_rows(silver).where("product_number is not null")
        return cls(
            customers.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count("*").alias("_customers")),
            products.groupBy(F.col("product_number").alias("sls_prd_key"), "product_id").agg(F.count("*").alias("_products")),
        )

    def stored(self, warehouse: Warehouse, run: str, name: str) -> Matches:
        """The same matches, written once so that every step reads them."""
        tables = {f"{name}_customers": self.customers, f"{name}_products": self.products}
        counts = warehouse.write_tables("fact", run, tables)
        return Matches(*(warehouse.read_written("fact", run, table) for table in tables), *counts.values())

    def link(self, sales: DataFrame, sign: int) -> DataFrame:
        """Fact rows of order lines, with ``change``: ``sign`` times their copies."""
        products = self.products.withColumnRenamed("sls_prd_key", "_pn")
        customers = self.customers.withColumnRenamed("sls_cust_id", "customer_id")
        linked = left_lookup(sales, products, "sls_prd_key", "_pn", self.product_rows)
        linked = left_lookup(linked, customers, "sls_cust_id", "customer_id", self.customer_rows)
        copies = F.coalesce("_products", F.lit(1)) * F.coalesce("_customers", F.lit(1))
        named = {name: F.col(column) for name, column in _LINE.items()}
        return linked.select(
            *(named.get(name, F.col(name)).alias(name) for name in ROW), (copies * sign).alias("change")
        )


def _changed(before: DataFrame, after: DataFrame, key: str, count: str) -> DataFrame:
    """The keys that find other dimension rows than before."""
    both = before.unionByName(after.withColumn(count, -F.col(count)))
    sums = both.groupBy(*(c for c in before.columns if c != count)).agg(F.sum(count).alias("_n"))
    return sums.where("_n != 0").select(key).distinct()


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*ROW).agg(F.sum("change").alias("change")).where("change != 0")


def fact_delta(
    before: Matches, after: Matches, sales: DataFrame, new_sales: DataFrame,
    store: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
) -> DataFrame:
    """The fact rows whose number of copies changes, with ``change``, the copies gained.

    ``sales`` are the order lines that the stored fact holds; of these only the ones whose
    customer or product finds other dimension rows are linked again. ``store`` may write the
    rows of a step, which are then worked out once, and return them as read back."""
    customers = store("changed_customers", _changed(before.customers, after.customers, "sls_cust_id", "_customers"))
    products = store("changed_products", _changed(before.products, after.products, "sls_prd_key", "_products"))
    marked = sales.join(customers.withColumn("_c", F.lit(True)), "sls_cust_id", "left").join(
        products.withColumn("_p", F.lit(True)), "sls_prd_key", "left"
    )
    touched = store("touched_sales", marked.where("_c or _p").drop("_c", "_p"))
    return _summed(reduce(DataFrame.union, [before.link(touched, -1), after.link(touched, 1), after.link(new_sales, 1)]))


class StoredFact:
    """A lasting sales fact: its first rows, and the changes applied since."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def start(self, rows: DataFrame, label: str) -> None:
        """Store the fact's first rows, unless those of this ``label`` are held."""
        held = self.warehouse.tables("fact").get("rows", ([], 0))[0]
        if not held or not held[0].split("/")[-2].endswith(label):
            self.warehouse.update_tables("fact", label, {"rows": rows, "changes": rows.limit(0)}, {})

    def apply(self, changes: DataFrame) -> None:
        """Bring the fact to its first rows plus ``changes``. What was applied before is
        taken off, so applying the same changes again adds nothing."""
        applied = self.warehouse.read("fact", "changes")
        new = _summed(changes.unionByName(applied.withColumn("change", -F.col("change")))).persist()
        if not new.isEmpty():
            self.warehouse.append_to_table("fact", "delta", "changes", new)
        new.unpersist()

    def read(self) -> DataFrame:
        """The current fact rows. Rows without a change are only scanned; a hash tells most
        of them from the others, which are summed."""
        rows, changes = self.warehouse.read("fact", "rows"), self.warehouse.read("fact", "changes")
        marks = changes.select(F.xxhash64(*ROW).alias("_mark")).distinct()
        marked = rows.withColumn("_mark", F.xxhash64(*ROW))
        still = marked.join(marks, "_mark", "left_anti").drop("_mark")
        moved = marked.join(marks, "_mark", "left_semi").drop("_mark")
        current = still.unionByName(_summed(moved.unionByName(changes)))
        return current.select(*ROW, F.explode(F.sequence(F.lit(1), F.col("change")))).select(*ROW)


def fact_delta_job(spark: SparkSession, folder: str, as_of: dt.datetime = LOAD_INSTANT) -> DataFrame:
    """The sales fact rows that the delivered lines add, remove or relink; they are also
    applied to a stored fact."""
    silver, lines = read_silver(spark, folder, as_of), read_table(spark, folder, "feed_lines")
    merged = customer_upsert(read_table(spark, folder, "crm_cust_info"), delivered_customers(lines), as_of)
    sales, new_sales = silver["crm_sales_details"], sales_incremental_append(lines, as_of)

    stored = StoredFact(Warehouse(spark, job_folder(spark, "fact")))
    run = stored.warehouse.new_run("total")

    def store(name: str, rows: DataFrame) -> DataFrame:
        stored.warehouse.write_table("fact", run, name, rows)
        return stored.warehouse.read_written("fact", run, name)

    before = Matches.of(silver).stored(stored.warehouse, run, "before")
    after = Matches.of({**silver, "crm_cust_info": merged}).stored(stored.warehouse, run, "after")
    stored.start(before.link(sales, 1), f"of-{folder_state(spark, folder)}")
    delta = store("delta", fact_delta(before, after, sales, new_sales, store))
    stored.apply(delta)
    return delta


# Reference SQL (DuckDB dialect): both facts in full, and what they differ in.
_FACT_BODY = """ SELECT s.sls_order_nm AS order_number, p.product_id, c.customer_id, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS price, {} AS change FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id"""
FACT_DELTA_SQL = f"""
SELECT {", ".join(ROW)}, CAST(sum(change) AS BIGINT) AS change
FROM (SELECT * FROM ({delivered_sql(_FACT_BODY.format(1))}) a UNION ALL SELECT * FROM ({warehouse_sql(_FACT_BODY.format(-1))}) b) x
GROUP BY {", ".join(ROW)} HAVING sum(change) <> 0"""
