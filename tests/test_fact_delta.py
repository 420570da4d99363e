"""Changes of the sales fact against both facts in full, and over several deliveries."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans.deliveries import customer_upsert, delivered_customers, sales_incremental_append
from tessera.plans.fact_delta import FACT_DELTA_SQL, ROW, Matches, StoredFact, fact_delta, fact_delta_job
from tessera.plans.silver import read_silver
from tessera.sources.bronze import read_table
from tessera.storage.layers import Warehouse
from tests.support import assert_same, duck, rows_of


@pytest.mark.parametrize("scale", ["sf_tiny", "sf_odd"])
def test_delta_equals_both_facts_in_full_and_is_applied_once(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    spark.conf.set("tessera.warehouse.dir", str(tmp_path))
    try:
        for _ in range(2):
            assert_same(fact_delta_job(spark, folder), duck(folder), FACT_DELTA_SQL)
    finally:
        spark.conf.unset("tessera.warehouse.dir")
    stored = StoredFact(Warehouse(spark, str(tmp_path / "fact")))
    silver, lines = read_silver(spark, folder), read_table(spark, folder, "feed_lines")
    merged = customer_upsert(read_table(spark, folder, "crm_cust_info"), delivered_customers(lines))
    columns = silver["crm_sales_details"].columns
    sales = silver["crm_sales_details"].union(sales_incremental_append(lines).select(columns))
    rebuilt = Matches.of({**silver, "crm_cust_info": merged}).link(sales, 1)
    wanted = Counter()
    for row in rebuilt.collect():
        wanted[tuple(row)[:-1]] += row["change"]
    assert rows_of(stored.read()) == wanted


def test_deliveries_one_by_one_sum_to_the_same(spark, sf_tiny, tmp_path):
    silver, log = read_silver(spark, sf_tiny), read_table(spark, sf_tiny, "feed_lines")
    customers, stored = read_table(spark, sf_tiny, "crm_cust_info"), StoredFact(Warehouse(spark, str(tmp_path)))
    columns = silver["crm_sales_details"].columns
    sales, matches, total = silver["crm_sales_details"], Matches.of(silver), Counter()
    held = sales_incremental_append(log.limit(0)).select(columns)
    stored.start(matches.link(sales, 1), "first")
    changes = None
    for day in (7, 15, 31):
        lines = log.where(F.col("arrived_at") < F.lit(dt.datetime(2025, 1, day)))
        after = Matches.of({**silver, "crm_cust_info": customer_upsert(customers, delivered_customers(lines))})
        delivered = sales_incremental_append(lines).select("file_name", "line_no", *columns)
        new = delivered if day == 7 else delivered.join(seen, ["file_name", "line_no"], "left_anti")
        delta = fact_delta(matches, after, sales.union(held), new.select(columns))
        for row in delta.collect():
            total[tuple(row)[:-1]] += row["change"]
        changes = delta if changes is None else changes.union(delta).groupBy(*ROW).agg(F.sum("change").alias("change"))
        stored.apply(changes)
        seen, held, matches = delivered.select("file_name", "line_no"), delivered.select(columns), after
    wanted = {tuple(row)[:-1]: row["change"] for row in fact_delta_job(spark, sf_tiny).collect()}
    assert {row: change for row, change in total.items() if change} == wanted
    assert sum(rows_of(stored.read()).values()) == matches.link(sales.union(held), 1).agg(F.sum("change")).first()[0]


def test_old_lines_are_linked_again(spark):
    """A made-up delivery brings customer 7 and gives customer 8 a second dimension row."""
    sales = spark.createDataFrame(
        [("SO1", "P", 7), ("SO1", "P", 7), ("SO2", "P", 8), ("SO3", "Q", 9), ("SO4", None, None)],
        "sls_order_nm string, sls_prd_key string, sls_cust_id long",
    ).selectExpr("*", *(f"cast(null as {kind}) {name}" for name, kind in {
        "sls_order_dt": "date", "sls_ship_dt": "date", "sls_due_dt": "date", "sls_sales": "long", "sls_quantity": "int",
        "sls_price": "long"}.items()))
    products = spark.createDataFrame([("P", 1, 1), ("P", 2, 1)], "sls_prd_key string, product_id long, _products long")

    def matches(rows):
        return Matches(spark.createDataFrame(rows, "sls_cust_id long, _customers long"), products)

    found = fact_delta(matches([(8, 1), (9, 1)]), matches([(7, 1), (8, 2), (9, 1)]), sales, sales.where("sls_cust_id = 9"))
    changes = {(r.order_number, r.product_id, r.customer_id): r.change for r in found.collect()}
    assert changes == {
        ("SO1", 1, None): -2, ("SO1", 2, None): -2, ("SO1", 1, 7): 2, ("SO1", 2, 7): 2,
        ("SO2", 1, 8): 1, ("SO2", 2, 8): 1, ("SO3", None, 9): 1,
    }


def test_each_step_reads_what_the_one_before_has_stored(spark):
    """Made-up lines of customers 0 to 4, of whom customer 3 gets a dimension row."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(amount):
        seen.add(1)
        return amount

    sales = spark.range(50).selectExpr(
        "concat('SO', id) as sls_order_nm", "'P' as sls_prd_key", "id % 5 as sls_cust_id", "date'2024-01-01' as sls_order_dt",
        "date'2024-01-02' as sls_ship_dt", "date'2024-01-03' as sls_due_dt", "id as sls_sales", "1 as sls_quantity", "id as sls_price",
    ).localCheckpoint()
    products = spark.createDataFrame([("P", 1, 1)], "sls_prd_key string, product_id long, _products long")
    before, after = (
        Matches(spark.createDataFrame(rows, "sls_cust_id long, _customers long"), products) for rows in ([(1, 1)], [(1, 1), (3, 1)])
    )
    stored = []

    def store(name, rows):
        stored.append(name)
        return rows.localCheckpoint()

    delta = fact_delta(before, after, sales.withColumn("sls_sales", counted("sls_sales")), sales.limit(0), store)
    assert {tuple(r) for r in delta.groupBy("customer_id").agg(F.sum("change")).collect()} == {(None, -10), (3, 10)}
    assert stored == ["changed_customers", "changed_products", "touched_sales"]
    assert 0 < seen.value <= 50
