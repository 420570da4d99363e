"""Invariants of a load: one cleaned row per customer id, row counts kept from bronze
to silver, dense keys 1..N, and fact rows multiplied only by repeated lookups."""

from pyspark.sql import functions as F

from tessera.jobs import JOBS
from tessera.plans.gold import gold_from_bronze
from tessera.plans.silver import read_silver


def test_silver_customers_one_row_per_id(spark, sf_odd):
    s = read_silver(spark, sf_odd)["crm_cust_info"]
    assert s.count() == s.select("cst_id").distinct().count()
    assert s.where(F.col("cst_id").isNull()).count() == 0


def test_reconciliation_checks_pass(spark, sf_odd):
    checks = {r.check_name: r for r in JOBS["load_reconciliation"].run(spark, sf_odd).collect()}
    assert len(checks) == 9
    assert all(r.passed for name, r in checks.items() if name != "fact_rows")
    fact = checks["fact_rows"]
    g = gold_from_bronze(spark, sf_odd)
    repeated_products = g.dim_products.groupBy("product_number").count().where("count > 1").count()
    repeated_customers = g.dim_customers.groupBy("customer_id").count().where("count > 1").count()
    if repeated_products == 0 and repeated_customers == 0:
        assert fact.passed
    else:
        assert fact.actual >= fact.expected
