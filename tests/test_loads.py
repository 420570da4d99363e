"""Warehouse loads publish all tables of a layer or none, and reruns give the same tables."""

import tempfile

import pytest

from tessera.plans.loads import load_silver, warehouse_refresh
from tessera.sources.bronze import read_bronze
from tessera.storage.layers import Warehouse


def table_rows(warehouse, layer, run, name):
    return sorted(map(tuple, warehouse.read(layer, name, run).collect()), key=repr)


def test_failed_silver_load_leaves_layer_unchanged(spark, sf_tiny):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"))
    bronze = read_bronze(spark, sf_tiny)
    load_silver(warehouse, bronze)
    before = warehouse.current_run("silver")
    # A made-up order line with a non-numeric amount, placed in the last-built sales table.
    poisoned = dict(bronze)
    poisoned["crm_sales_details"] = bronze["crm_sales_details"].unionByName(
        spark.createDataFrame([("SO0", "P", "1", "20240101", "20240102", "20240103", "12a", "1", "1")],
                              bronze["crm_sales_details"].schema)
    )
    with pytest.raises(Exception):
        load_silver(warehouse, poisoned)
    assert warehouse.current_run("silver") == before


def test_refresh_restart_gives_the_same_tables(spark, sf_tiny):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"))
    bronze = read_bronze(spark, sf_tiny)
    first = sorted(map(tuple, warehouse_refresh(warehouse, bronze).collect()))
    gold_first = warehouse.current_run("gold")[0]
    # A second run (as after a stop before gold) reuses committed silver and rebuilds gold.
    second = sorted(map(tuple, warehouse_refresh(warehouse, bronze).collect()))
    gold_second = warehouse.current_run("gold")[0]
    assert first == second and len(first) == 9
    # The session's views follow the latest published run.
    assert spark.table("gold_fact_sales").count() == dict(((l, t), n) for l, t, n in second)[("gold", "fact_sales")]
    for name in ("dim_customers", "dim_products", "fact_sales"):
        assert table_rows(warehouse, "gold", gold_first, name) == table_rows(warehouse, "gold", gold_second, name)


def test_customer_merge_in_place_equals_upsert_and_is_idempotent(spark, sf_tiny):
    from tessera.plans.deliveries import customer_upsert, delivered_customers, merge_customers
    from tessera.sources.bronze import read_table

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"))
    bronze = read_bronze(spark, sf_tiny)
    load_silver(warehouse, bronze)
    before = warehouse.tables("silver")
    delivered = delivered_customers(read_table(spark, sf_tiny, "feed_lines"))
    first = sorted(map(tuple, merge_customers(warehouse, delivered).collect()), key=repr)
    expected = customer_upsert(bronze["crm_cust_info"], delivered).drop("source")
    assert first == sorted(map(tuple, expected.collect()), key=repr)
    after = warehouse.tables("silver")
    assert {t: p for t, (p, _) in after.items() if t != "crm_cust_info"} == {
        t: p for t, (p, _) in before.items() if t != "crm_cust_info"}
    second = sorted(map(tuple, merge_customers(warehouse, delivered).collect()), key=repr)
    assert second == first


def test_sales_append_into_silver_is_exactly_once(spark, sf_tiny):
    from tessera.plans.deliveries import append_sales_to_silver
    from tessera.sources.bronze import read_table

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"))
    bronze = read_bronze(spark, sf_tiny)
    load_silver(warehouse, bronze)
    base = warehouse.read("silver", "crm_sales_details").count()
    lines = read_table(spark, sf_tiny, "feed_lines")
    added = append_sales_to_silver(warehouse, lines).count()
    assert added > 0
    assert warehouse.read("silver", "crm_sales_details").count() == base + added
    assert append_sales_to_silver(warehouse, lines).count() == 0
    assert warehouse.read("silver", "crm_sales_details").count() == base + added
    assert warehouse.tables("silver")["crm_sales_details"][1] == base + added


def test_file_append_into_bronze_is_exactly_once(spark, sf_tiny):
    from tessera.plans.deliveries import append_files_to_bronze, file_verdicts
    from tessera.sources.bronze import read_table
    from tessera.sources.feeds import classify, latest_copies

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"))
    bronze = read_bronze(spark, sf_tiny)
    warehouse.write_layer("bronze", "initial", bronze)
    base = {t: warehouse.read("bronze", t).count() for t in ("crm_cust_info", "crm_sales_details")}
    lines = read_table(spark, sf_tiny, "feed_lines")
    added = append_files_to_bronze(warehouse, lines).collect()
    classified = classify(latest_copies(lines))
    accepted = file_verdicts(classified).where("accepted").select("file_name")
    expected = classified.join(accepted, "file_name", "left_semi").groupBy("feed").count().collect()
    assert {r.feed: r["count"] for r in expected} == {
        f: sum(1 for a in added if a.feed == f) for f in ("crm_cust_info", "crm_sales_details")}
    for t, n in base.items():
        assert warehouse.read("bronze", t).count() == n + sum(1 for a in added if a.feed == t)
    assert append_files_to_bronze(warehouse, lines).count() == 0


def test_line_append_into_bronze_is_exactly_once(spark, sf_tiny):
    from tessera.plans.deliveries import append_lines_to_bronze, ingest_delivery_quarantine
    from tessera.sources.bronze import read_table

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"))
    warehouse.write_layer("bronze", "initial", read_bronze(spark, sf_tiny))
    lines = read_table(spark, sf_tiny, "feed_lines")
    added = append_lines_to_bronze(warehouse, lines).collect()
    loaded = ingest_delivery_quarantine(lines).where("status = 'loaded'")
    assert sorted((a.file_name, a.line_no) for a in added) == sorted(
        (r.file_name, r.line_no) for r in loaded.select("file_name", "line_no").collect())
    assert append_lines_to_bronze(warehouse, lines).count() == 0
