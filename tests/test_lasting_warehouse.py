"""Registered jobs run twice on one warehouse replace, append once, or resume."""

import pytest
from pyspark.sql import functions as F

from tessera.jobs import JOBS
from tessera.schemas import schema
from tessera.sources.bronze import BRONZE_TABLES
from tessera.storage.layers import job_warehouse
from tests.support import assert_same, duck


@pytest.fixture
def warehouse(spark, tmp_path):
    spark.conf.set("tessera.warehouse.dir", str(tmp_path / "warehouse"))
    yield job_warehouse(spark)
    spark.conf.unset("tessera.warehouse.dir")


def test_silver_and_gold_jobs_replace_their_table(spark, sf_tiny, warehouse):
    for layer, job, table in (
        ("silver", "silver_customers", "crm_cust_info"), ("silver", "customer_upsert", "crm_cust_info"),
        ("gold", "dim_products", "dim_products"),
    ):
        counts = [JOBS[job].run(spark, sf_tiny).count() for _ in range(2)]
        assert counts == [warehouse.read(layer, table).count()] * 2
        assert spark.table(f"{layer}_{table}").count() == counts[0]
        assert warehouse.read(layer, table).columns == schema(f"{layer}.{table}").names


def test_first_delivery_creates_the_layers_and_lands_once(spark, sf_tiny, warehouse):
    landed = JOBS["load_bronze"].run(spark, sf_tiny).count()
    held = sum(warehouse.read("bronze", feed).count() for feed in ("crm_cust_info", "crm_sales_details"))
    assert landed == held > 0
    assert warehouse.read("silver", "erp_loc_a101").columns == ["cid", "cntry", "dwh_create_date"]
    assert warehouse.read("gold", "fact_sales").count() == 0
    assert JOBS["load_bronze"].run(spark, sf_tiny).count() == landed
    assert sum(warehouse.read("bronze", feed).count() for feed in ("crm_cust_info", "crm_sales_details")) == held
    JOBS["ingest_delivery_quarantine"].run(spark, sf_tiny)
    added = warehouse.read("bronze", "crm_sales_details").count()
    JOBS["ingest_delivery_quarantine"].run(spark, sf_tiny)
    assert warehouse.read("bronze", "crm_sales_details").count() == added


def test_sales_lines_join_the_silver_table_once(spark, sf_tiny, warehouse):
    cleaned = JOBS["silver_sales"].run(spark, sf_tiny).count()
    added = JOBS["sales_incremental_append"].run(spark, sf_tiny).count()
    assert JOBS["sales_incremental_append"].run(spark, sf_tiny).count() == 0
    assert warehouse.read("silver", "crm_sales_details").count() == cleaned + added


def test_a_stream_resumes_with_new_files_only(spark, sf_tiny, warehouse, tmp_path):
    log = spark.read.parquet(f"{sf_tiny}/feed_lines.parquet")
    table = str(tmp_path / "landing" / "feed_lines.parquet")
    seen = []
    for part in (log.where("line_no % 2 = 0"), log.where("line_no % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(table)
        seen.append(JOBS["stream_arrival_monitor"].run(spark, str(tmp_path / "landing")).groupBy().sum("lines").first()[0])
    assert seen == [log.where("line_no % 2 = 0").count(), log.count()]


def test_streamed_facts_follow_renumbered_customers(spark, sf_tiny, warehouse, tmp_path):
    """A new customer with the smallest id moves all customer keys up by one."""
    folder = tmp_path / "bronze"
    folder.mkdir()
    for name in (*BRONZE_TABLES, "feed_lines"):
        (folder / f"{name}.parquet").symlink_to(f"{sf_tiny}/{name}.parquet")
    job = JOBS["stream_sales_enrichment"]
    assert_same(job.run(spark, str(folder)), duck(str(folder)), job.reference_sql)
    customers = spark.read.parquet(f"{sf_tiny}/crm_cust_info.parquet")
    first = customers.limit(1).withColumn("cst_id", F.lit(-1).cast("long"))
    customers.union(first).coalesce(1).write.parquet(str(tmp_path / "more"))
    (folder / "crm_cust_info.parquet").unlink()
    (folder / "crm_cust_info.parquet").symlink_to(next((tmp_path / "more").glob("*.parquet")))
    assert_same(job.run(spark, str(folder)), duck(str(folder)), job.reference_sql)
