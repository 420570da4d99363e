"""Physical plans stay on the JVM, push work to the scan and avoid single-task windows."""

from tessera.operators.keys import KeyedFrame
from tessera.plans import gold, silver
from tessera.sources.bronze import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_jobs_do_not_shuffle(spark, sf_tiny):
    for build, table in [
        (silver.silver_sales, "crm_sales_details"),
        (silver.silver_demographics, "erp_cust_az12"),
        (silver.silver_locations, "erp_loc_a101"),
        (silver.silver_categories, "erp_px_cat_g1v2"),
    ]:
        text = plan_text(build(read_table(spark, sf_tiny, table)))
        assert "Exchange" not in text and "Python" not in text


def test_customer_dedup_limits_groups_before_the_shuffle(spark, sf_tiny):
    text = plan_text(silver.silver_customers(read_table(spark, sf_tiny, "crm_cust_info")))
    assert "WindowGroupLimit" in text
    assert "isnotnull(cst_id" in text


def test_gold_has_no_python_and_no_global_window(spark, sf_tiny):
    g = gold.gold_from_bronze(spark, sf_tiny)
    for df in (g.dim_customers, g.dim_products, g.fact_sales):
        text = plan_text(df)
        assert "Python" not in text and "SinglePartition" not in text


def test_scan_prunes_columns(spark, sf_tiny):
    df = silver.silver_categories(read_table(spark, sf_tiny, "erp_px_cat_g1v2")).select("id")
    assert "ReadSchema: struct<id:string>" in plan_text(df)


def test_fact_lookups_broadcast_small_stored_dimensions(spark, sf_tiny):
    built = gold.gold_from_bronze(spark, sf_tiny)
    customers = KeyedFrame(built.dim_customers, built.customer_rows)
    products = KeyedFrame(built.dim_products, built.product_rows)
    sales = silver.silver_sales(read_table(spark, sf_tiny, "crm_sales_details"))
    text = plan_text(gold.fact_sales(sales, customers, products))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text
