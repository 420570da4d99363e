"""Multi-row rules of the silver and gold builders on small hand-built tables.

All customers, products and order lines below are made up for the tests."""

import datetime as dt

from tessera.plans.gold import build_gold
from tessera.plans.silver import build_silver

D = dt.date
CUST = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date string"
PRD = "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt string, prd_end_dt string"
SALES = "sls_order_nm string, sls_prd_key string, sls_cust_id string, sls_order_dt string, sls_ship_dt string, sls_due_dt string, sls_sales string, sls_quantity string, sls_price string"


def bronze(spark, customers, products, sales=(), demo=(), loc=(), cats=()):
    return {
        "crm_cust_info": spark.createDataFrame(list(customers), CUST),
        "crm_prd_info": spark.createDataFrame(list(products), PRD),
        "crm_sales_details": spark.createDataFrame(list(sales), SALES),
        "erp_cust_az12": spark.createDataFrame(list(demo), "cid string, bdate string, gen string"),
        "erp_loc_a101": spark.createDataFrame(list(loc), "cid string, cntry string"),
        "erp_px_cat_g1v2": spark.createDataFrame(list(cats), "id string, cat string, subcat string, maintenance string"),
    }


def test_newest_and_undated_customer_records_win(spark):
    customers = [
        (1, "K1", "Old", "A", "S", "F", "2020-01-01"),
        (1, "K1", "New", "A", "S", "F", "2021-01-01"),
        (2, "K2", "Dated", "B", "M", "M", "2021-01-01"),
        (2, "K2", "Undated", "B", "M", "M", None),
        (None, "K3", "NoId", "C", "S", "F", "2021-01-01"),
        (None, "K4", "NoId", "D", "S", "F", "2021-01-01"),
    ]
    s = build_silver(bronze(spark, customers, []))["crm_cust_info"]
    got = {r.cst_id: (r.cst_firstname, r.cst_create_date) for r in s.collect()}
    assert got == {1: ("New", D(2021, 1, 1)), 2: ("Undated", None)}


def test_validity_intervals(spark):
    products = [
        (1, "AA-BB-X1", "x", 1, "R", "2020-01-01", None),
        (2, "AA-BB-X1", "x", 1, "R", "2021-01-01", "1990-01-01"),
        (3, "AA-BB-X2", "y", None, "m", "2020-01-01", None),
        (4, "AA-BB-X2", "y", 2, "S", None, None),
        (5, "AA-BB-X3", "z", -5, None, "2020-01-01", None),
        (6, "AA-BB-X3", "z", 3, "T", "2020-01-01", None),
    ]
    p = build_silver(bronze(spark, [], products))["crm_prd_info"]
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt) for r in p.collect()}
    assert got == {
        1: ("AA_BB", "X1", 1, "Road", D(2020, 12, 31)),
        2: ("AA_BB", "X1", 1, "Road", None),
        3: ("AA_BB", "X2", 0, "Mountain", None),
        4: ("AA_BB", "X2", 2, "Other sales", None),
        5: ("AA_BB", "X3", -5, "n/a", D(2019, 12, 31)),
        6: ("AA_BB", "X3", 3, "Touring", None),
    }


def test_fan_out_and_orphans_in_gold(spark):
    customers = [(1, "K1", "Ann", "Lee", "S", "n/a", "2020-01-01"), (2, "K2", "Bo", "Li", "M", "M", "2020-01-01")]
    # ERP rows 'NASK1' and 'K1' both match customer K1 after the prefix rule.
    demo = [("NASK1", "1980-05-05", "F"), ("K1", "1981-05-05", "M")]
    products = [(1, "AA-BB-X", "x", 1, "R", "2020-01-01", None), (2, "AA-CC-X", "x", 1, "R", "2020-01-01", None)]
    cats = [("AA_BB", "Cycles", "Road", "Yes")]
    sales = [
        ("SO1", "X", "1", "20240101", "20240102", "20240103", "10", "1", "10"),
        ("SO2", "UNKNOWN", "99", "20240101", "20240102", "20240103", "10", "1", "10"),
    ]
    g = build_gold(build_silver(bronze(spark, customers, products, sales, demo, [], cats)))
    dims = g.dim_customers.orderBy("customer_key").collect()
    assert [(r.customer_key, r.customer_id, r.gender, r.country) for r in dims] == [
        (1, 1, "Female", None), (2, 1, "Male", None), (3, 2, "Male", None)]
    prods = g.dim_products.orderBy("product_key").collect()
    assert [(r.product_key, r.category_id, r.category) for r in prods] == [(1, "AA_BB", "Cycles"), (2, "AA_CC", None)]
    fact = g.fact_sales.collect()
    so1 = sorted((r.product_key, r.customer_key) for r in fact if r.order_number == "SO1")
    assert so1 == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert [(r.product_key, r.customer_key) for r in fact if r.order_number == "SO2"] == [(None, None)]
