"""Reports over large tables read them once, and hold little of them in memory."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tessera.operators import lookup
from tessera.plans import sales_reports
from tessera.plans.gold import Gold, customer_rows
from tessera.plans.quality import exact_duplicate_rows
from tessera.sources.bronze import BRONZE_TABLES, bronze_ddl
from tessera.sources.feeds import classify


def _plan(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain()
    return out.getvalue()


def _gold(spark, lines, customer_rows=40):
    customers = spark.range(1, 41).selectExpr(
        "id as customer_key", "if(id % 2 = 0, 'France', 'Canada') as country", "if(id % 3 = 0, 'Male', 'Female') as gender",
        "'Single' as marital_status", "date'1980-01-01' as birth_date",
    )
    return Gold(customers, None, lines, customer_rows, 0)


def _lines(spark):
    return spark.range(400).selectExpr(
        "concat('SO', id) as order_number", "id % 7 as product_key", "id % 40 + 1 as customer_key",
        "date_add(date'2024-01-01', cast(id * 7 % 360 as int)) as order_date", "date'2024-12-30' as shipping_date",
        "date'2024-12-31' as due_date", "id as sales_amount", "1 as quantity",
    )


@pytest.mark.parametrize("report", ["sales_by_country_year", "sales_by_gender_marital", "shipping_by_country"])
def test_lines_are_not_sorted_to_find_their_customer(spark, report):
    make = getattr(sales_reports, report)
    large = make(_gold(spark, _lines(spark), customer_rows=5_000_000))
    assert "ShuffledHashJoin" in _plan(large) and "SortMergeJoin" not in _plan(large)
    small = make(_gold(spark, _lines(spark)))
    assert sorted(large.collect()) == sorted(small.collect())


def test_customers_and_orders_are_counted_without_repeating_the_lines(spark):
    rows = [("A", 3, 5), ("A", 3, 5), ("A", 6, 1), ("B", 3, None), (None, 6, 2), ("C", 1, 4), ("D", None, 7), ("D", 99, 1)]
    lines = spark.createDataFrame(rows, "order_number string, customer_key long, sales_amount long")
    large = _gold(spark, lines, customer_rows=5_000_000)
    groups = sales_reports.sales_by_gender_marital(Gold(large.dim_customers, None, lines, 5_000_000, 0, fact_rows=5_000_000))
    assert "Expand" not in _plan(groups) and "REPARTITION_BY_NUM" in _plan(groups)
    assert {tuple(r) for r in groups.collect()} == {
        ("Male", "Single", 2, 2, 13, 6.5), ("Female", "Single", 1, 1, 4, 4.0), (None, None, 1, 1, 8, 8.0),
    }


def test_customers_find_their_other_records_without_being_sorted(spark, monkeypatch):
    customers = [(1, "A"), (2, "B"), (3, None)]
    silver = {
        "crm_cust_info": spark.createDataFrame(customers, "cst_id long, cst_key string").selectExpr(
            "*", "'x' as cst_firstname", "'y' as cst_lastname", "'n/a' as cst_gndr", "'Single' as cst_marital_status",
            "date'2024-01-01' as cst_create_date",
        ),
        "erp_cust_az12": spark.createDataFrame([("A", None, "Male"), ("A", None, "Female")], "cid string, bdate date, gen string"),
        "erp_loc_a101": spark.createDataFrame([("B", "France"), (None, "Canada")], "cid string, cntry string"),
    }
    monkeypatch.setattr(lookup, "HASHED_FROM", 1)
    found = customer_rows(silver)
    assert _plan(found).count("ShuffledHashJoin") == 2
    assert sorted(map(tuple, found.select("customer_id", "gender", "country").fillna("-").collect())) == [
        (1, "Female", "-"), (1, "Male", "-"), (2, "n/a", "France"), (3, "n/a", "-"),
    ]


def test_the_end_of_a_delivered_line_is_cut_once(spark):
    # Made up: delivered lines, one with a value that is too long and one with spaces beyond the limit.
    texts = ["1,A,,y,S,F,2024-01-01\r", f"1,{'A' * 51},x,y,S,F,2024-01-01", f"1,{'A' * 49 + ' ' * 9},x,y,S,F,2024-01-01"]
    lines = spark.createDataFrame([("crm_cust_info", i + 2, t) for i, t in enumerate(texts)], "feed string, line_no long, line string")
    found = classify(lines)
    assert _plan(found).count("regexp_replace") == 1
    assert [(r.fields[1], r.fields[2], r.reason) for r in found.orderBy("line_no").collect()] == [
        ("A", None, None), ("A" * 51, "x", "too_long"), ("A" * 49 + " ", "x", None),
    ]


def test_orders_are_summed_without_repeating_their_lines(spark):
    rows = [("A", 1, 1, 5), ("A", 1, 2, 5), ("A", 2, 1, None), ("B", None, None, None), (None, 3, 4, 7), (None, 3, 4, 7)]
    lines = spark.createDataFrame(rows, "order_number string, product_key long, customer_key long, sales_amount long")
    lines = lines.selectExpr("*", "cast(null as date) as order_date", "1 as quantity")
    orders = sales_reports.order_summary(Gold(None, None, lines, 0, 0, fact_rows=5_000_000))
    assert "Expand" not in _plan(orders) and "REPARTITION_BY_NUM" in _plan(orders)
    assert {tuple(r) for r in orders.collect()} == {
        ("A", None, 1, 2, 3, 2, 3, 10), ("B", None, None, 0, 1, 0, 1, None), (None, None, 4, 1, 2, 1, 2, 14),
    }


def test_pairs_meet_without_sorting_the_baskets(spark):
    lines = spark.range(20).selectExpr("cast(id as string) as order_number", "explode(sequence(1L, 3L)) as product_key")
    pairs = sales_reports.product_pair_affinity(_gold(spark, lines))
    assert "ShuffledHashJoin" in _plan(pairs)
    assert {(r.product_a, r.product_b, r.pair_orders) for r in pairs.collect()} == {(1, 2, 20), (1, 3, 20), (2, 3, 20)}


def test_only_rows_that_may_be_repeated_are_compared_in_full(spark):
    tables = {name: spark.createDataFrame([], bronze_ddl(name)) for name in BRONZE_TABLES}
    # Made up: NULLs are left out of a hash, so some rows that differ share theirs.
    rows = [("A", None), ("A", None), (None, "A"), ("a", None), (None, None), (None, None), (None, None)]
    tables["erp_loc_a101"] = spark.createDataFrame(rows, bronze_ddl("erp_loc_a101"))
    found = exact_duplicate_rows(tables)
    assert {tuple(r) for r in found.collect()} == {("erp_loc_a101", "A|\\N", 2), ("erp_loc_a101", "\\N|\\N", 3)}
    assert "xxhash64" in _plan(found)
