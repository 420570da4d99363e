"""Delivered CSV lines: parsing, quarantine reasons, whole-file landing and reruns."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tessera.plans.deliveries import (
    append_sales,
    customer_upsert,
    delivered_customers,
    ingest_delivery_quarantine,
    land_lines,
    length_limit_violations,
    load_bronze,
)
from tessera.sources.bronze import BRONZE_TABLES, bronze_ddl

T0 = dt.datetime(2025, 1, 2, 0, 0, 0)
SCHEMA = "feed string, file_name string, line_no bigint, line string, arrived_at timestamp"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def customer_file(name, body, start=T0, step=1):
    header = "id,key,first,last,marital,gender,created"
    return [
        ("crm_cust_info", name, i + 1, text, start + dt.timedelta(seconds=step * i))
        for i, text in enumerate([header] + body)
    ]


# Made-up customer records for the tests below.
GOOD = [
    '1,CR1,Ann,"Lee, Jr",S,F,2024-01-01\r',
    '2,CR2,"Bo ""B"" Li",,M,M,2024-02-01',
    '3,CR3,"",Kim,S,F,2024-03-01',
]
BAD = [
    "",
    '4,CR4,"Open,Kim,S,F,2024-01-01',
    "5,CR5,Ann,Lee,S,F",
    "6,CR6," + "x" * 51 + ",Lee,S,F,2024-01-01",
    "abc,CR7,Ann,Lee,S,F,2024-01-01",
]


def test_line_parsing_and_reasons(spark):
    rows = customer_file("good.csv", GOOD) + customer_file("bad.csv", GOOD[:1] + BAD)
    out = {(r.file_name, r.line_no): (r.status, r.reason) for r in ingest_delivery_quarantine(lines_df(spark, rows)).collect()}
    assert all(v == ("loaded", None) for k, v in out.items() if k[0] == "good.csv")
    assert [out[("bad.csv", n)][1] for n in range(3, 8)] == ["blank", "quote", "field_count", "too_long", "bad_id"]


def test_quoted_empty_differs_from_missing(spark):
    records = delivered_customers(lines_df(spark, customer_file("good.csv", GOOD))).orderBy("cst_id").collect()
    assert records[0].cst_lastname == "Lee, Jr"
    assert records[1].cst_firstname == 'Bo "B" Li' and records[1].cst_lastname is None
    assert records[2].cst_firstname == ""


def test_whole_file_landing_and_rerun(spark):
    rows = customer_file("good.csv", GOOD) + customer_file("bad.csv", GOOD[:1] + BAD[:1])
    # The good file is delivered a second time, hours later.
    rows += customer_file("good.csv", GOOD, start=T0 + dt.timedelta(hours=5))
    warehouse = tempfile.mkdtemp(prefix="tessera-wh-")
    first = load_bronze(spark, lines_df(spark, rows), warehouse).collect()
    assert sorted((r.file_name, r.line_no) for r in first) == [("good.csv", 2), ("good.csv", 3), ("good.csv", 4)]
    rejected = spark.read.parquet(f"{warehouse}/bronze/rejected_files").collect()
    assert [(r.file_name, r.reason) for r in rejected] == [("bad.csv", "blank")]
    assert load_bronze(spark, lines_df(spark, rows), warehouse).count() == 0
    assert spark.read.parquet(f"{warehouse}/bronze/delivered_files").count() == 3


def test_upsert_prefers_newest_then_delivery(spark):
    bronze = spark.createDataFrame(
        [(1, "CR1", "Old", "Lee", "S", "F", "2024-01-01"), (2, "CR2", "Keep", "Li", "M", "M", None)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string",
    )
    rows = customer_file("d.csv", ["1,CR1,New,Lee,S,F,2024-01-01", "2,CR2,Late,Li,M,M,2024-06-01"])
    merged = {r.cst_id: (r.cst_firstname, r.source) for r in customer_upsert(bronze, delivered_customers(lines_df(spark, rows))).collect()}
    # Equal dates: the delivery wins. An undated bronze record counts as newest.
    assert merged == {1: ("New", "delivery"), 2: ("Keep", "bronze")}


def test_sales_append_skips_bad_numbers_and_reruns_append_nothing(spark):
    header = "order,product,customer,ordered,shipped,due,amount,qty,price"
    body = ["SO1,P1,7,20240101,20240103,20240110,20,2,10", 'SO2,P1,7,20240101,20240103,20240110,"1,200",2,600']
    rows = [("crm_sales_details", "s.csv", i + 1, t, T0) for i, t in enumerate([header] + body)]
    warehouse = tempfile.mkdtemp(prefix="tessera-wh-")
    first = append_sales(spark, lines_df(spark, rows), warehouse).collect()
    assert [(r.sls_order_nm, r.sls_sales) for r in first] == [("SO1", 20)]
    skipped = spark.read.parquet(f"{warehouse}/silver/crm_sales_details_skipped_lines").collect()
    assert [r.sls_order_nm for r in skipped] == ["SO2"]
    assert append_sales(spark, lines_df(spark, rows), warehouse).count() == 0
    assert spark.read.parquet(f"{warehouse}/silver/crm_sales_details_appended").where(F.col("sls_order_nm") == "SO1").count() == 1


def test_line_landing_reruns_land_nothing_twice(spark):
    rows = customer_file("good.csv", GOOD) + customer_file("bad.csv", GOOD[:1] + BAD)
    warehouse = tempfile.mkdtemp(prefix="tessera-wh-")
    for _ in range(2):
        land_lines(spark, lines_df(spark, rows), warehouse).collect()
    landed = spark.read.parquet(f"{warehouse}/bronze/landed_lines")
    quarantined = spark.read.parquet(f"{warehouse}/bronze/quarantined_lines")
    assert landed.count() == 4 and landed.select("file_name", "line_no").distinct().count() == 4
    assert sorted(r.reason for r in quarantined.collect()) == ["bad_id", "blank", "field_count", "quote", "too_long"]


def test_history_merge_lets_deliveries_replace_same_day_records(spark):
    from tessera.plans.catalog_reports import customer_history_merge

    bronze = spark.createDataFrame(
        [(1, "CR1", "Ann", "Lee", "S", "F", "2024-01-01"), (1, "CR1", "Ann", "Lee", "M", "F", "2024-03-01")],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date string",
    )
    rows = customer_file("d.csv", ["1,CR1,Ann,Lee,S,F,2024-03-01", "1,CR1,Ann,Smith,M,F,2024-06-01"])
    history = customer_history_merge(bronze, delivered_customers(lines_df(spark, rows))).orderBy("version").collect()
    # The delivery dated 2024-03-01 replaces the CRM record of that day, so status stays
    # Single until the delivered name change.
    assert [(r.version, r.cst_lastname, r.cst_marital_status, str(r.valid_from), r.is_current) for r in history] == [
        (1, "Lee", "Single", "2024-01-01", False),
        (2, "Smith", "Married", "2024-06-01", True),
    ]


def test_long_values_are_found_in_lines_of_any_length(spark):
    """Made-up lines: too few and too many fields, quotes inside, and spaces past the limit."""
    long = "x" * 60
    body = [
        f"1,CR1,{long}", f'1,CR1,"{long}, ""y""",b,S,M,2024-01-01,more,{long}', f"1,CR1,a{' ' * 60},b,S,M,2024-01-01",
        f"1,CR1,a,{long},S,M,2024-01-01",
    ]
    bronze = {t: spark.createDataFrame([], bronze_ddl(t)) for t in BRONZE_TABLES}
    found = length_limit_violations(bronze, lines_df(spark, customer_file("f.csv", body))).collect()
    assert sorted((r.line_no, r.column_name or "", r.value, r.length) for r in found) == [
        (2, "cst_firstname", long, 60), (3, "", long, 60), (3, "cst_firstname", f'{long}, "y"', 65),
        (5, "cst_lastname", long, 60),
    ]
