"""Jobs that run again on new, late or changed input."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import parse_compact_date
from tessera.operators.components import connected_components
from tessera.operators.ranking import competition_rank
from tessera.plans import deliveries, gold, quality, sales_reports
from tessera.sources.bronze import BRONZE_TABLES
from tessera.sources.feeds import classify
from tessera.streaming import feeds as streams

LINES = "feed string, file_name string, line_no long, line string, arrived_at timestamp"
DAY = dt.datetime(2025, 1, 2)


def sale(order, name, number, days=0):
    """A made-up delivered order line."""
    text = f"{order},P-1,7,20240105,20240107,20240110,20,2,10"
    return ("crm_sales_details", name, number, text, DAY + dt.timedelta(days=days))


def test_late_lines_and_new_files_are_appended_once(spark, tmp_path):
    first = spark.createDataFrame([sale("SO1", "a.csv", 2)], LINES)
    more = [sale("SO1", "a.csv", 2, 100), sale("SO2", "a.csv", 3, 1), sale("SO3", "b.csv", 2, 2)]
    later = spark.createDataFrame(more, LINES)
    for run, column in ((deliveries.append_sales, "sls_order_nm"), (deliveries.load_bronze, "c1")):
        folder = str(tmp_path / column)
        assert [r[column] for r in run(spark, first, folder).collect()] == ["SO1"]
        assert sorted(r[column] for r in run(spark, later, folder).collect()) == ["SO2", "SO3"]
        assert run(spark, later, folder).count() == 0


def test_stream_drops_copies_however_late_and_reads_part_files(spark, tmp_path):
    table = tmp_path / "feed_lines.parquet"
    for days in (0, 100):
        rows = [sale("SO1", "a.csv", 2, days), sale(f"SO{days}", "b.csv", 2 + days, -days)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(str(table))
    result = streams.stream_delivery_ingest_job(spark, str(tmp_path))
    assert sorted((r.file_name, r.line_no) for r in result.collect()) == [("a.csv", 2), ("b.csv", 2), ("b.csv", 102)]


def test_odd_lines_are_quarantined(spark):
    # Made-up lines: very long fields, plain and full of quotes, and a quoted empty id.
    texts = {
        "too_long": ["1,CR1," + "x" * 1_000_000 + ",b,S,M,2024-01-01", '1,CR1,"' + '""' * 500_000 + '",b,S,M,2024-01-01'],
        "bad_id": ['"",CR1,a,b,S,M,2024-01-01', "x,CR1,a,b,S,M,2024-01-01"],
        "field_count": ["1,CR1", "1,CR1,a,b,S,M,2024-01-01,more"],
        None: [',CR1,"a ""b"", c",,"",M,2024-01-01\r'],
    }
    rows = [("crm_cust_info", "f", i * 10 + j + 2, x, DAY) for i, xs in enumerate(texts.values()) for j, x in enumerate(xs)]
    found = {r.line_no: r for r in classify(spark.createDataFrame(rows, LINES)).collect()}
    for i, (reason, xs) in enumerate(texts.items()):
        assert [found[i * 10 + j + 2].reason for j in range(len(xs))] == [reason] * len(xs)
    assert found[32].fields == [None, "CR1", 'a "b", c', None, "", "M", "2024-01-01"]


def test_reports_follow_changed_bronze_tables(spark, sf_tiny, tmp_path):
    folder = tmp_path / "bronze"
    folder.mkdir()
    for name in BRONZE_TABLES:
        shutil.copyfile(f"{sf_tiny}/{name}.parquet", folder / f"{name}.parquet")
    before = gold.gold_from_bronze(spark, str(folder)).fact_sales.count()
    few = spark.read.parquet(f"{sf_tiny}/crm_sales_details.parquet").limit(10)
    (folder / "crm_sales_details.parquet").unlink()
    few.write.parquet(str(folder / "crm_sales_details.parquet"))
    after = gold.gold_from_bronze(spark, str(folder)).fact_sales.count()
    assert after < 50 < before


def test_compact_dates_need_eight_digits(spark):
    frame = spark.createDataFrame([("20240229",), ("0",), (None,), ("2024",)], "d string")
    assert [r[0] for r in frame.select(parse_compact_date("d")).collect()] == [dt.date(2024, 2, 29), None, None, None]
    for text in (" 2021231", "20241345"):
        with pytest.raises(Exception, match="date|DATE"):
            spark.createDataFrame([(text,)], "d string").select(parse_compact_date("d")).collect()
    rows = spark.createDataFrame([("20241345", "20240101", "20240102")], "sls_order_dt string, sls_ship_dt string, sls_due_dt string")
    assert quality.sales_date_quality(rows).count() == 0


def test_ranks_count_rows_before_a_common_value(spark):
    values = [5] * 70 + list(range(10, 30)) + [None] * 3
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    ranks = {r.v: r.rank for r in competition_rank(frame, F.col("v").asc_nulls_first(), "v", "rank").collect()}
    assert ranks == {None: 1, 5: 4} | {v: 74 + i for i, v in enumerate(range(10, 30))}


def test_pairs_in_large_equal_orders(spark):
    lines = spark.range(20).selectExpr("cast(id as string) as order_number", "explode(sequence(1L, 40L)) as product_key")
    pairs = sales_reports.product_pair_affinity(gold.Gold(None, None, lines, 0, 0)).collect()
    assert len(pairs) == 40 * 39 // 2
    assert {(r.pair_orders, r.orders_a, r.support, r.lift) for r in pairs} == {(20, 20, 1.0, 1.0)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id + 1 as src", "id as dst")
    assert connected_components(edges).where("root = 0").count() == 300
