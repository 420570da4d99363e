"""Order lines kept current from their arrivals: at once, in parts, out of order, again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import line_changes
from tessera.plans.line_changes import (
    ARRIVALS_DDL, CONTENT, LAYER, LINES, SALES_CHANGE_LOAD_SQL, OrderLines, line_states, sales_change_load_job,
)
from tessera.plans.silver import read_silver
from tessera.sources.bronze import read_table
from tessera.storage.layers import Warehouse
from tests.support import assert_same, duck, rows_of


def _arrivals(spark, rows):
    """Made-up arrivals of (id, line number, day, quantity); prices and dates are fixed."""
    fixed = {"sls_prd_key": "P", "sls_cust_id": "7", "sls_order_dt": "20240105", "sls_price": "3"}
    made = [
        (i, "SO1", line, *({**fixed, "sls_quantity": quantity}.get(c) for c in CONTENT), dt.datetime(2024, 2, day))
        for i, line, day, quantity in rows
    ]
    return spark.createDataFrame(made, ARRIVALS_DDL)


def test_states_tell_corrections_from_repeats(spark):
    rows = [(1, 1, 1, "2"), (2, 1, 2, "2"), (3, 1, 3, "5"), (4, 1, 4, "5"), (5, 2, 1, None), (6, 2, 3, None), (8, 3, 1, "1"), (7, 3, 1, "2")]
    found = {
        r.sls_line_no: (r.sls_quantity, r.sls_sales, r.first_arrival.day, r.last_change.day, r.revisions)
        for r in line_states(_arrivals(spark, rows)).collect()
    }
    assert found == {1: (5, 15, 1, 3, 1), 2: (None, None, 1, 1, 0), 3: (1, 3, 1, 1, 1)}


def test_parts_in_any_order_equal_the_whole_log(spark, sf_tiny, tmp_path, monkeypatch):
    """Newest arrivals first, then the others; in between the tables are written anew."""
    monkeypatch.setattr(line_changes, "MOST_FOLDERS", 2)
    stored, silver = OrderLines(Warehouse(spark, str(tmp_path))), read_silver(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "crm_sales_arrivals")
    middle = F.lit(log.approxQuantile("arrival_id", [0.5], 0)[0])
    late = F.col("arrival_id") > middle
    for part in (log.where(late), log.where(~late & F.expr("arrival_id % 3 = 0")), log.where(~late & F.expr("arrival_id % 2 = 0")), log):
        facts = stored.load(part, silver)
    assert_same(facts, duck(sf_tiny), SALES_CHANGE_LOAD_SQL, list(line_changes.FACT_COLUMNS))
    lines = stored.lines()
    assert lines.count() == lines.select(*line_changes.LINE).distinct().count() == log.select(*line_changes.LINE).distinct().count()


def test_a_rerun_changes_nothing_and_a_repeat_writes_no_line(spark, sf_tiny, tmp_path):
    stored, silver = OrderLines(Warehouse(spark, str(tmp_path))), read_silver(spark, sf_tiny)
    first = _arrivals(spark, [(1, 1, 2, "2"), (2, 2, 2, "1")])
    before = rows_of(stored.load(first, silver))
    run = stored.warehouse.current_run(LAYER)
    assert rows_of(stored.load(first, silver)) == before and stored.warehouse.current_run(LAYER) == run
    again = _arrivals(spark, [(3, 1, 9, "2")])
    assert rows_of(stored.load(again, silver)) == before
    assert stored.warehouse.tables(LAYER)[LINES][1] == 2
    corrected = {r.line_no: (r.quantity, r.revisions) for r in stored.load(_arrivals(spark, [(4, 1, 5, "4")]), silver).collect()}
    assert corrected == {1: (2, 2), 2: (1, 0)}


def test_new_dimension_keys_reach_all_lines(spark, sf_tiny, tmp_path):
    """Without its first customers the dimension numbers the others anew."""
    stored, silver = OrderLines(Warehouse(spark, str(tmp_path))), read_silver(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "crm_sales_arrivals")
    least = silver["crm_cust_info"].agg(F.min("cst_id")).first()[0]
    fewer = {**silver, "crm_cust_info": silver["crm_cust_info"].where(F.col("cst_id") > least)}
    stored.load(log, fewer, "fewer")
    assert_same(stored.load(log, silver, "all"), duck(sf_tiny), SALES_CHANGE_LOAD_SQL)


def test_a_failed_run_changes_nothing(spark, sf_tiny, tmp_path, monkeypatch):
    stored, silver = OrderLines(Warehouse(spark, str(tmp_path))), read_silver(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "crm_sales_arrivals")
    before = rows_of(stored.load(log.where("arrival_id % 2 = 0"), silver))

    def broken(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(line_changes, "fact_sales", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.load(log, silver)
    assert rows_of(stored.facts()) == before
    assert_same(stored.load(log, silver), duck(sf_tiny), SALES_CHANGE_LOAD_SQL)


def test_job_keeps_its_tables(spark, sf_tiny, tmp_path):
    spark.conf.set("tessera.warehouse.dir", str(tmp_path))
    try:
        for _ in range(2):
            assert_same(sales_change_load_job(spark, sf_tiny), duck(sf_tiny), SALES_CHANGE_LOAD_SQL)
    finally:
        spark.conf.unset("tessera.warehouse.dir")
