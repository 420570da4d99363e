"""A lasting warehouse loaded once, in parts, again, and after a failure."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import delivery_load
from tessera.plans.delivery_load import (
    DELIVERED_SQL, RELATIONS, WAREHOUSE_DELIVERY_LOAD_SQL, delivered_sql, load_deliveries, warehouse_delivery_load_job,
)
from tessera.plans.loads import load_silver_job
from tessera.sources.bronze import read_bronze, read_table
from tessera.storage.layers import Warehouse
from tests.support import assert_same, duck, rows_of


@pytest.fixture(scope="module")
def whole(spark, sf_tiny, tmp_path_factory):
    """A warehouse after one run over everything."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("whole")))
    report = load_deliveries(warehouse, read_bronze(spark, sf_tiny), read_table(spark, sf_tiny, "feed_lines"))
    return warehouse, report


def test_relations_equal_the_reference(sf_tiny, whole):
    warehouse, report = whole
    con = duck(sf_tiny)
    assert_same(report, con, WAREHOUSE_DELIVERY_LOAD_SQL)
    named = dict(zip(RELATIONS["silver"], DELIVERED_SQL))
    for layer in ("silver", "gold"):
        for name in RELATIONS[layer]:
            assert_same(warehouse.read(layer, name), con, delivered_sql(f" SELECT * FROM {named.get(name, name)}"))


def test_several_runs_equal_one(spark, sf_tiny, whole, tmp_path):
    """The log in four parts, the second cut within files, then a run without news."""
    warehouse, extracts = Warehouse(spark, str(tmp_path)), read_bronze(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "feed_lines")
    day = [F.lit(dt.datetime(2025, 1, n)) for n in (6, 14)]
    parts = [
        log.where(F.col("arrived_at") < day[0]), log.where((F.col("arrived_at") < day[1]) & (F.col("line_no") % 3 > 0)),
        log.where(F.col("arrived_at") >= day[1]), log,
    ]
    for part in parts:
        report = load_deliveries(warehouse, extracts, part)
    for layer, names in RELATIONS.items():
        for name in names:
            assert rows_of(warehouse.read(layer, name)) == rows_of(whole[0].read(layer, name)), name
    before = {layer: warehouse.current_run(layer) for layer in RELATIONS}
    assert rows_of(load_deliveries(warehouse, extracts, log)) == rows_of(report) == rows_of(whole[1])
    assert {layer: warehouse.current_run(layer) for layer in RELATIONS} == before


def test_a_failed_run_keeps_unfinished_layers_and_can_go_on(spark, sf_tiny, whole, tmp_path, monkeypatch):
    warehouse, extracts = Warehouse(spark, str(tmp_path)), read_bronze(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "feed_lines")
    load_deliveries(warehouse, extracts, log.where("line_no % 2 = 0"))
    before = {layer: warehouse.current_run(layer) for layer in RELATIONS}

    def broken(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(delivery_load, "customer_upsert", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            load_deliveries(warehouse, extracts, log)
    assert [warehouse.current_run(layer) == before[layer] for layer in RELATIONS] == [False, True, True]
    assert rows_of(load_deliveries(warehouse, extracts, log)) == rows_of(whole[1])


def test_changed_extracts_are_landed_again_and_long_text_fails(spark, sf_tiny, whole, tmp_path):
    warehouse, extracts = Warehouse(spark, str(tmp_path)), read_bronze(spark, sf_tiny)
    log = read_table(spark, sf_tiny, "feed_lines")
    fewer = {**extracts, "crm_sales_details": extracts["crm_sales_details"].limit(5)}
    load_deliveries(warehouse, fewer, log, state="old")
    silver = warehouse.current_run("silver")
    location = extracts["erp_loc_a101"].withColumn("cntry", F.lit("x" * 51))
    with pytest.raises(Exception, match="value too long for cntry"):
        load_deliveries(warehouse, {**extracts, "erp_loc_a101": location}, log, state="long")
    assert warehouse.current_run("silver") == silver
    spaces = extracts["erp_loc_a101"].withColumn("cntry", F.rpad("cntry", 60, " "))
    assert rows_of(load_deliveries(warehouse, {**extracts, "erp_loc_a101": spaces}, log, state="new")) == rows_of(whole[1])


def test_delivered_lines_survive_other_silver_loads(spark, sf_tiny, whole, tmp_path):
    spark.conf.set("tessera.warehouse.dir", str(tmp_path))
    try:
        first = rows_of(warehouse_delivery_load_job(spark, sf_tiny))
        load_silver_job(spark, sf_tiny)
        assert rows_of(warehouse_delivery_load_job(spark, sf_tiny)) == first == rows_of(whole[1])
    finally:
        spark.conf.unset("tessera.warehouse.dir")
