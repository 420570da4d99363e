"""Customer keys stay the same however the deliveries are split into runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans.customer_keys import STABLE_CUSTOMER_KEYS_SQL, register_customers
from tessera.sources.bronze import read_table
from tessera.storage.layers import Warehouse
from tests.support import assert_same, duck, rows_of


@pytest.mark.parametrize("scale", ["sf_tiny", "sf_odd"])
def test_one_run_equals_the_reference_and_many_runs(spark, request, scale, tmp_path):
    folder = request.getfixturevalue(scale)
    customers, log = read_table(spark, folder, "crm_cust_info"), read_table(spark, folder, "feed_lines")
    once = register_customers(Warehouse(spark, str(tmp_path / "once")), customers, log)
    assert_same(once, duck(folder), STABLE_CUSTOMER_KEYS_SQL)

    many, grown = Warehouse(spark, str(tmp_path / "many")), []
    for day in (5, 12, 31):
        arrived = log.where(F.col("arrived_at") < F.lit(dt.datetime(2025, 1, day)))
        grown.append(rows_of(register_customers(many, customers, arrived)))
    assert grown[0] < grown[2] and grown[1] <= grown[2] == rows_of(once)
    assert rows_of(register_customers(many, customers, log)) == rows_of(once)


def test_new_master_records_get_the_next_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = spark.createDataFrame([], "feed string, file_name string, line_no long, line string, arrived_at timestamp")

    def keys(ids):
        found = register_customers(warehouse, spark.createDataFrame([(i,) for i in ids], "cst_id long"), lines)
        return {row["customer_id"]: row["customer_key"] for row in found.collect()}

    assert keys([]) == {}
    assert keys([30, None, 20, 20]) == {20: 1, 30: 2}
    assert keys([10, 30, 25]) == {20: 1, 30: 2, 10: 3, 25: 4}
