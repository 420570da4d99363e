"""Months restated by late, corrected, moved and repeated lines."""

import datetime as dt

import pytest

from tessera.plans.late_lines import SALES_LATE_LINE_IMPACT_SQL, sales_late_line_impact
from tessera.sources.bronze import read_table
from tests.support import assert_same, duck

COLUMNS = (
    "arrival_id long, sls_order_nm string, sls_line_no long, sls_prd_key string, sls_cust_id string, sls_order_dt string, "
    "sls_ship_dt string, sls_due_dt string, sls_sales string, sls_quantity string, sls_price string, arrived_at timestamp"
)
UTC = dt.timezone.utc


def arrival(number, order, date, sales, when):
    return (number, order, 1, "P", "7", date, None, None, str(sales), "1", str(sales), dt.datetime(*when, tzinfo=UTC))


@pytest.mark.parametrize("scale", ["sf_tiny", "sf_small", "sf_odd"])
def test_equals_the_state_at_each_report(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = sales_late_line_impact(read_table(spark, folder, "crm_sales_arrivals"))
    assert_same(found, duck(folder), SALES_LATE_LINE_IMPACT_SQL)


def test_corrected_moved_repeated_and_late_lines(spark):
    """January is first reported on 2 February; made-up orders."""
    rows = [
        arrival(1, "corrected", "20240110", 100, (2024, 1, 11)), arrival(2, "corrected", "20240110", 70, (2024, 2, 2)),
        arrival(3, "repeated", "20240110", 10, (2024, 1, 11)), arrival(4, "repeated", "20240110", 10, (2024, 3, 1)),
        arrival(5, "moved", "20240131", 5, (2024, 2, 1, 23, 59)), arrival(6, "moved", "20240201", 5, (2024, 2, 5)),
        arrival(7, "late", "20240120", 1000, (2024, 2, 2)), arrival(8, "undated", "0", 9, (2024, 1, 2)),
        arrival(9, "tied", "20240301", 3, (2024, 3, 2)), arrival(10, "tied", "20240301", 4, (2024, 3, 2)),
    ]
    found = {r.month: tuple(r)[1:] for r in sales_late_line_impact(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {
        dt.date(2024, 1, 1): (115, 1080, 1, 1000, 965, 965 / 115),
        dt.date(2024, 2, 1): (5, 5, 0, 0, 0, 0.0),
        dt.date(2024, 3, 1): (4, 4, 0, 0, 0, 0.0),
    }
    assert sales_late_line_impact(spark.createDataFrame([], COLUMNS)).count() == 0
