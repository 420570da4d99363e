"""Forecasts of joins against the joins themselves; the reference SQL covers the warehouse."""

import pytest

from tessera.plans.join_forecast import Lookup, forecast_join


@pytest.mark.parametrize("left, right", [
    ([1, 1, 2, None, 9], [1, 1, 1, 2, None, None, 7]), ([], [1, 1]), ([3, None], []), ([5] * 3000 + [6], [5] * 2000 + [6, 6]),
])
def test_bounds_are_the_joined_row_count(spark, left, right):
    one = spark.createDataFrame([(x,) for x in left], "a long")
    two = spark.createDataFrame([(x,) for x in right], "b long")
    found = forecast_join(Lookup("made up", one, "a", two, "b")).collect()
    rows = sum(max(1, right.count(x)) if x is not None else 1 for x in set(left) for _ in range(left.count(x)))
    assert [tuple(row) for row in found] == [("made up", len(left), len(right), rows, rows)]
