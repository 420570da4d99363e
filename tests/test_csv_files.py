"""CSV files landed by position, with quotes, line breaks and bad rows."""

import pytest

from tessera.plans.loads import load_bronze_files
from tessera.storage.layers import Warehouse

HEADER = "any,header,will,do\n"


def _file(folder, text):
    path = folder / "categories.csv"
    path.write_text(HEADER + text)
    return {"erp_px_cat_g1v2": str(path)}


def test_values_are_bound_by_position_as_written(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files = _file(tmp_path, 'AA,"Say ""hi"", now",,""\nBB, Cycles ,Road,Yes\n')
    assert [tuple(row) for row in load_bronze_files(warehouse, files).collect()] == [("bronze", "erp_px_cat_g1v2", 2)]
    landed = sorted(map(tuple, warehouse.read("bronze", "erp_px_cat_g1v2").collect()))
    assert landed == [("AA", 'Say "hi", now', None, ""), ("BB", " Cycles ", "Road", "Yes")]


def test_line_breaks_inside_quotes_on_request(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files = _file(tmp_path, 'AA,"two\nlines",Road,Yes\n')
    with pytest.raises(Exception):
        load_bronze_files(warehouse, files)
    load_bronze_files(warehouse, files, line_breaks=True)
    assert warehouse.read("bronze", "erp_px_cat_g1v2").first()["cat"] == "two\nlines"


@pytest.mark.parametrize("row", ["AA,b,c,Yes,extra", "AA,b", "AA," + "x" * 51 + ",c,Yes"])
def test_a_bad_row_leaves_the_layer_as_it_was(spark, tmp_path, row):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_bronze_files(warehouse, _file(tmp_path, "AA,b,c,Yes\n"))
    before = warehouse.current_run("bronze")
    with pytest.raises(Exception):
        load_bronze_files(warehouse, _file(tmp_path, f"AA,b,c,Yes\n{row}\n"))
    assert warehouse.current_run("bronze") == before
