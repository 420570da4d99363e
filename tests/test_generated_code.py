"""Cleaning every order line stays fast: the JVM only compiles methods of up to 8000 bytes."""

import contextlib
import io
import re

from tessera.operators.conform import limit_text
from tessera.plans.silver import silver_sales
from tessera.sources.bronze import bronze_ddl

LONGEST_COMPILED = 8000


def test_cleaning_of_order_lines_can_be_compiled(spark, tmp_path):
    row = ("SO1", "AB-1", "7", "20240102", "20240103", "20240104", "10", "2", "5")
    spark.createDataFrame([row], bronze_ddl("crm_sales_details")).write.parquet(str(tmp_path / "lines"))
    cleaned = silver_sales(spark.read.parquet(str(tmp_path / "lines")))
    for frame in (cleaned, limit_text(cleaned)):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            frame.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
        assert sizes and max(sizes) <= LONGEST_COMPILED
