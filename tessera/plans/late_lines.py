"""How lines that arrive or are corrected late restate the revenue of a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.silver import clean_sales_columns
from tessera.sources.bronze import read_table


def _first_report(month: Column) -> Column:
    """The instant a month is first reported: midnight UTC, second day of the next month."""
    day = F.unix_date(F.date_add(F.add_months(month, 1), 1))
    return F.timestamp_seconds(day.cast("bigint") * 86400)


def sales_late_line_impact(arrivals: DataFrame) -> DataFrame:
    """Revenue per order month as first reported and as restated since.

    Each arrival is the state of its line until the next one. One window over the line
    tells whether it was the state when its own month was first reported, and whether it
    is the last; so both reports come from a single pass over the history."""
    line = Window.partitionBy("sls_order_nm", "sls_line_no")
    history = line.orderBy("arrived_at", "arrival_id")
    states = clean_sales_columns(arrivals).select(
        F.trunc("sls_order_dt", "month").alias("month"), "sls_sales", "arrived_at",
        F.lead("arrived_at").over(history).alias("_next"),
        F.lead("arrival_id").over(history).isNull().alias("_last"),
        F.min("arrived_at").over(line).alias("_first"),
    )
    due = _first_report(F.col("month"))
    reported = (F.col("arrived_at") < due) & (F.col("_last") | (F.col("_next") >= due))
    judged = states.where("month is not null").withColumns(
        {"_reported": reported, "_late": F.col("_last") & (F.col("_first") >= due)}
    )

    def revenue(which: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(which), F.col("sls_sales"))), F.lit(0)).cast("bigint")

    months = judged.where("_reported or _last").groupBy("month").agg(
        revenue("_reported").alias("first_revenue"), revenue("_last").alias("restated_revenue"),
        F.count_if("_late").alias("late_lines"), revenue("_late").alias("late_revenue"),
    )
    change = F.col("restated_revenue") - F.col("first_revenue")
    rate = F.when(F.col("first_revenue") != 0, change / F.col("first_revenue"))
    return months.withColumns({"change": change, "change_rate": rate.cast("double")})


def sales_late_line_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order month as first reported and as restated by lines that arrived or
    were corrected afterwards."""
    return sales_late_line_impact(read_table(spark, folder, "crm_sales_arrivals"))


# Reference SQL (DuckDB dialect): the state of every line at every month's first report.
SALES_LATE_LINE_IMPACT_SQL = """
WITH a AS (SELECT sls_order_nm, sls_line_no, arrival_id, CAST(arrived_at AS TIMESTAMP) AS t,
    CASE WHEN sls_order_dt IS NULL OR CAST(trim(sls_order_dt, ' ') AS BIGINT) = 0 OR length(sls_order_dt) <> 8 THEN NULL
      ELSE CAST(date_trunc('month', strptime(sls_order_dt, '%Y%m%d')) AS DATE) END AS month,
    CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END AS sales
  FROM (SELECT *, CAST(trim(sls_sales, ' ') AS BIGINT) AS s, CAST(trim(sls_quantity, ' ') AS BIGINT) AS q,
    CAST(trim(sls_price, ' ') AS BIGINT) AS p FROM crm_sales_arrivals) r),
m AS (SELECT month, CAST(month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AS due FROM a WHERE month IS NOT NULL GROUP BY 1),
f AS (SELECT m.month AS report, arg_max(a, (a.t, a.arrival_id)) AS state FROM m JOIN a ON a.t < m.due
  GROUP BY m.month, a.sls_order_nm, a.sls_line_no),
l AS (SELECT arg_max(a, (a.t, a.arrival_id)) AS state, min(t) AS first FROM a GROUP BY a.sls_order_nm, a.sls_line_no),
x AS (
  SELECT report AS month, state.sales AS one, NULL AS two, 0 AS late, NULL AS late_sales FROM f WHERE state.month = report
  UNION ALL
  SELECT m.month, NULL, state.sales, CAST(first >= due AS INTEGER), CASE WHEN first >= due THEN state.sales END
  FROM l JOIN m ON state.month = m.month),
g AS (SELECT month, coalesce(sum(one), 0) AS first_revenue, coalesce(sum(two), 0) AS restated_revenue,
  sum(late) AS late_lines, coalesce(sum(late_sales), 0) AS late_revenue FROM x GROUP BY 1)
SELECT month, CAST(first_revenue AS BIGINT) AS first_revenue, CAST(restated_revenue AS BIGINT) AS restated_revenue,
  CAST(late_lines AS BIGINT) AS late_lines, CAST(late_revenue AS BIGINT) AS late_revenue,
  CAST(restated_revenue - first_revenue AS BIGINT) AS change,
  CAST((restated_revenue - first_revenue) / nullif(first_revenue, 0) AS DOUBLE) AS change_rate FROM g"""
