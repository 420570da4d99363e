"""Customer reports over the gold star schema: value, loyalty and profile views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import age_band, age_in_years
from tessera.operators.ranking import competition_rank, top_ranked
from tessera.plans.gold import Gold, gold_from_bronze, warehouse_sql
from tessera.plans.sales_reports import AGE_BAND_SQL, AGE_SQL, order_summary

REPORT_DATE = dt.date(2025, 1, 1)


def _customer_lines(g: Gold) -> DataFrame:
    return g.fact_sales.where(F.col("customer_key").isNotNull())


def customer_lifetime_summary(g: Gold) -> DataFrame:
    """Per customer with fact lines: first and last order, orders, lines, quantity,
    revenue and mean order value."""
    agg = _customer_lines(g).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("revenue"),
    )
    aov = F.when(F.col("orders") != F.lit(0), F.col("revenue").cast("double") / F.col("orders"))
    return agg.withColumn("avg_order_value", aov)


LIFETIME_SQL = """
, life AS (SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order,
  count(DISTINCT order_number) AS orders, count(*) AS lines, sum(quantity) AS quantity, sum(sales_amount) AS revenue
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)"""

CUSTOMER_LIFETIME_SUMMARY_SQL = warehouse_sql(LIFETIME_SQL + """
SELECT customer_key, first_order, last_order, orders, lines, quantity, revenue,
  CASE WHEN orders <> 0 THEN revenue::DOUBLE / orders END AS avg_order_value FROM life""")


def top_customers(g: Gold, n: int = 100) -> DataFrame:
    """Customers whose revenue rank is at most ``n`` (ties kept), with their names,
    country and order count."""
    per_customer = _customer_lines(g).groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("orders"), F.sum("sales_amount").alias("revenue")
    )
    ranked = top_ranked(per_customer, "revenue", n)
    d = g.dim_customers.select(
        F.col("customer_key").alias("_ck"), "customer_id", "first_name", "last_name", "country"
    )
    return ranked.join(d, F.col("customer_key") == F.col("_ck"), "left").select(
        "customer_key", "customer_id", "first_name", "last_name", "country", "orders", "revenue", "rank"
    )


TOP_CUSTOMERS_SQL = warehouse_sql("""
, r AS (SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue,
  CAST(rank() OVER (ORDER BY sum(sales_amount) DESC NULLS LAST) AS INTEGER) AS rank
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT r.customer_key, d.customer_id, d.first_name, d.last_name, d.country, r.orders, r.revenue, r.rank
FROM r LEFT JOIN dim_customers d ON r.customer_key = d.customer_key WHERE r.rank <= 100""")


def _score(rank_col: str, n: int):
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - F.lit(1)) / F.lit(n))).cast("int")


def rfm_scores(g: Gold, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer (5 is best), from the
    customer's competition rank among all customers with a dated order."""
    life = customer_lifetime_summary(g).where(F.col("last_order").isNotNull())
    base = life.select(
        "customer_key",
        F.datediff(F.lit(report_date), F.col("last_order")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).persist()
    n = base.count()
    if n == 0:
        base.unpersist()
        return base.select(
            "customer_key", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("rfm"),
        )
    # Worse first: longer since the last order, fewer orders, less revenue.
    ranked = competition_rank(base, F.col("recency_days").desc_nulls_last(), "recency_days", "_r")
    ranked = competition_rank(ranked, F.col("frequency").asc_nulls_last(), "frequency", "_f")
    ranked = competition_rank(ranked, F.col("monetary").asc_nulls_first(), "monetary", "_m")
    scored = ranked.select(
        "customer_key", "recency_days", "frequency", "monetary",
        _score("_r", n).alias("r_score"), _score("_f", n).alias("f_score"), _score("_m", n).alias("m_score"),
    )
    return scored.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


RFM_SCORES_SQL = warehouse_sql(LIFETIME_SQL + """
, base AS (SELECT customer_key, CAST(DATE '2025-01-01' - last_order AS INTEGER) AS recency_days,
  orders AS frequency, revenue AS monetary FROM life WHERE last_order IS NOT NULL),
r AS (SELECT *, count(*) OVER () AS n,
  rank() OVER (ORDER BY recency_days DESC NULLS LAST) AS rr,
  rank() OVER (ORDER BY frequency ASC NULLS LAST) AS fr,
  rank() OVER (ORDER BY monetary ASC NULLS FIRST) AS mr FROM base),
s AS (SELECT customer_key, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score FROM r)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s""")


def _first_orders(g: Gold) -> DataFrame:
    dated = _customer_lines(g).where(F.col("order_date").isNotNull())
    return dated.groupBy("customer_key").agg(F.min("order_date").alias("_first"))


def cohort_retention(g: Gold) -> DataFrame:
    """Active customers per first-purchase month cohort and months since it, with the
    cohort's size and the retention ratio."""
    dated = _customer_lines(g).where(F.col("order_date").isNotNull())
    first = _first_orders(g).select("customer_key", F.trunc("_first", "month").alias("cohort"))
    active = dated.select("customer_key", F.trunc("order_date", "month").alias("month")).distinct()
    joined = active.join(first, "customer_key")
    since = F.months_between("month", "cohort").cast("int")
    per_cell = joined.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = first.groupBy(F.col("cohort").alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    out = per_cell.join(sizes, F.col("cohort") == F.col("_cohort")).drop("_cohort")
    return out.withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


COHORT_RETENTION_SQL = warehouse_sql("""
, lines AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_key, min(month) AS cohort FROM lines GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
cells AS (SELECT f.cohort, CAST(datediff('month', f.cohort, l.month) AS INTEGER) AS months_since,
  count(DISTINCT l.customer_key) AS active_customers FROM lines l JOIN first f USING (customer_key) GROUP BY 1, 2)
SELECT c.cohort, c.months_since, c.active_customers, s.cohort_size, c.active_customers::DOUBLE / s.cohort_size AS retention
FROM cells c JOIN sizes s USING (cohort)""")


def new_vs_returning_revenue(g: Gold) -> DataFrame:
    """Per order month: customers, orders and revenue from customers in their first
    purchase month ('new') versus later months ('returning')."""
    dated = _customer_lines(g).where(F.col("order_date").isNotNull())
    first = _first_orders(g)
    joined = dated.join(first, "customer_key")
    month = F.trunc("order_date", "month")
    kind = F.when(month == F.trunc("_first", "month"), F.lit("new")).otherwise(F.lit("returning"))
    return joined.groupBy(month.alias("month"), kind.alias("customer_type")).agg(
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("sales_amount").alias("revenue"),
    )


NEW_VS_RETURNING_REVENUE_SQL = warehouse_sql("""
, lines AS (SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_key, min(order_date) AS first FROM lines GROUP BY 1)
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month,
  CASE WHEN date_trunc('month', l.order_date) = date_trunc('month', f.first) THEN 'new' ELSE 'returning' END
    AS customer_type,
  count(DISTINCT l.customer_key) AS customers, count(DISTINCT l.order_number) AS orders, sum(l.sales_amount) AS revenue
FROM lines l JOIN first f USING (customer_key) GROUP BY 1, 2""")


def dormant_customers(g: Gold, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Dimension customers with no dated order in the 365 days before the report date."""
    per_customer = _customer_lines(g).groupBy(F.col("customer_key").alias("_ck")).agg(
        F.max("order_date").alias("last_order"), F.sum("sales_amount").alias("_revenue")
    )
    d = g.dim_customers.select("customer_key", "customer_number", "country")
    joined = d.join(per_customer, F.col("customer_key") == F.col("_ck"), "left")
    cutoff = F.date_sub(F.lit(report_date), 365)
    return joined.where(F.col("last_order").isNull() | (F.col("last_order") < cutoff)).select(
        "customer_key", "customer_number", "country", "last_order",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("bigint").alias("lifetime_revenue"),
    )


DORMANT_CUSTOMERS_SQL = warehouse_sql("""
, per AS (SELECT customer_key, max(order_date) AS last_order, sum(sales_amount) AS revenue FROM fact_sales
  WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT d.customer_key, d.customer_number, d.country, p.last_order, coalesce(p.revenue, 0) AS lifetime_revenue
FROM dim_customers d LEFT JOIN per p ON d.customer_key = p.customer_key
WHERE p.last_order IS NULL OR p.last_order < DATE '2024-01-02'""")


def customer_demographics_summary(g: Gold, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Dimension rows and distinct customer ids per country, gender, marital status and
    age band (age on the report date)."""
    band = age_band(age_in_years("birth_date", F.lit(report_date)))
    return g.dim_customers.groupBy("country", "gender", "marital_status", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("customers"), F.countDistinct("customer_id").alias("distinct_ids")
    )


CUSTOMER_DEMOGRAPHICS_SUMMARY_SQL = warehouse_sql(f"""
SELECT country, gender, marital_status,
  {AGE_BAND_SQL.format(age=AGE_SQL.format(b='birth_date', d="DATE '2025-01-01'"))} AS age_band,
  count(*) AS customers, count(DISTINCT customer_id) AS distinct_ids
FROM dim_customers GROUP BY 1, 2, 3, 4""")


def customer_360(g: Gold) -> DataFrame:
    """One profile row per dimension customer: attributes, orders, revenue, first and
    last order, and the category they spent most on."""
    lines = _customer_lines(g)
    summary = lines.groupBy(F.col("customer_key").alias("_ck")).agg(
        F.countDistinct("order_number").alias("_orders"),
        F.sum("sales_amount").alias("_revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    p = g.dim_products.select(F.col("product_key").alias("_pk"), "category")
    per_cat = (
        lines.join(p, F.col("product_key") == F.col("_pk"))
        .where(F.col("category").isNotNull())
        .groupBy(F.col("customer_key").alias("_cc"), "category")
        .agg(F.sum("sales_amount").alias("_cat_rev"))
    )
    # One row per (customer, category): the window holds a customer's categories only.
    best = per_cat.withColumn(
        "_rn",
        F.row_number().over(
            Window.partitionBy("_cc").orderBy(F.col("_cat_rev").desc_nulls_last(), F.col("category").asc())
        ),
    ).where(F.col("_rn") == 1).select("_cc", F.col("category").alias("top_category"))
    d = g.dim_customers.select("customer_key", "customer_id", "country", "gender", "birth_date")
    out = d.join(summary, F.col("customer_key") == F.col("_ck"), "left").join(
        best, F.col("customer_key") == F.col("_cc"), "left"
    )
    return out.select(
        "customer_key", "customer_id", "country", "gender", "birth_date",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        "first_order", "last_order", "top_category",
    )


CUSTOMER_360_SQL = warehouse_sql("""
, s AS (SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue,
  min(order_date) AS first_order, max(order_date) AS last_order FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1),
c AS (SELECT f.customer_key, p.category, sum(f.sales_amount) AS rev FROM fact_sales f
  JOIN dim_products p ON f.product_key = p.product_key WHERE f.customer_key IS NOT NULL AND p.category IS NOT NULL
  GROUP BY 1, 2),
b AS (SELECT customer_key, category FROM (SELECT *, row_number() OVER (PARTITION BY customer_key
  ORDER BY rev DESC NULLS LAST, category ASC) AS rn FROM c) t WHERE rn = 1)
SELECT d.customer_key, d.customer_id, d.country, d.gender, d.birth_date, coalesce(s.orders, 0) AS orders,
  coalesce(s.revenue, 0) AS revenue, s.first_order, s.last_order, b.category AS top_category
FROM dim_customers d LEFT JOIN s ON d.customer_key = s.customer_key LEFT JOIN b ON d.customer_key = b.customer_key""")


def interpurchase_intervals(g: Gold) -> DataFrame:
    """Per customer with two or more order days: number of days, smallest, largest and
    mean gap between consecutive order days, and the latest gap.

    The window runs over a customer's distinct order days, which the calendar bounds,
    not over their lines."""
    days = _customer_lines(g).where(F.col("order_date").isNotNull()).select("customer_key", "order_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("_gap").alias("min_gap"),
        F.max("_gap").alias("max_gap"),
        F.avg("_gap").alias("avg_gap"),
        F.max_by("_gap", "order_date").alias("last_gap"),
    )
    return agg.where(F.col("order_days") >= 2)


INTERPURCHASE_INTERVALS_SQL = warehouse_sql("""
, d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_key, order_date,
  CAST(order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS INTEGER) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS avg_gap,
  arg_max(gap, order_date) AS last_gap
FROM g GROUP BY 1 HAVING count(*) >= 2""")


def stratified_order_sample(g: Gold, per_country: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``per_country`` orders per customer country, drawn uniformly at random.

    Each order's draw is a seeded hash of its number, so the sample does not depend on
    partitioning and ``row_number() <= k`` trims every country before the shuffle."""
    orders = order_summary(g).where(F.col("customer_key").isNotNull())
    d = g.dim_customers.select(F.col("customer_key").alias("_ck"), "country")
    joined = orders.join(d, F.col("customer_key") == F.col("_ck"), "left")
    draw = F.xxhash64(F.lit(seed), F.col("order_number"))
    w = Window.partitionBy("country").orderBy(draw, F.col("order_number"))
    picked = joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_country)
    return picked.select("country", "order_number", "amount")


def _job(report):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return report(gold_from_bronze(spark, folder))

    run.__name__ = f"{report.__name__}_job"
    run.__doc__ = report.__doc__
    return run


customer_lifetime_summary_job = _job(customer_lifetime_summary)
top_customers_job = _job(top_customers)
rfm_scores_job = _job(rfm_scores)
cohort_retention_job = _job(cohort_retention)
new_vs_returning_revenue_job = _job(new_vs_returning_revenue)
dormant_customers_job = _job(dormant_customers)
customer_demographics_summary_job = _job(customer_demographics_summary)
customer_360_job = _job(customer_360)
interpurchase_intervals_job = _job(interpurchase_intervals)
stratified_order_sample_job = _job(stratified_order_sample)
